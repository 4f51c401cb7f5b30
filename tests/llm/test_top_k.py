"""Tests that branch-and-bound top-k search matches brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from hoistway.llm.reports import nearest_vectors
from hoistway.llm.reports_sql import NEAREST_VECTORS_SQL
from hoistway.llm.top_k import search_block, top_k_search
from tests.llm.support import query_corpus
from tests.support import assert_rows_equal


def find_top_k_brute_force(queries, candidates, k):
    hits = []
    for query_id, query_vector in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query_vector, candidate_vector)), candidate_id)
            for candidate_id, candidate_vector in candidates
            if candidate_id != query_id
        )
        hits += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("width, spread", [(1, 3), (7, 1), (32, 20), (16, 1 << 26)])
def test_search_block_matches_brute_force(width, spread):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (3000, width))
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(3000).tolist(), vectors.tolist()))
    input_tables = [
        pa.table(list(zip(*subset)), names=["id", "vector"])
        for subset in (rows[:70], rows)
    ]
    actual = zip(*search_block(*input_tables, 5).to_pydict().values())
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in find_top_k_brute_force(rows[:70], rows, 5)
    ]
    assert sorted(actual) == sorted(expected)


def test_handles_small_blocks_edge_case_vectors_and_duplicates(table):
    vectors = np.random.default_rng(0).integers(-3, 4, (60, 6)).tolist()
    valid_rows = [*enumerate(vectors), (60, []), (61, [9]), (62, [0] * 6)]
    invalid_rows = [(None, [9] * 6), (63, None), (64, [9, None])]
    rows = [(*row, "x", "y") for row in [*valid_rows, valid_rows[7], *invalid_rows]]
    df = table("vec_id bigint, embedding array<int>, score string, block string", *rows)
    actual_df = top_k_search(df, df, 4, block_values=100)
    assert_rows_equal(
        actual_df, find_top_k_brute_force(valid_rows, [*valid_rows, valid_rows[7]], 4)
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(table):
    df = table("vec_id bigint, embedding array<int>", (1, [1]), (2, [-5]))
    assert_rows_equal(top_k_search(df, df, 20), [(1, 1, 2, -5), (2, 1, 1, -5)])
    assert top_k_search(df, df.limit(0), 3).collect() == []
    assert top_k_search(df.limit(0), df, 3).collect() == []


def test_nearest_vectors_report_matches_reference_sql(
    spark, table, sample_dir, tmp_path
):
    edge_case_rows = [
        (1000 + 20 * i, [x] + [0.5] * 63, 1)
        for i, x in enumerate([math.nan, math.inf, None])
    ]
    sample_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    edge_case_df = table(
        "vec_id bigint, embedding array<float>, label int",
        *edge_case_rows,
        (2000, None, None),
    )
    sample_df.union(edge_case_df).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = query_corpus(tmp_path, "embeddings", NEAREST_VECTORS_SQL)
    assert_rows_equal(nearest_vectors(spark, str(tmp_path)), expected)
