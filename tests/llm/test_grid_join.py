"""Tests that the grid order join prunes distant intervals without missing any matching pair."""

from __future__ import annotations

import math

import numpy as np

from hoistway.llm.grid_join import near_duplicate_vectors, candidate_interval_pairs
from hoistway.llm.reports import near_duplicate_embeddings
from hoistway.llm.reports_sql import NEAR_DUPLICATE_EMBEDDINGS_SQL
from tests.llm.support import query_corpus, find_connected_components
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_prunes_distant_intervals_and_visits_close_pairs_once():
    points = np.linspace(0, 1, 3000)[:, None]
    visit_counts = np.zeros((3000, 3000), np.int8)
    for left, right in candidate_interval_pairs(
        points, range(3000), range(3000), 0.01**2
    ):
        visit_counts[np.ix_(left, right)] += 1
    assert (visit_counts[np.triu(np.abs(points - points.T) <= 0.01)] == 1).all()
    assert visit_counts.mean() < 0.15


def test_finds_all_pairs_with_small_blocks(table):
    vectors = (
        np.random.default_rng(0).normal(size=(900, 3)).astype(np.float32).astype(float)
    )
    vectors[::3] = vectors[1]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.995) & ~np.eye(900, dtype=bool)
    roots = find_connected_components(range(900), np.argwhere(adjacency).tolist())
    df = table(
        EMBEDDINGS_SCHEMA,
        *[(i, vector, i) for i, vector in enumerate(vectors.tolist())],
    )
    assert_rows_equal(
        near_duplicate_vectors(df, 0.995, n_axes=2, block_rows=8),
        [(i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in range(900)],
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(table):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (2, [3.0, 0.1]),
        (None, [1.0, 0.0]),
        (1, [1.0]),
    ]
    df = table(
        f"{EMBEDDINGS_SCHEMA}, id int, kept int", *[(*row, None, 0, 0) for row in rows]
    )
    expected = [(5, 2, 2, False)] * 2 + [
        (2, 2, 2, True),
        (None, 0, None, True),
        (1, 0, 1, True),
    ]
    assert_rows_equal(near_duplicate_vectors(df, 0.9), expected)


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_vectors(table(EMBEDDINGS_SCHEMA), 0.9).collect() == []


def test_report_matches_reference_sql(spark, table, tmp_path):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=700)]
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)).tolist()
    invalid_vectors = [[value, *vectors[0][1:]] for value in (None, math.nan, math.inf)]
    vectors += [None, [], [0.0] * 16, *invalid_vectors] * 6
    rows = [(i, vector, [0, 0, 1, None][i % 4]) for i, vector in enumerate(vectors)]
    table(EMBEDDINGS_SCHEMA, *rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = query_corpus(tmp_path, "embeddings", NEAR_DUPLICATE_EMBEDDINGS_SQL)
    assert sum(n_edges for _, n_edges, *_ in expected) > 1000
    assert_rows_equal(near_duplicate_embeddings(spark, str(tmp_path)), expected)
