"""Tests that shards are balanced, have contiguous slots and are stratified by source."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hoistway.llm.reports import document_shards
from hoistway.llm.sharding import assign_shards, write_shards
from hoistway.session import session_settings
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

GROUP_SIZES = {"hot": 1500, "a": 700, "b": 211, None: 90, "rare": 3}


@pytest.fixture
def corpus(table):
    return table(
        "doc_id bigint, source string", *enumerate(Counter(GROUP_SIZES).elements())
    )


def validate_and_group_shards(rows, n_shards):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard]) and 0 <= row.shard < n_shards
        shards[row.shard].append(row)
    shard_sizes = [len(shards[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    return list(shards.values())


def test_shards_and_their_prefixes_match_source_distribution(corpus):
    for shard in validate_and_group_shards(assign_shards(corpus, 7).collect(), 7):
        for rows in (shard, shard[:50]):
            counts = Counter(row.source for row in rows)
            for source, size in GROUP_SIZES.items():
                assert (
                    abs(counts[source] - len(rows) * size / sum(GROUP_SIZES.values()))
                    < 2
                )


def test_shard_assignment_depends_on_seed_not_partitioning(spark, corpus):
    baseline_rows = assign_shards(corpus, 4).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(assign_shards(corpus.repartition(5), 4), baseline_rows)
    assert sorted(assign_shards(corpus, 4, seed=1).collect()) != sorted(baseline_rows)


def test_handles_nulls_duplicates_and_column_name_collisions(table):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (None, None)]
    schema = "doc_id bigint, source string, rank int, row map<int, int>, SHARD string"
    df = table(schema, *[(*row, 7, [(1, 2)], "x") for row in rows])
    sharded_rows = assign_shards(df, 8).collect()
    validate_and_group_shards(sharded_rows, 8)
    assert_rows_equal(
        [row[:-2] for row in sharded_rows], [(*row, 7, {1: 2}) for row in rows]
    )
    assert assign_shards(df.limit(0), 3).collect() == []


def test_write_shards_preserves_slot_order_across_files(
    corpus, tmp_path, large_table_paths
):
    write_shards(assign_shards(corpus, 3), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(835))


def test_shards_report_computes_size_and_checksum_from_full_text(
    spark, table, tmp_path
):
    rows = [(i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS * 4)]
    documents_df = table("doc_id bigint, source string, text string", *rows)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = document_shards(spark, str(tmp_path)).collect()
    validate_and_group_shards(actual, 24)
    encoded_texts = {i: (text or "").encode() for i, _, text in rows}
    expected = [
        (i, len(data) + 8, zlib.crc32(data), "rows")
        for i, data in encoded_texts.items()
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
