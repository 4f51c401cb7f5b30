"""Stratified sharding: shards with equal row counts that preserve the corpus's source proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hoistway.llm.rows import (
    content_hash,
    null_safe_group_key,
    pack_row,
    rank_by_fraction,
    seeded_uniform,
    unpack_row,
)
from hoistway.sources.tables import write_table


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    The rows of a source are shuffled by a seeded hash of `key`, and row i of n gets the fractional
    rank (i + phase) / n, with one seeded phase in [0, 1) per source. Sorting by this rank
    interleaves the sources evenly, and the result is split into shards whose row counts differ by
    at most one. Each shard, and any contiguous range of its slots, therefore matches the source
    proportions up to rounding. Neither step collects a whole source or shard in one task, and the
    result does not depend on the input partitioning.

    Null is treated as a regular source. Rows with a null or duplicate key each get their own slot,
    ordered by content hash. With fewer rows than shards, some shards are empty. Input columns are
    preserved unless an added column has the same name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    packed = pack_row(
        df,
        source=null_safe_group_key(source),
        draw=seeded_uniform(seed, key),
        tie=content_hash(df),
    )
    shuffled = rank_by_fraction(packed, ["source"], "draw", ["tie"])
    fractional_rank = (col("rank") + seeded_uniform(seed, "source")) / col("group_rows")
    interleaved = rank_by_fraction(
        shuffled.withColumn("fraction", fractional_rank), [], "fraction", ["source"]
    )
    sharded = interleaved.withColumn(
        "shard", expr(f"int(rank * {n_shards} div group_rows)")
    )
    shard_start = expr(f"(shard * group_rows + {n_shards - 1}) div {n_shards}")
    return unpack_row(sharded, shard=col("shard"), slot=col("rank") - shard_start)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` partitioned by shard, with files sorted by slot.

    A large shard is written by multiple tasks, producing multiple files.
    """
    return write_table(sharded.orderBy("shard", "slot"), path, partition_by=["shard"])
