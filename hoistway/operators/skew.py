"""Salted equi-joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
and never splits a full outer join. Most joins here have an aggregate on one side, so hot keys are
salted explicitly: their rows are distributed across salt buckets (slices), and matching rows from
the other side are replicated to every bucket.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from hoistway.functions.names import column, columns, as_list

ROWS_PER_SLICE_CONF = "spark.hoistway.skew.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000

# Keys outside the 10,000 most frequent each account for under 0.01% of rows and are not salted.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SLICE = 50

# Salt buckets are hash-partitioned, so some share a task. Many small buckets even out the load.
_SUBSAMPLING_FACTOR = 8

HotKeys = Mapping[Any, int]


def get_rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE)))


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Give a materialized DataFrame at least one partition per core before expensive per-row work.

    Spark sizes partitions by bytes, which leaves cores idle when rows are small but CPU-intensive.
    Large tables already have enough partitions and are not shuffled. If the next step groups by
    `keys`, partitioning by them avoids a second shuffle. However, this shuffles every row rather
    than partial aggregates, so it is only done when most cores would otherwise be idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= (cores / 2 if keys else cores):
        return df
    return df.repartition(cores, *columns(keys))


def round_up_to_core_multiple(spark: SparkSession, n_tasks: float) -> int:
    """Round `n_tasks` up to a multiple of the core count so the last task wave uses every core."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_tasks / cores))


def detect_hot_keys(df: DataFrame, key: str, count_col: str | None = None) -> HotKeys:
    """Map each hot key, including null, to the number of salt buckets it needs.

    A key is hot if its row count exceeds both `get_rows_per_slice` and half the average shuffle
    partition size. Counts are estimated from a small sample of the key column. They only affect
    partitioning, never the join result. If per-key counts are already available, pass them as
    `df` and set `count_col`.
    """
    spark = df.sparkSession
    if count_col:
        threshold = get_rows_per_slice(spark)
        per_key_df = df.select(column(key), column(count_col), lit(False))
        total_df = df.agg(lit(None), F.sum(column(count_col)), lit(True))
        key_counts = per_key_df.union(total_df).toDF("key", "seen", "is_total")
    else:
        threshold = min(_SAMPLES_PER_SLICE, get_rows_per_slice(spark))
        key_counts = (
            df.select(column(key).alias("key"))
            .sample(fraction=threshold / get_rows_per_slice(spark), seed=0)
            .rollup("key")
            .agg(count("*").alias("seen"), grouping("key").alias("is_total"))
        )
    candidates = key_counts.filter(col("seen") > threshold)
    top_counts = candidates.orderBy(desc("seen")).limit(_MAX_HOT_KEYS).collect()
    total = sum(row.seen for row in top_counts if row.is_total)
    bucket_size = max(
        threshold, total / 2 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return {
        row.key: _SUBSAMPLING_FACTOR * 2 ** math.ceil(math.log2(row.seen / bucket_size))
        for row in top_counts
        if row.seen > bucket_size and not row.is_total
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting hot keys to spread them across tasks.

    `how` is 'inner', 'left', 'full', 'semi' or 'anti'. Hot keys are values of the first join
    column. Salting the nullable side of an outer join (the right side of a left join, or either
    side of a full join) requires a single join column, and the hot keys must exist on that side.
    """
    keys = as_list(on)
    if how not in ("inner", "left", "full", "semi", "anti"):
        raise ValueError(f"Unknown join type {how!r}")
    if right_hot and how in ("semi", "anti"):
        raise ValueError("Make the right side of a semi or anti join distinct instead")
    skew_key = keys[0]
    salt_cols, salted_nullable_sides = [], []
    if left_hot:
        left, right = _salt_and_replicate(
            left, right, skew_key, left_hot, "_left_slice"
        )
        salt_cols.append("_left_slice")
        if how == "full":
            left = left.withColumn("_met_left", lit(True))
            salted_nullable_sides.append(("_met_left", left_hot))
    if right_hot:
        right, left = _salt_and_replicate(
            right, left, skew_key, right_hot, "_right_slice"
        )
        salt_cols.append("_right_slice")
        if how in ("left", "full"):
            right = right.withColumn("_met_right", lit(True))
            salted_nullable_sides.append(("_met_right", right_hot))
    if salted_nullable_sides and len(keys) > 1:
        raise ValueError(
            "Slicing the optional side of an outer join needs a single join column"
        )

    joined = left.join(right, [*keys, *salt_cols], how)
    for marker, hot in salted_nullable_sides:
        # Replicated rows always match in some bucket, so drop unmatched copies from empty buckets.
        joined = joined.filter(
            col(marker).isNotNull() | (_replication_factor(skew_key, hot) == 1)
        ).drop(marker)
    return joined.drop(*salt_cols)


def _salt_and_replicate(
    skewed: DataFrame, other: DataFrame, key: str, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed` and replicate matching rows of `other` to every salt bucket.

    The salt is a hash of the source partition id and one non-key integer column, if available.
    Unlike a random salt, it is deterministic across task retries. Unlike a full-row hash, it also
    distributes exact duplicates and avoids reading string columns that could be pruned.
    """
    int_cols = [
        field.name
        for field in skewed.schema
        if isinstance(field.dataType, IntegralType)
    ]
    hash_cols = [name for name in int_cols if name != key][:1]
    salt_hash = F.hash(spark_partition_id(), *columns(hash_cols))
    return (
        skewed.withColumn(salt_col, pmod(salt_hash, _salt_bucket_count(key, hot))),
        other.withColumn(
            salt_col, explode(sequence(lit(0), _replication_factor(key, hot) - 1))
        ),
    )


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    keys_by_bucket_count = defaultdict(list)
    for value, n_buckets in hot.items():
        if value is not None:
            keys_by_bucket_count[n_buckets].append(value)
    bucket_count_expr = when(column(key).isNull(), hot.get(None, 1))
    for n_buckets, values in keys_by_bucket_count.items():
        bucket_count_expr = bucket_count_expr.when(column(key).isin(values), n_buckets)
    return bucket_count_expr.otherwise(1)


def _replication_factor(key: str, hot: HotKeys) -> Column:
    """Return the replica count. Null keys never match, so they are salted but not replicated."""
    return _salt_bucket_count(key, {**hot, None: 1})
