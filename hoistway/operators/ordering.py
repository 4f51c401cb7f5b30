"""Global sorting and row numbering without moving all data to a single partition.

In `order_by`, column names sort ascending with nulls last; `Column` expressions are used as given.
Spark scans sort input twice, first to sample range boundaries, so checkpoint expensive inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hoistway.functions.names import ColumnOrName, column, columns, as_list
from hoistway.functions.values import array_literal
from hoistway.operators.joins import lookup
from hoistway.storage import checkpoint

Order = ColumnOrName | Sequence[ColumnOrName]


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort `df`, breaking ties by source partition to avoid skew from repeated sort keys."""
    with_partition_id = df.withColumn("_source", spark_partition_id())
    return with_partition_id.orderBy(*_sort_keys(order_by), "_source").drop("_source")


def head(
    df: DataFrame,
    n: int = 5,
    order_by: Order | None = None,
    position: str | None = None,
) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if it is omitted.

    If `position` is set, add a 0-based row index column with that name.
    """
    if order_by is None:
        if position:
            raise ValueError("Positions need an order")
        return df.limit(n)
    top_n = df.orderBy(*_sort_keys(order_by)).limit(n)
    if position is None:
        return top_n
    # An unpartitioned window is safe here: the limit leaves at most n rows in one partition.
    window = Window.orderBy(*_sort_keys(order_by))
    return top_n.withColumn(position, (row_number().over(window) - 1).cast("bigint"))


def row_position(
    df: DataFrame, order_by: Order, out: str = "row_position"
) -> DataFrame:
    """Add a unique, consecutive, 0-based row index in sort order."""
    return number_rows(df, order_by, out)[0]


def number_rows(df: DataFrame, order_by: Order, out: str) -> tuple[DataFrame, int]:
    """Return the result of `row_position` and the total row count, which needs no extra scan."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_offset, total = _compute_partition_offsets(partitioned, lit(1))
    numbered = partitioned.withColumn(out, partition_offset + col("_place"))
    return numbered.drop("_block", "_place"), total


def add_position_in_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, out: str
) -> DataFrame:
    """Add a 0-based row index within each group. Groups can be any size; keys must be non-null."""
    numbered = row_position(df, [*keys, *as_list(order_by)], out)
    offsets = numbered.groupBy(*columns(keys)).agg(F.min(column(out)).alias("_start"))
    indexed = lookup(numbered, offsets, keys).withColumn(
        out, column(out) - col("_start")
    )
    return indexed.drop("_start")


def add_running_total(
    df: DataFrame, order_by: Order, weight: str, out: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column `weight` in sort order."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_offset, _ = _compute_partition_offsets(partitioned, column(weight))
    window = Window.partitionBy("_block").orderBy("_place")
    totals = partitioned.withColumn(
        out, partition_offset + F.sum(column(weight)).over(window)
    )
    return totals.drop("_block", "_place")


def _sort_keys(order_by: Order) -> list[Column]:
    return [
        column(key).asc_nulls_last() if isinstance(key, str) else key
        for key in as_list(order_by)
    ]


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort `df` and add each row's range partition id (`_block`) and index within it (`_place`).

    Range boundaries are sampled and can vary between executions of the same plan. Checkpointing
    fixes them, so partition sizes and row numbers are computed from the same partitions.
    """
    # The low 33 bits of a monotonically increasing id hold the row's index within its partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    sorted_df = sort_rows(df, order_by)
    return checkpoint(
        sorted_df.withColumns({"_block": spark_partition_id(), "_place": row_index})
    )


def _compute_partition_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return the sum of `weight` over each row's preceding partitions, and the grand total.

    Only one value per partition is collected to the driver.
    """
    sums = dict(partitioned.groupBy("_block").agg(F.sum(weight)).collect())
    ordered_sums = [
        sums.get(partition_id) or 0 for partition_id in range(max(sums, default=0) + 1)
    ]
    offsets = list(accumulate(ordered_sums, initial=0))
    return get(array_literal(offsets, "bigint"), col("_block")), offsets[-1]
