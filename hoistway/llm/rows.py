"""Helpers to pass input columns through an operator and rank rows by a uniformly distributed value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from hoistway.functions.names import ColumnOrName, column, columns

_RANGES_PER_PARTITION = 16


def pack_row(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add `helper_cols` without name collisions."""
    aliased_cols = [value.alias(name) for name, value in helper_cols.items()]
    return df.select(struct(*columns(df.columns)).alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Unpack the `row` struct and append `output_cols`, replacing columns of the same name."""
    output_names = {name.lower() for name in output_cols}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_names
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_names],
        *[value.alias(name) for name, value in output_cols.items()],
    )


def content_hash(df: DataFrame) -> Column:
    """Hash the atomic, non-variant columns to order duplicate ids consistently across task retries."""
    atomic_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return xxhash64(*columns(atomic_cols))


def null_safe_group_key(value: ColumnOrName) -> Column:
    """Encode a value as a non-null string key, so that nulls match each other in joins."""
    return coalesce(concat(lit("="), column(value).cast("string")), lit("null"))


def seeded_uniform(seed: int, *cols: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns(cols)), 11) / float(1 << 53)


def rank_by_fraction(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add a zero-based `rank` within each group, and the group's row count as `group_rows`.

    Rows are ordered by `fraction_col`, then `tiebreak_cols`. `fraction_col` must be uniformly
    distributed over [0, 1], so that equal-width ranges split a group of any size evenly without
    sampling. Each range is ranked independently and offset by the row count of the preceding
    ranges. The window over a whole group only processes one row per range.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_id = floor(col(fraction_col) * (n_partitions * _RANGES_PER_PARTITION))
    bucketed = df.drop("rank", "group_rows").withColumn("range", range_id)
    keys = [*group_cols, "range"]
    running_window = Window.partitionBy(*group_cols).orderBy("range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(
            *keys,
            (F.sum("count").over(running_window) - col("count")).alias("rank"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(*keys).orderBy(fraction_col, *tiebreak_cols)
        )
        - 1
    )
    ranked = bucketed.join(offsets.hint("merge"), keys).withColumn(
        "rank", col("rank") + local_rank
    )
    return ranked.drop("range")
