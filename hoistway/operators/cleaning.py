"""Operators for handling missing values and rare categories."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, when
from pyspark.sql.types import StringType

from hoistway.functions.names import column
from hoistway.operators.aggregates import frequent_groups, key_value_map
from hoistway.operators.filters import filter_missing, is_missing, present_value
from hoistway.operators.joins import flag_membership_inline, lookup
from hoistway.storage import checkpoint

OTHER = "Other"


def fill_missing(df: DataFrame, values: Mapping[str, Any] | str) -> DataFrame:
    """Replace null and NaN with a value per column. A single string fills all string columns."""
    if isinstance(values, str):
        values = {
            field.name: values for field in df.schema if field.dataType == StringType()
        }
    return df.withColumns(
        {
            name: coalesce(
                present_value(df, name), lit(value).cast(df.schema[name].dataType)
            )
            for name, value in values.items()
        }
    )


def value_to_null(df: DataFrame, value: Any, cols: Sequence[str]) -> DataFrame:
    """Replace `value` with null in `cols` only, preserving it elsewhere (such as an id of 0)."""
    return df.withColumns({name: nullif(column(name), lit(value)) for name in cols})


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of `cols` (default: all columns)."""
    for name in df.columns if cols is None else cols:
        df = filter_missing(df, name, missing=False)
    return df


def collapse_rare(
    df: DataFrame, col: str, min_count: int, other: str = OTHER
) -> DataFrame:
    """Replace values that occur in fewer than `min_count` rows with `other`, preserving nulls."""
    return collapse_unlisted(
        df, col, frequent_groups(df, col, more_than=min_count - 1), other
    )


def collapse_rare_fraction(
    df: DataFrame, col: str, fraction: float = 0.01, other: str = OTHER
) -> DataFrame:
    """Like `collapse_rare`, with the threshold as a `fraction` of all rows, including null rows."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    counts_df = checkpoint(df.groupBy(column(col)).agg(count("*").alias("n_rows")))
    total = counts_df.agg(F.sum("n_rows")).first()[0] or 0
    # In binary floating point 700 * 0.01 exceeds 7, which would treat a value at exactly 1% as rare.
    min_count = math.ceil(Fraction(str(fraction)) * total)
    return collapse_unlisted(
        df, col, counts_df.filter(F.col("n_rows") >= min_count), other
    )


def impute_from_group(
    df: DataFrame, key: str, col: str, source: str = "source"
) -> DataFrame:
    """Fill missing values of `col` with the maximum value among rows with the same key.

    `source` records each value's origin: 'own', 'group', or 'none' if it stays null. Only the
    rows that can be filled are shuffled.
    """
    is_fillable = is_missing(df, col) & column(key).isNotNull()
    passthrough_df = df.filter(~is_fillable).withColumns(
        {col: present_value(df, col), source: lit("own")}
    )
    imputed_df = lookup(
        df.filter(is_fillable).drop(col), key_value_map(df, key, col), key
    )
    merged_df = passthrough_df.unionByName(imputed_df.withColumn(source, lit("group")))
    return merged_df.withColumn(
        source, when(column(col).isNull(), "none").otherwise(column(source))
    )


def collapse_unlisted(
    df: DataFrame, col: str, allowed_df: DataFrame, other: str = OTHER
) -> DataFrame:
    """Replace values of `col` that are not in `allowed_df[col]` with `other`, preserving nulls."""
    flagged_df = flag_membership_inline(df, allowed_df, col, "_listed")
    collapsed_value = when(
        F.col("_listed") | column(col).isNull(), column(col)
    ).otherwise(other)
    return flagged_df.withColumn(col, collapsed_value).drop("_listed")
