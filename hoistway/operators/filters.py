"""Row filters with explicit rules for missing values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType

from hoistway.functions.names import column
from hoistway.functions.strings import first_tokens_differ
from hoistway.functions.values import differs


def is_missing(df: DataFrame, col: str) -> Column:
    """Return a predicate that is true for nulls, and for NaN in floating-point columns."""
    if isinstance(df.schema[col].dataType, (DoubleType, FloatType)):
        return column(col).isNull() | isnan(column(col))
    return column(col).isNull()


def present_value(df: DataFrame, col: str) -> Column:
    """Return `col` with missing values normalized to null so that aggregates skip them."""
    return when(~is_missing(df, col), column(col))


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Keep rows where `col` equals `value`. Matching is case- and whitespace-sensitive."""
    return df.filter(column(col) == lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep rows where `col` exactly matches one of `values`."""
    return df.filter(column(col).isin(*values))


def exclude_value(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Drop rows matching the sentinel `value`, cast to the column's type. Keep missing values."""
    return df.filter(~column(col).eqNullSafe(lit(value).cast(df.schema[col].dataType)))


def filter_missing(df: DataFrame, col: str, missing: bool = True) -> DataFrame:
    """Keep rows where `col` is missing, or where it is present if `missing=False`."""
    return df.filter(is_missing(df, col) if missing else ~is_missing(df, col))


def filter_mismatch(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep rows where the two columns differ or either is null."""
    return df.filter(differs(left_col, right_col))


def filter_token_mismatch(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep the subset of `filter_mismatch` rows whose first tokens also differ."""
    return df.filter(first_tokens_differ(left_col, right_col))
