"""Column expressions for missing values, null-aware comparisons and strict numeric parsing."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    from_json,
    isnan,
    lit,
    nullif,
    when,
)

from hoistway.functions.names import ColumnOrName, column

# Strings that represent null in source CSV files.
MISSING_MARKERS = ("", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan")

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Inferred types from narrowest to widest; `type_rank` returns an index into this tuple.
INFERRED_TYPES = ("empty", "bigint", "double", "string")


def nan_to_null(number: ColumnOrName) -> Column:
    return when(~isnan(column(number)), column(number))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(column(number)) < float("inf")


def marker_to_null(
    value: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    return when(~column(value).isin(*markers), column(value))


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return true if the values are unequal or either is null, including when both are null."""
    return coalesce(column(left) != column(right), lit(True))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional minus sign and up to 18 digits as bigint. Other values return null."""
    return when(column(text).rlike(INTEGER_PATTERN), column(text).try_cast("bigint"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as double. Other values return null."""
    return when(column(text).rlike(DECIMAL_PATTERN), column(text).try_cast("double"))


def type_rank(value: ColumnOrName) -> Column:
    """Return the index of the narrowest type in `INFERRED_TYPES` that can represent the value.

    A column's inferred type is given by the maximum rank of its values.
    """
    text_col = column(value)
    return (
        when(text_col.isNull(), 0)
        .when(text_col.rlike(INTEGER_PATTERN), 1)
        .when(text_col.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def category_ordinal(value: ColumnOrName, categories: Sequence) -> Column:
    """Return the zero-based index of a value in `categories`, or null if it is not listed."""
    position = array_position(lit(list(categories)), column(value))
    return nullif(position, lit(0)) - 1
