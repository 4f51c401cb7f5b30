"""Operators for renaming, validating and selecting columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hoistway.functions.names import normalize_name, quote


def require_distinct_names(names: Iterable[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case all column names and remove their spaces; raise if this creates duplicates."""
    names = [normalize_name(name) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def require_columns(
    df: DataFrame,
    names: Sequence[str],
    source: str = "The input",
    keep_extra: bool = False,
) -> DataFrame:
    """Select the columns in `names`, ignoring case and spacing; raise if any is missing.

    With `keep_extra`, the remaining columns are appended under their normalised names.
    """
    normalized_df = normalize_columns(df)
    required_cols = [normalize_name(name) for name in names]
    missing_cols = [
        name for name in names if normalize_name(name) not in normalized_df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"{source} lacks the required columns {missing_cols}; it has {df.columns}"
        )
    extra_cols = columns_except(normalized_df, required_cols) if keep_extra else []
    return select_columns(normalized_df, [*required_cols, *extra_cols]).toDF(
        *names, *extra_cols
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in names]


def select_columns(df: DataFrame, cols: Sequence[str] | slice) -> DataFrame:
    """Select columns by literal name, or by position if `cols` is a slice."""
    names = df.columns[cols] if isinstance(cols, slice) else cols
    return df.selectExpr(*map(quote, names))


def select_matching(
    df: DataFrame, patterns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select columns whose names contain a regex match, in pattern order, followed by `keep`."""
    matches = [
        name for pattern in patterns for name in df.columns if re.search(pattern, name)
    ]
    return select_columns(df, list(dict.fromkeys([*matches, *keep])))


def expand_array(df: DataFrame, col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one named column per element, at the same position."""
    position = df.columns.index(col)
    before = df.columns[:position]
    after = df.columns[position + 1 :]
    require_distinct_names([*before, *names, *after])
    element_exprs = [f"get({quote(col)}, {index})" for index in range(len(names))]
    aliased_exprs = [
        f"{expr} AS {quote(name)}" for expr, name in zip(element_exprs, names)
    ]
    return df.selectExpr(*map(quote, before), *aliased_exprs, *map(quote, after))


def expand_vector(df: DataFrame, col: str, dim: int, prefix: str) -> DataFrame:
    """Replace a vector column with the columns `<prefix>0` to `<prefix><dim - 1>`."""
    return expand_array(df, col, [f"{prefix}{index}" for index in range(dim)])
