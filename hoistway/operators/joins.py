"""Joins, lookups and membership tests. Null keys never match, and hot keys are salted.

Operators that accept `hot` detect the hot keys of their first DataFrame by default. If that
DataFrame is expensive to compute, pass the hot keys of its upstream table instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from hoistway.functions.names import column, as_list, quote
from hoistway.operators.bounds import collect_if_small
from hoistway.operators.columns import require_distinct_names, select_columns
from hoistway.operators.filters import filter_token_mismatch
from hoistway.operators.skew import HotKeys, detect_hot_keys, salted_join

SUFFIXES = ("_x", "_y")


def join_inner(
    left: DataFrame, right: DataFrame, on: str, hot: HotKeys | None = None
) -> DataFrame:
    """Inner join two DataFrames, suffixing overlapping non-key columns with _x and _y."""
    return _join_with_skew_handling(left, right, on, "inner", hot)


def join_left(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left outer join two DataFrames, suffixing overlapping columns as in `join_inner`."""
    return _join_with_skew_handling(left, right, on, "left")


def join_full(
    left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] | None = None
) -> DataFrame:
    """Full outer join two DataFrames, suffixing overlapping columns as in `join_inner`.

    If `sides` labels the two inputs, add a `found_in` column with the row's source label or 'both'.
    """
    if sides is None:
        return _join_with_skew_handling(left, right, on, "full")
    joined = _join_with_skew_handling(
        left.withColumn("_left", lit(True)),
        right.withColumn("_right", lit(True)),
        on,
        "full",
    )
    found_in = (
        when(col("_right").isNull(), sides[0])
        .when(col("_left").isNull(), sides[1])
        .otherwise("both")
    )
    return joined.withColumn("found_in", found_in).drop("_left", "_right")


def join_many(dfs: Sequence[DataFrame], on: str) -> DataFrame:
    """Inner join multiple DataFrames on one key, in the order given."""
    joined, joined_hot = dfs[0], detect_hot_keys(dfs[0], on)
    for df in dfs[1:]:
        hot = detect_hot_keys(df, on)
        joined = salted_join(
            *suffix_overlapping_columns(joined, df, on), on, "inner", joined_hot, hot
        )
        joined_hot = {
            key: max(joined_hot.get(key, 1), hot.get(key, 1))
            for key in [*joined_hot, *hot]
        }
    return joined


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a lookup table with unique keys. Unmatched rows get nulls, or are dropped if 'inner'."""
    keys = as_list(on)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    require_distinct_names([*df.columns, *value_cols])
    hot = detect_hot_keys(df, keys[0]) if hot is None else hot
    return select_columns(
        salted_join(df, lookup_df, keys, how, hot), [*df.columns, *value_cols]
    )


def attach_columns(
    df: DataFrame,
    other: DataFrame,
    left_on: str,
    right_on: str,
    cols: Sequence[str],
    fill: Any = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `cols` from `other` where its unique `right_on` equals `left_on`; default to `fill`."""
    lookup_df = select_columns(other, [right_on, *cols]).toDF(left_on, *cols)
    joined = lookup(df, lookup_df, left_on, hot=hot)
    return joined.withColumns(
        {name: coalesce(column(name), lit(fill)) for name in cols}
    )


def flag_membership(
    df: DataFrame, other: DataFrame, on: str, out: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add a non-null flag `out` for whether the key exists in `other`, without duplicating rows."""
    key_flags = _distinct_keys(other, on).withColumn(out, lit(True))
    return attach_columns(df, key_flags, on, on, [out], fill=False, hot=hot)


def flag_membership_inline(
    df: DataFrame, values: DataFrame, on: str, out: str
) -> DataFrame:
    """Like `flag_membership`, but inline `values` when it is small to avoid shuffling `df`."""
    rows = collect_if_small(values.select(column(on)))
    if rows is None:
        return flag_membership(df, values, on, out)
    is_member = column(on).isin([row[0] for row in rows if row[0] is not None])
    return df.withColumn(out, coalesce(is_member, lit(False)))


def join_semi(
    df: DataFrame, other: DataFrame, on: str, hot: HotKeys | None = None
) -> DataFrame:
    """Keep rows whose key exists in `other`."""
    return lookup(df, _distinct_keys(other, on), on, "semi", hot)


def join_anti(
    df: DataFrame, other: DataFrame, on: str, hot: HotKeys | None = None
) -> DataFrame:
    """Keep rows whose key does not exist in `other`. Null keys in `other` are ignored."""
    return lookup(df, _distinct_keys(other, on), on, "anti", hot)


def drop_conflicting_keys(
    df: DataFrame, key: str, left_col: str, right_col: str, hot: HotKeys | None = None
) -> DataFrame:
    """Drop all rows for a key if the two columns' first tokens differ in any of its rows."""
    return join_anti(df, filter_token_mismatch(df, left_col, right_col), key, hot)


def join_row_counts(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return one row of join cardinality statistics from per-key counts, without running the join.

    `n_pairs` is the inner join's row count. For the left side, `n_left` counts all rows,
    `n_left_null` rows with a null key, `n_left_matched` matched rows, `n_left_keys` distinct keys
    and `n_left_unmatched_keys` distinct unmatched keys. The right side has equivalent columns.
    """
    key = quote(on)
    key_counts = (
        left.selectExpr(f"{key} AS key", "1 AS left_rows", "0 AS right_rows")
        .unionByName(
            right.selectExpr(f"{key} AS key", "0 AS left_rows", "1 AS right_rows")
        )
        .groupBy("key")
        .agg(expr("sum(left_rows) AS left_rows"), expr("sum(right_rows) AS right_rows"))
    )
    totals = {"n_pairs": "sum(if(key IS NULL, 0, left_rows * right_rows))"}
    for side, other_rows in (("left", "right_rows"), ("right", "left_rows")):
        rows = f"{side}_rows"
        has_key = f"key IS NOT NULL AND {rows} > 0"
        totals |= {
            f"n_{side}": f"sum({rows})",
            f"n_{side}_null": f"sum({rows}) FILTER (WHERE key IS NULL)",
            f"n_{side}_matched": f"sum({rows}) FILTER (WHERE {has_key} AND {other_rows} > 0)",
            f"n_{side}_keys": f"count_if({has_key})",
            f"n_{side}_unmatched_keys": f"count_if({has_key} AND {other_rows} = 0)",
        }
    return key_counts.selectExpr(
        *[f"coalesce({sql}, 0) AS {name}" for name, sql in totals.items()]
    )


def _join_with_skew_handling(
    left: DataFrame, right: DataFrame, on: str, how: str, hot: HotKeys | None = None
) -> DataFrame:
    hot = detect_hot_keys(left, on) if hot is None else hot
    left, right = suffix_overlapping_columns(left, right, on)
    return salted_join(left, right, on, how, hot, detect_hot_keys(right, on))


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with `SUFFIXES` appended to shared column names other than `on`."""
    shared = (set(left.columns) & set(right.columns)) - {on}
    left, right = (
        df.toDF(*[name + suffix if name in shared else name for name in df.columns])
        for df, suffix in zip((left, right), SUFFIXES)
    )
    require_distinct_names(
        [*left.columns, *(name for name in right.columns if name != on)]
    )
    return left, right


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(column(key)).filter(column(key).isNotNull()).distinct()
