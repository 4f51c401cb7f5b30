"""Categorical encoding: one-hot indicators, count vectors and label codes.

Each level of a column is named `<COLUMN>_<value>`. A vocabulary lists these names grouped by
column, in code-point order within each column. Reuse the training vocabulary when scoring; unseen
levels are ignored. Results are arrays; use `columns.expand_array` to export one column per level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from hoistway.functions.names import ColumnOrName, column, columns, as_list
from hoistway.functions.values import array_literal, category_ordinal
from hoistway.operators.aggregates import Keys, group_by_non_null_keys, nulls_last
from hoistway.operators.bounds import collect_if_small
from hoistway.operators.cleaning import drop_missing
from hoistway.operators.joins import lookup
from hoistway.operators.ordering import row_position

# Each count column adds a comparison per row, and whole-stage codegen is limited to 100 fields.
MAX_COUNT_COLUMNS = 100

Levels = Mapping[str, Sequence[str]]


def level_prefix(col: str) -> str:
    return f"{col.upper()}_"


def vocabulary(
    df: DataFrame, cols: Sequence[str], names: ColumnOrName | None = None
) -> list[str]:
    """Return the distinct levels of `cols`, read from the array column `names` if provided."""
    if names is None:
        levels_df = category_counts(df, [], cols)
    else:
        levels_df = df.select(explode(column(names))).distinct()
    return sort_by_vocabulary_order([row[0] for row in levels_df.collect()], cols)


def sort_by_vocabulary_order(names: Sequence[str], cols: Sequence[str]) -> list[str]:
    levels = sorted(names)
    prefixes = map(level_prefix, cols)
    by_column = (
        level for prefix in prefixes for level in levels if level.startswith(prefix)
    )
    return list(dict.fromkeys(by_column))


def one_hot(
    df: DataFrame,
    cols: Sequence[str],
    levels: Sequence[str] | None = None,
    keep: bool = False,
) -> tuple[DataFrame, list[str]]:
    """One-hot encode `cols` as `indicators` (0 or 1 per level) and `set_names` (active levels).

    Return the encoded DataFrame and its vocabulary. Set `keep` to retain the input columns.
    """
    levels = vocabulary(df, cols) if levels is None else list(levels)
    segments, set_names, remaining = [], [], levels
    for name in cols:
        prefix = level_prefix(name)
        col_levels = [level for level in remaining if level.startswith(prefix)]
        if col_levels != remaining[: len(col_levels)]:
            raise ValueError("The vocabulary must list its levels column by column")
        remaining = remaining[len(col_levels) :]
        string_col = column(name).cast("string")
        values = array_literal(
            [level.removeprefix(prefix) for level in col_levels], "string"
        )
        position = array_position(values, string_col).cast("int")
        segments.append(_one_hot_vector(position, len(col_levels)))
        set_names.append(when(position > 0, concat(lit(prefix), string_col)))
    if remaining:
        raise ValueError(f"The levels {remaining} belong to none of {list(cols)}")
    encoded = df.withColumns(
        {"indicators": concat(*segments), "set_names": array_compact(array(*set_names))}
    )
    return (encoded if keep else encoded.drop(*cols)), levels


def category_counts(df: DataFrame, keys: Keys, cols: Sequence[str]) -> DataFrame:
    """Count rows per observed key and level, returning the keys, `feature` and `n_rows`."""
    return (
        _level_counts(df, keys, cols).filter(F.col("feature").isNotNull()).drop("_kind")
    )


def collect_levels_if_small(df: DataFrame, cols: Sequence[str]) -> Levels | None:
    """Return each column's distinct values in code-point order, or None if they can't be inlined."""
    rows = collect_if_small(
        _level_counts(df, [], cols).select("_kind", "feature").dropna()
    )
    # Invalid UTF-8 bytes are collected as U+FFFD and would no longer match the stored value.
    if rows is None or any("\ufffd" in feature for _, feature in rows):
        return None
    levels = {name: [] for name in cols}
    for col_index, feature in sorted(rows):
        levels[cols[col_index]].append(
            feature.removeprefix(level_prefix(cols[col_index]))
        )
    return levels


def category_count_lists(
    df: DataFrame,
    keys: Keys,
    cols: Sequence[str],
    carry: Sequence[str] = (),
    levels: Levels | None = None,
) -> DataFrame:
    """Return one row per key with its levels (`features`, in vocabulary order) and their `counts`.

    The arrays are built from aggregated counts, so their length is bounded by the vocabulary size
    regardless of the key's `n_rows`. Keys with only null values get empty arrays. The string
    columns in `carry` are passed through and must be constant per key; rows with a missing value
    in any of them are dropped.

    `levels` can supply all values of `cols` and `carry`, as returned by `collect_levels_if_small`.
    At low cardinality, this needs one shuffle with a row per key instead of two shuffles with a
    row per key and level.
    """
    if levels and sum(len(levels[name]) for name in cols) <= MAX_COUNT_COLUMNS:
        counts_df = _aggregate_levels_wide(df, keys, cols, carry, levels)
    else:
        counts_df = _aggregate_levels_long(df, [*as_list(keys), *carry], cols)
    array_cols = {
        "features": F.col("_entries.feature"),
        "counts": F.col("_entries.n_rows"),
    }
    return counts_df.withColumns(array_cols).drop("_entries")


def densify_counts(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Convert the sparse output of `category_count_lists` to `counts` with one entry per level."""
    names = array_literal(levels, "string")

    def build_entry(name: Column, count: Column) -> Column:
        return struct(
            array_position(names, name).cast("int").alias("place"), count.alias("n")
        )

    def zero_pad(vector: Column, size: Column) -> Column:
        return concat(
            vector, array_repeat(lit(0).cast("bigint"), size - F.size(vector))
        )

    # Iterate over sparse entries so cost scales with the key's levels, not the vocabulary size.
    entries = F.filter(
        zip_with("features", "counts", build_entry), lambda entry: entry["place"] > 0
    )
    counts = aggregate(
        sort_array(entries),
        array_literal([], "bigint"),
        lambda acc, entry: concat(zero_pad(acc, entry["place"] - 1), array(entry["n"])),
        lambda acc: zero_pad(acc, lit(len(levels))),
    )
    return df.withColumn("counts", counts).drop("features")


def factorize(
    df: DataFrame, col: str, order_by: Sequence[str], out: str = "label"
) -> DataFrame:
    """Label-encode `col` from 0 in order of first appearance by `order_by`; use -1 if missing."""
    first_seen = group_by_non_null_keys(df, col).agg(
        F.min(nulls_last(order_by)).alias("_first")
    )
    categories = collect_if_small(
        first_seen.orderBy("_first", column(col)).select(column(col))
    )
    if categories is None:
        encoded = lookup(
            df, row_position(first_seen, ["_first", col], out).drop("_first"), col
        )
    else:
        encoded = df.withColumn(
            out, category_ordinal(col, [row[0] for row in categories])
        )
    return encoded.withColumn(out, coalesce(column(out), lit(-1)))


def _one_hot_vector(place: Column, size: int) -> Column:
    """Build an array of `size` zeros, setting the 1-based index `place` to 1 if it is positive."""

    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0), count)

    vector = concat(zeros(place - 1), array(lit(1)), zeros(size - place))
    return when(place > 0, vector).otherwise(zeros(size))


def _aggregate_levels_wide(
    df: DataFrame, keys: Keys, cols: Sequence[str], carry: Sequence[str], levels: Levels
) -> DataFrame:
    """Compute `n_rows` and level counts per key, using one count column per level."""

    def aggregate_carry_column(name: str) -> Column:
        # Aggregate the ordinal, since aggregating a string forces a sort-based aggregation.
        ordinal = F.max(category_ordinal(name, levels[name])).cast("int")
        return get(array_literal(levels[name], "string"), ordinal).alias(name)

    pairs = [(name, value) for name in cols for value in levels[name]]
    names = array_literal(
        [level_prefix(name) + value for name, value in pairs], "string"
    )
    counts = array(
        *[count_if(column(name).cast("string") == value) for name, value in pairs]
    )
    entries = arrays_zip(
        names.alias("feature"), counts.cast("array<bigint>").alias("n_rows")
    )
    return group_by_non_null_keys(drop_missing(df, carry), keys).agg(
        *map(aggregate_carry_column, carry),
        F.count("*").alias("n_rows"),
        F.filter(entries, lambda entry: entry["n_rows"] > 0).alias("_entries"),
    )


def _aggregate_levels_long(df: DataFrame, keys: Keys, cols: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and level counts at any cardinality, using one row per key and level."""
    entry = when(F.col("feature").isNotNull(), struct("_kind", "feature", "n_rows"))
    return (
        _level_counts(df, keys, cols)
        .groupBy(*columns(keys))
        .agg(
            F.sum(when(F.col("_kind") == 0, F.col("n_rows"))).alias("n_rows"),
            sort_array(collect_list(entry)).alias("_entries"),
        )
    )


def _level_counts(df: DataFrame, keys: Keys, cols: Sequence[str]) -> DataFrame:
    """Count rows per key, column and value, adding level prefixes only after aggregation."""
    values = array(*[value.cast("string") for value in columns(cols)])
    unpivoted = df.select(*columns(keys), posexplode(values).alias("_kind", "_value"))
    prefix = lit(list(map(level_prefix, cols)))[F.col("_kind")]
    return (
        group_by_non_null_keys(unpivoted, keys, also=["_kind", "_value"])
        .agg(F.count("*").alias("n_rows"))
        .select(
            *columns(keys), "_kind", concat(prefix, "_value").alias("feature"), "n_rows"
        )
    )
