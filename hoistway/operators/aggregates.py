"""Grouped counts and summaries. Rows with a missing group key are excluded.

All operators use partial aggregation before the shuffle, so a hot key contributes only one row
per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    least,
    lit,
    min_by,
    octet_length,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hoistway.functions.names import column, columns, as_list
from hoistway.operators.filters import filter_missing, present_value
from hoistway.operators.joins import flag_membership_inline, join_row_counts, lookup
from hoistway.operators.ordering import add_running_total
from hoistway.operators.skew import HotKeys
from hoistway.storage import checkpoint

PART_BYTES = 1 << 20

Keys = str | Sequence[str]


def group_by_non_null_keys(
    df: DataFrame, keys: Keys, also: Sequence[str] = ()
) -> GroupedData:
    """Drop rows missing any of `keys`, then group by `keys` and the nullable columns in `also`."""
    for key in as_list(keys):
        df = filter_missing(df, key, missing=False)
    return df.groupBy(*columns(keys), *columns(also))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(100.0 * part, total)


def group_counts(
    df: DataFrame,
    keys: Keys,
    count_cols: Mapping[str, str] | None = None,
    size: str = "n_rows",
) -> DataFrame:
    """Count each group's rows (as `size`) and its non-missing values per column.

    `count_cols` maps the columns to count to their output names. By default every non-key column
    is counted under its own name.
    """
    if count_cols is None:
        count_cols = {name: name for name in df.columns if name not in as_list(keys)}
    return group_by_non_null_keys(df, keys).agg(
        count("*").alias(size),
        *[
            count(present_value(df, name)).alias(out)
            for name, out in count_cols.items()
        ],
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count the rows per value as `n_rows`, ordered by descending count and then by value."""
    return group_counts(df, col, {}).orderBy(desc("n_rows"), column(col))


def frequent_groups(
    df: DataFrame,
    keys: Keys,
    more_than: int,
    count_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `group_counts` for the groups with strictly more than `more_than` rows."""
    return group_counts(df, keys, count_cols or {}).filter(F.col("n_rows") > more_than)


def filter_group_size(
    df: DataFrame,
    keys: Keys,
    more_than: int,
    size: str = "n_group_rows",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Keep rows in groups of strictly more than `more_than` rows, adding the count as `size`."""
    large_groups_df = frequent_groups(df, keys, more_than).withColumnRenamed(
        "n_rows", size
    )
    return lookup(df, large_groups_df, keys, "inner", hot_keys)


def count_combinations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count distinct combinations of `cols` with no missing values, as one `n_combinations` row."""
    return group_counts(df, cols, {}).agg(count("*").alias("n_combinations"))


def percent_where(df: DataFrame, predicate: Column, **also: Column) -> DataFrame:
    """Return one row with `n_rows`, `n_matching`, `percent` and a count per predicate in `also`."""
    return df.agg(
        count("*").alias("n_rows"),
        count_if(predicate).alias("n_matching"),
        *[count_if(condition).alias(name) for name, condition in also.items()],
    ).withColumn("percent", percent(F.col("n_matching"), F.col("n_rows")))


def mean_rows_per_key(
    entities_df: DataFrame, events_df: DataFrame, key: str
) -> DataFrame:
    """Return one row with the mean row count per key of `entities_df` left-joined to `events_df`.

    The join is not materialised. `rows_per_key` counts an entity row without events as one row,
    as the left join would; `events_per_key` counts it as zero.
    """
    n_joined_rows = F.col("n_pairs") + F.col("n_left") - F.col("n_left_matched")
    return join_row_counts(entities_df, events_df, key).select(
        F.col("n_left_keys").alias("n_keys"),
        F.col("n_pairs").alias("n_event_rows"),
        n_joined_rows.alias("n_joined_rows"),
        try_divide(n_joined_rows, "n_left_keys").alias("rows_per_key"),
        try_divide("n_pairs", "n_left_keys").alias("events_per_key"),
    )


def nulls_last(order_by: Sequence[str]) -> Column:
    """Build a struct sort key that orders by each column ascending, with nulls last."""
    fields = [part for key in columns(order_by) for part in (key.isNull(), key)]
    return struct(*[field.alias(f"_{index}") for index, field in enumerate(fields)])


def first_per_group(
    df: DataFrame, key: Keys, order_by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Return the first non-missing value of each of `cols` per group.

    The values may come from different rows.
    """
    ranked_df = df.withColumn("_rank", nulls_last(order_by))
    agg_exprs = []
    for name in cols:
        rank_if_present = when(present_value(df, name).isNotNull(), F.col("_rank"))
        agg_exprs.append(min_by(column(name), rank_if_present).alias(name))
    return group_by_non_null_keys(ranked_df, key).agg(*agg_exprs)


def key_value_map(
    df: DataFrame, key: str, value: str, distinct: str | None = None
) -> DataFrame:
    """Return the maximum value per key. `distinct` names an optional distinct count column."""
    agg_exprs = [F.max(column(value)).alias(value)]
    if distinct:
        agg_exprs.append(count_distinct(column(value)).alias(distinct))
    return group_by_non_null_keys(filter_missing(df, value, missing=False), key).agg(
        *agg_exprs
    )


def score_summary(df: DataFrame, keys: Keys, score: str) -> DataFrame:
    """Compute `n_scores`, `mean` and population `std` per group, or overall if `keys` is empty."""
    value = present_value(df, score)
    return group_by_non_null_keys(df, keys).agg(
        count(value).alias("n_scores"),
        avg(value).alias("mean"),
        stddev_pop(value).alias("std"),
    )


def concat_text_parts(
    df: DataFrame,
    key: str,
    text: str,
    order_by: Sequence[str],
    sep: str = " ",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Concatenate each group's texts in order, split into parts of bounded size.

    The output columns are key, `part`, `n_texts` and text. Parts are numbered from 0 in each group,
    and a new one starts after every `part_bytes`, so a part exceeds that by at most one text.
    Groups that need several parts are identified by their exact sizes and ordered with a
    distributed sort, so no task holds more than one part of them.
    """
    size = least(octet_length(column(text)) + len(sep.encode()), lit(part_bytes))
    texts_df = df.filter(column(key).isNotNull() & column(text).isNotNull()).withColumn(
        "_size", size
    )
    group_sizes_df = texts_df.groupBy(column(key)).agg(
        F.sum("_size").alias("_group_size")
    )
    large_groups_df = checkpoint(
        group_sizes_df.filter(F.col("_group_size") > part_bytes)
    )
    parts_df = texts_df.withColumn("part", lit(0).cast("bigint"))
    if large_groups_df.isEmpty():
        # Partition by the key alone so the parts can be concatenated without a second shuffle.
        parts_df = parts_df.repartition(column(key))
    else:
        flagged_df = flag_membership_inline(parts_df, large_groups_df, key, "_is_large")
        offsets_df = add_running_total(
            flagged_df.filter("_is_large"), [key, *order_by, text], "_size", "_end"
        )
        joined_df = lookup(
            offsets_df,
            add_running_total(large_groups_df, key, "_group_size", "_group_end"),
            key,
        )
        part = expr(f"(_end - _size - _group_end + _group_size) div {part_bytes}")
        split_df = joined_df.withColumn("part", part).select(
            *columns(flagged_df.columns)
        )
        parts_df = flagged_df.filter("NOT _is_large").unionByName(split_df)
    return parts_df.groupBy(column(key), "part").agg(
        count("*").alias("n_texts"), _join_in_order(text, nulls_last(order_by), sep)
    )


def concat_text(
    df: DataFrame,
    key: str,
    text: str,
    order_by: Sequence[str],
    sep: str = " ",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Concatenate each group's texts, ordered by `order_by` and then by text, and add `n_texts`.

    Each result must fit within Spark's 2 GB value limit; use `concat_text_parts` for larger groups.
    """
    return (
        concat_text_parts(df, key, text, order_by, sep, part_bytes)
        .groupBy(column(key))
        .agg(
            F.sum("n_texts").alias("n_texts"), _join_in_order(text, F.col("part"), sep)
        )
    )


def _join_in_order(text: str, sort_key: Column, sep: str) -> Column:
    entries = collect_list(struct(sort_key.alias("rank"), column(text).alias("text")))
    return array_join(sort_array(entries)["text"], sep).alias(text)
