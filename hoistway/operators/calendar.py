"""Counts by calendar month. `weight` names a count column if the input is pre-aggregated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, trunc, year

from hoistway.functions.dates import month_name, year_month_label
from hoistway.functions.names import column, columns


def count_by_month_of_year(
    df: DataFrame, date: str, weight: str | None = None
) -> DataFrame:
    """Count rows by month across all years.

    Returns twelve rows in calendar order with `month`, `month_name` and `n_rows`.
    """
    dated_df = df.filter(column(date).isNotNull()).select(
        month(column(date)).alias("month"), _weight_column(weight).alias("n_rows")
    )
    all_months_df = df.sparkSession.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("month"), lit(0).alias("n_rows")
    )
    return (
        dated_df.unionByName(all_months_df)
        .groupBy("month")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select("month", month_name("month").alias("month_name"), "n_rows")
        .orderBy("month")
    )


def year_month_report(
    df: DataFrame,
    date: str,
    more_than: int = 5,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the months with more than `more_than` rows, in chronological order.

    The output has `year`, `month`, `n_rows` and `label`. With `keys`, months are counted per group.
    """
    return (
        df.filter(column(date).isNotNull())
        .groupBy(*columns(keys), trunc(column(date), "month").alias("_first_day"))
        .agg(F.sum(_weight_column(weight)).alias("n_rows"))
        .filter(col("n_rows") > more_than)
        .select(
            *columns(keys),
            year("_first_day").alias("year"),
            month("_first_day").alias("month"),
            "n_rows",
            year_month_label("_first_day").alias("label"),
        )
        .orderBy(*columns(keys), "year", "month")
    )


def _weight_column(name: str | None) -> Column:
    return lit(1) if name is None else column(name)
