"""Licence reports by device location, status and expiry date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from hoistway.functions.dates import date_parts, parse_date, year_month_label
from hoistway.functions.strings import address_region
from hoistway.operators.aggregates import group_counts
from hoistway.operators.calendar import count_by_month_of_year, year_month_report
from hoistway.operators.filters import exclude_value, filter_equals
from hoistway.plans.options import ReadOptions
from hoistway.plans.outputs import quarantine_rows
from hoistway.schemas import DEVICE, LICENCE_LOCATION
from hoistway.sources.csv_tables import write_csv
from hoistway.sources.tables import read_table
from hoistway.storage import (
    checkpoint,
    join_path,
    require_disjoint_paths,
    create_run_dir,
)

ACTIVE = "ACTIVE"
EXPIRY = "licenseexpirydate"
NO_EXPIRY = "0"

_NON_NULL_COUNT_ALIASES = {
    EXPIRY: "n_expiry",
    "licenseholderaddress": "n_holder_address",
    "billingaddress": "n_billing_address",
}


def filter_active(licences: DataFrame) -> DataFrame:
    return filter_equals(licences, "licensestatus", ACTIVE)


def count_expiries(licences: DataFrame, output: str) -> DataFrame:
    """Count licences by status and `expiry_date`.

    Unparseable dates are quarantined in `<output>/unreadable_expiry`. Aggregating first means
    each date string is parsed once per group rather than once per licence.
    """
    with_expiry = exclude_value(
        licences.filter(col(EXPIRY).isNotNull()), EXPIRY, NO_EXPIRY
    )
    raw_counts = with_expiry.groupBy("licensestatus", EXPIRY).agg(
        count("*").alias("n_licences")
    )
    expiry_counts = checkpoint(raw_counts.withColumn("expiry_date", parse_date(EXPIRY)))
    unparseable = expiry_counts.filter(col("expiry_date").isNull()).drop("expiry_date")
    quarantine_rows(
        unparseable, join_path(output, "unreadable_expiry"), "unreadable expiry texts"
    )
    return expiry_counts


def count_expiries_by_calendar_month(expiry_counts: DataFrame) -> DataFrame:
    months = count_by_month_of_year(
        filter_active(expiry_counts), "expiry_date", "n_licences"
    )
    return months.toDF("expiry_month", "month_name", "n_licences")


def find_peak_expiry_months(expiry_counts: DataFrame, threshold: int = 5) -> DataFrame:
    scopes = when(col("licensestatus") == ACTIVE, lit(["active", "all"]))
    scoped = expiry_counts.withColumn(
        "licence_scope", explode(scopes.otherwise(lit(["all"])))
    )
    months = year_month_report(
        scoped, "expiry_date", threshold, ["licence_scope"], "n_licences"
    )
    return months.toDF(
        "licence_scope", "expiry_year", "expiry_month", "n_licences", "month_label"
    )


def run_expiry_calendar(
    spark: SparkSession,
    licences: str,
    output: str,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Write licence expiry counts by calendar month and by year-month as CSV."""
    require_disjoint_paths(spark, output, licences)
    expiry_counts = count_expiries(options.read(spark, licences, "licences"), output)
    peak_months = find_peak_expiry_months(expiry_counts)
    write_csv(
        count_expiries_by_calendar_month(expiry_counts),
        join_path(output, "by_calendar_month"),
    )
    write_csv(peak_months, join_path(output, "by_year_month"))
    return peak_months


def active_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active licences with the province and country parsed from the location suffix."""
    licences = filter_active(read_table(spark, data_dir, "licences"))
    return licences.withColumns(address_region(LICENCE_LOCATION))


def licence_province_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count licences and non-null field values per province."""
    licences = read_table(spark, data_dir, "licences").withColumns(
        address_region(LICENCE_LOCATION)
    )
    count_aliases = {"licensestatus": "n_status", **_NON_NULL_COUNT_ALIASES}
    return group_counts(licences, "province", count_aliases, "n_licences")


def licence_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count licences and non-null field values per status."""
    count_aliases = {LICENCE_LOCATION: "n_location", **_NON_NULL_COUNT_ALIASES}
    licences = read_table(spark, data_dir, "licences")
    return group_counts(licences, "licensestatus", count_aliases, "n_licences")


def licence_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence's parsed expiry date, date parts and parse status."""
    parsed = read_table(spark, data_dir, "licences").withColumn(
        "expiry_date", parse_date(EXPIRY)
    )
    parts = date_parts("expiry_date")
    return parsed.select(
        DEVICE,
        _parse_status().alias("parse_status"),
        "expiry_date",
        parts["year"].alias("expiry_year"),
        parts["month_name"].alias("month_name"),
        (parts["month"] - 1).alias("month_ordinal"),
        year_month_label("expiry_date").alias("month_label"),
    )


def licence_expiry_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active licences by expiry month across all years to show seasonality."""
    licences = filter_active(read_table(spark, data_dir, "licences"))
    return count_expiries_by_calendar_month(
        count_expiries(licences, create_run_dir(spark, "expiry"))
    )


def licence_expiry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-months with more than five expiries, for active and for all licences."""
    licences = read_table(spark, data_dir, "licences")
    return find_peak_expiry_months(
        count_expiries(licences, create_run_dir(spark, "expiry"))
    )


def _parse_status() -> Column:
    return (
        when(col(EXPIRY).isNull(), "missing")
        .when(col(EXPIRY) == NO_EXPIRY, "placeholder")
        .when(col("expiry_date").isNull(), "unreadable")
        .otherwise("ok")
    )
