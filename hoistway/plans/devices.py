"""Jobs and reports that join devices with their inspections and other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hoistway.functions.dates import parse_timestamp
from hoistway.functions.values import nan_to_null
from hoistway.operators.aggregates import (
    group_by_non_null_keys,
    mean_rows_per_key,
    value_counts,
)
from hoistway.operators.cleaning import collapse_rare_fraction
from hoistway.operators.joins import join_full, join_left, join_many
from hoistway.plans.options import ReadOptions
from hoistway.plans.register import (
    device_register,
    read_register,
    build_register_from_dir,
)
from hoistway.schemas import DEVICE, INSPECTION_DATE, OUTCOME, RISK
from hoistway.sources.tables import read_table, write_table
from hoistway.storage import checkpoint, join_path, require_disjoint_paths

RARE_OUTCOME_FRACTION = 0.01


def attach_inspections(
    register: DataFrame,
    inspections: DataFrame,
    rare_share: float = RARE_OUTCOME_FRACTION,
) -> DataFrame:
    """Left join the register with inspections; outcomes rarer than `rare_share` become 'Other'."""
    return collapse_rare_fraction(
        join_left(register, inspections, DEVICE), OUTCOME, rare_share
    )


def run_register_inspections(
    spark: SparkSession,
    register: str,
    inspections: str,
    output: str,
    rare_share: float = RARE_OUTCOME_FRACTION,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Join inspections to the register job's output and write `<output>/register_inspections`."""
    require_disjoint_paths(spark, output, register, inspections)
    joined = attach_inspections(
        read_register(spark, register),
        options.read(spark, inspections, "inspections"),
        rare_share,
    )
    return write_table(joined, join_path(output, "register_inspections"))


def register_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join registered elevators with inspections, grouping outcomes under 1% as 'Other'."""
    inspections = read_table(spark, data_dir, "inspections")
    return attach_inspections(device_register(spark, data_dir), inspections)


def register_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspection outcomes for registered elevators, grouping those under 1% as 'Other'."""
    devices = checkpoint(build_register_from_dir(spark, data_dir).select(DEVICE))
    inspections = read_table(spark, data_dir, "inspections").select(DEVICE, OUTCOME)
    return value_counts(attach_inspections(devices, inspections), OUTCOME)


def register_inspections_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the register with inspections; `found_in` indicates each row's source."""
    register = checkpoint(build_register_from_dir(spark, data_dir))
    inspections = read_table(spark, data_dir, "inspections")
    return join_full(register, inspections, DEVICE, sides=("register", "inspections"))


def inspection_device_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join inspections with each device's unfiltered licence and installation records."""
    inspections, licences, installations = (
        read_table(spark, data_dir, name)
        for name in ("inspections", "licences", "installations")
    )
    # Join the two device tables first so the much larger inspections table is joined only once.
    details = join_many([licences, installations, inspections], DEVICE)
    column_names = [*inspections.columns, *licences.columns, *installations.columns]
    return details.select(DEVICE, *[name for name in column_names if name != DEVICE])


def mean_inspections_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of inspections and of joined rows per registered elevator."""
    inspections = read_table(spark, data_dir, "inspections")
    return mean_rows_per_key(
        build_register_from_dir(spark, data_dir), inspections, DEVICE
    ).toDF(
        "n_devices",
        "n_inspection_rows",
        "n_merged_rows",
        "rows_per_device",
        "inspections_per_device",
    )


def device_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered elevator with summary metrics from all its records.

    Each table is aggregated to one row per device before joining to avoid join fan-out.
    """

    def aggregate_by_device(
        table: str, count_alias: str, *agg_exprs: Column
    ) -> DataFrame:
        grouped = group_by_non_null_keys(read_table(spark, data_dir, table), DEVICE)
        return grouped.agg(count("*").alias(count_alias), *agg_exprs)

    last_inspected = F.max(parse_timestamp(INSPECTION_DATE)).alias("last_inspected_at")
    max_risk = F.max(nan_to_null(RISK)).alias("max_riskscore")
    overview = build_register_from_dir(spark, data_dir).select(DEVICE).distinct()
    for metrics in (
        aggregate_by_device("inspections", "n_inspections", last_inspected),
        aggregate_by_device("inspection_orders", "n_orders", max_risk),
        aggregate_by_device("alterations", "n_alterations"),
        aggregate_by_device("incidents", "n_incidents"),
    ):
        overview = overview.join(metrics, DEVICE, "left")
    count_cols = ["n_inspections", "n_orders", "n_alterations", "n_incidents"]
    return overview.fillna(0, count_cols).select(
        DEVICE, *count_cols, "last_inspected_at", "max_riskscore"
    )
