"""The device register: installations reconciled with their active licences."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, when
from pyspark.sql.types import StructType

from hoistway.functions.strings import first_token
from hoistway.functions.values import differs
from hoistway.operators.aggregates import group_counts, percent_where
from hoistway.operators.filters import (
    filter_equals,
    filter_in,
    filter_mismatch,
    filter_token_mismatch,
)
from hoistway.operators.joins import (
    drop_conflicting_keys,
    join_row_counts,
    lookup,
    suffix_overlapping_columns,
)
from hoistway.operators.skew import HotKeys, detect_hot_keys
from hoistway.plans.licences import filter_active
from hoistway.plans.options import ReadOptions
from hoistway.schemas import DEVICE, INSTALLED_LOCATION, LICENCE_LOCATION
from hoistway.sources.csv_tables import read_written_csv, write_csv
from hoistway.sources.tables import read_table, table_path
from hoistway.storage import (
    join_path,
    read_text,
    require_disjoint_paths,
    require_path,
    create_run_dir,
    write_text,
)

# The status and device types that identify an installation as an in-service elevator.
IN_SERVICE_STATUS = "Active"
ELEVATOR_TYPES = ("Passenger Elevator", "Freight Elevator", "LULA Elevator")

_SCHEMA_FILE = "register_schema.json"
_LOCATIONS = (LICENCE_LOCATION, INSTALLED_LOCATION)


def join_licensed_installations(
    licences: DataFrame, installations: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join installations to active licences on the device number."""
    return lookup(installations, filter_active(licences), DEVICE, "inner", hot_keys)


def reconcile_installations(licences: DataFrame, installations: DataFrame) -> DataFrame:
    """Join installations to active licences and drop devices with conflicting street numbers."""
    hot_keys = detect_hot_keys(installations, DEVICE)
    joined = join_licensed_installations(licences, installations, hot_keys)
    return drop_conflicting_keys(joined, DEVICE, *_LOCATIONS, hot_keys)


def build_register(licences: DataFrame, installations: DataFrame) -> DataFrame:
    """Filter reconciled installations to in-service elevators, preserving duplicate rows."""
    reconciled = reconcile_installations(licences, installations)
    in_service = filter_equals(reconciled, "devicestatus", IN_SERVICE_STATUS)
    return filter_in(in_service, "devicetype", ELEVATOR_TYPES)


def build_register_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the register without materializing it, for reports that need only a subset."""
    return build_register(*_read_sources(spark, data_dir))


def run_register(
    spark: SparkSession,
    licences: str,
    installations: str,
    output: str,
    keep_undeclared: bool = False,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Build the device register and write it as CSV to `<output>/register`.

    Undeclared columns present in both inputs get the suffixes _x (installation) and _y (licence).
    """
    require_disjoint_paths(spark, output, licences, installations)
    installations_df, licences_df = suffix_overlapping_columns(
        options.read(spark, installations, "installations", keep_undeclared),
        options.read(spark, licences, "licences", keep_undeclared),
        DEVICE,
    )
    register = build_register(licences_df, installations_df)
    write_csv(register, join_path(output, "register"))
    write_text(spark, join_path(output, _SCHEMA_FILE), register.schema.json())
    return read_register(spark, output)


def read_register(spark: SparkSession, output: str) -> DataFrame:
    """Read the register that `run_register` wrote under `output`, using its saved schema."""
    require_path(spark, join_path(output, _SCHEMA_FILE))
    schema = StructType.fromJson(
        json.loads(read_text(spark, join_path(output, _SCHEMA_FILE)))
    )
    return read_written_csv(spark, join_path(output, "register"), schema)


def device_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return licensed, in-service elevators whose licence and installation street numbers match."""
    return run_register(
        spark,
        table_path(spark, data_dir, "licences"),
        table_path(spark, data_dir, "installations"),
        create_run_dir(spark, "register"),
    )


def licence_installation_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched rows in the join of active licences and installations."""
    licences, installations = _read_sources(spark, data_dir)
    return join_row_counts(filter_active(licences), installations, DEVICE).select(
        col("n_left").alias("n_active_licences"),
        col("n_right").alias("n_installations"),
        col("n_pairs").alias("n_merged_rows"),
        col("n_left_matched").alias("n_matched_licences"),
        (col("n_left") - col("n_left_matched")).alias("n_unmatched_licences"),
        (col("n_right") - col("n_right_matched")).alias("n_unmatched_installations"),
    )


def address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all addresses of licensed installations whose location does not match the licence."""
    joined = join_licensed_installations(*_read_sources(spark, data_dir))
    return filter_mismatch(joined, *_LOCATIONS).select(
        DEVICE, *_LOCATIONS, "owneraddress", "licenseholderaddress", "billingaddress"
    )


def address_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of licensed installations with mismatched or missing locations."""
    joined = join_licensed_installations(*_read_sources(spark, data_dir))
    either_missing = col(LICENCE_LOCATION).isNull() | col(INSTALLED_LOCATION).isNull()
    rate = percent_where(joined, differs(*_LOCATIONS), n_missing=either_missing)
    return rate.toDF("n_pairs", "n_mismatches", "n_missing", "mismatch_percent")


def street_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address mismatches where the street numbers differ, not just the formatting."""
    joined = join_licensed_installations(*_read_sources(spark, data_dir))
    return filter_token_mismatch(joined, *_LOCATIONS).select(
        DEVICE,
        *_LOCATIONS,
        first_token(LICENCE_LOCATION).alias("licence_street_number"),
        first_token(INSTALLED_LOCATION).alias("installed_street_number"),
    )


def installation_status_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the register's filters: count reconciled rows by status, in-service rows by type."""
    categories = create_map(
        lit("devicestatus"),
        col("devicestatus"),
        lit("devicetype"),
        when(col("devicestatus") == IN_SERVICE_STATUS, col("devicetype")),
    )
    unpivoted = reconcile_installations(*_read_sources(spark, data_dir)).select(
        explode(categories).alias("column_name", "category"),
        "owneraddress",
        "licenseexpirydate",
    )
    count_aliases = {"owneraddress": "n_owner_address", "licenseexpirydate": "n_expiry"}
    return group_counts(unpivoted, ["column_name", "category"], count_aliases)


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "licences"), read_table(
        spark, data_dir, "installations"
    )
