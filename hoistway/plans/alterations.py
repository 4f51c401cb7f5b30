"""Jobs and reports on alteration requests for registered elevators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hoistway.operators.aggregates import (
    count_combinations,
    group_counts,
    group_by_non_null_keys,
)
from hoistway.operators.joins import join_full, join_inner, lookup
from hoistway.operators.skew import HotKeys, detect_hot_keys
from hoistway.plans.register import (
    device_register,
    read_register,
    build_register_from_dir,
)
from hoistway.schemas import (
    ALTERATION_STATUS,
    ALTERATION_TYPE,
    DEVICE,
    INSTALLED_LOCATION,
    TABLES,
)
from hoistway.sources.tables import read_records, read_table, write_table
from hoistway.storage import checkpoint, join_path, require_disjoint_paths

FREQUENCY_THRESHOLD = 5

_DEVICE_LOCATION_COLS = [DEVICE, INSTALLED_LOCATION]
_TYPE_STATUS_COLS = [ALTERATION_TYPE, ALTERATION_STATUS]


def find_frequently_altered_locations(
    register: DataFrame,
    alterations: DataFrame,
    more_than: int = FREQUENCY_THRESHOLD,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return device-location groups with over `more_than` rows in the register-alterations join.

    Group sizes are the product of the counts on each side, so the join is never materialized.
    """
    count_aliases = {ALTERATION_TYPE: "n_type", ALTERATION_STATUS: "n_status"}
    location_counts = group_counts(
        register, _DEVICE_LOCATION_COLS, {}, size="n_entries"
    )
    alteration_counts = group_counts(alterations, DEVICE, count_aliases)
    counts = lookup(location_counts, alteration_counts, DEVICE, "inner", hot)
    totals = {
        name: col(name) * col("n_entries")
        for name in ["n_rows", *count_aliases.values()]
    }
    return (
        counts.withColumns(totals).drop("n_entries").filter(col("n_rows") > more_than)
    )


def get_alterations_at_frequent_locations(
    register: DataFrame, alterations: DataFrame, more_than: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the joined rows for `find_frequently_altered_locations`, each with its group size."""
    hot = detect_hot_keys(register, DEVICE)
    group_sizes = find_frequently_altered_locations(
        register, alterations, more_than, hot
    ).select(*_DEVICE_LOCATION_COLS, col("n_rows").alias("n_group_rows"))
    filtered_register = lookup(
        register, group_sizes, _DEVICE_LOCATION_COLS, "inner", hot
    )
    joined = join_inner(filtered_register, alterations, DEVICE, hot)
    return joined.select(*register.columns, *_TYPE_STATUS_COLS, "n_group_rows")


def run_frequent_alterations(
    spark: SparkSession,
    register: str,
    alterations: str,
    output: str,
    more_than: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Read the register job's output and write the alterations of frequently altered elevators."""
    require_disjoint_paths(spark, output, register, alterations)
    frequent_alterations = get_alterations_at_frequent_locations(
        read_register(spark, register),
        read_records(spark, alterations, TABLES["alterations"]),
        more_than,
    )
    return write_table(frequent_alterations, join_path(output, "frequent_alterations"))


def register_alterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the register with alterations; `found_in` indicates each row's source."""
    register = checkpoint(build_register_from_dir(spark, data_dir))
    alterations = read_table(spark, data_dir, "alterations")
    return join_full(register, alterations, DEVICE, sides=("register", "alterations"))


def frequently_altered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered elevators with more than five alterations, by device and location."""
    register = checkpoint(
        build_register_from_dir(spark, data_dir).select(*_DEVICE_LOCATION_COLS)
    )
    return find_frequently_altered_locations(
        register, read_table(spark, data_dir, "alterations")
    )


def frequently_altered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alteration records for registered elevators with more than five alterations."""
    alterations = read_table(spark, data_dir, "alterations")
    return get_alterations_at_frequent_locations(
        device_register(spark, data_dir), alterations
    )


def alteration_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of `register_alterations` by alteration type and request status."""
    alterations = read_table(spark, data_dir, "alterations")
    request_counts = group_by_non_null_keys(
        alterations, _TYPE_STATUS_COLS, also=[DEVICE]
    ).agg(count("*").alias("n_requests"))
    register_counts = group_counts(
        build_register_from_dir(spark, data_dir), DEVICE, {}, size="n_entries"
    )
    n_registered = col("n_requests") * col("n_entries")
    return (
        request_counts.join(register_counts, DEVICE, "left")
        .groupBy(*_TYPE_STATUS_COLS)
        .agg(
            F.sum(coalesce(n_registered, "n_requests")).alias("n_rows"),
            F.sum(coalesce(n_registered, lit(0))).alias("n_registered"),
        )
        .withColumn(
            "n_combinations",
            count_combinations(alterations, _TYPE_STATUS_COLS).scalar(),
        )
    )
