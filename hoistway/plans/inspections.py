"""Clean inspections, encode their types and outcomes, and sort them chronologically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, lit, when

from hoistway.functions.dates import parse_timestamp
from hoistway.functions.names import columns
from hoistway.operators.aggregates import (
    filter_group_size,
    first_per_group,
    frequent_groups,
    group_counts,
)
from hoistway.operators.bounds import create_small_df
from hoistway.operators.cleaning import (
    OTHER,
    collapse_rare,
    collapse_unlisted,
    value_to_null,
)
from hoistway.operators.columns import columns_except, expand_array
from hoistway.operators.encoding import category_counts, one_hot
from hoistway.operators.history import split_current_history
from hoistway.operators.ordering import add_position_in_group, row_position, sort_rows
from hoistway.operators.profiling import stack
from hoistway.plans.options import CleaningOptions, ParseOptions
from hoistway.plans.outputs import read_names, quarantine_unparseable_dates, write_names
from hoistway.schemas import (
    DEVICE,
    INSPECTION,
    INSPECTION_DATE,
    INSPECTION_TYPE,
    OUTCOME,
    TABLES,
)
from hoistway.sources.csv_tables import level_columns, write_csv
from hoistway.sources.tables import read_table, table_path
from hoistway.storage import join_path, require_disjoint_paths, create_run_dir

TIME = "inspected_at"
CATEGORIES = [INSPECTION_TYPE, OUTCOME]

_INDICATOR_FILES = ("kept_outcomes.json", "indicator_names.json")


def with_inspection_timestamp(
    inspections: DataFrame, options: ParseOptions = ParseOptions()
) -> DataFrame:
    """Replace the date string with an `inspected_at` timestamp, or null if it cannot be parsed.

    Columns not declared in the schema are appended unchanged.
    """
    inspected_at = parse_timestamp(INSPECTION_DATE, options.time_formats).alias(TIME)
    undeclared = columns(columns_except(inspections, TABLES["inspections"].names))
    return inspections.select(
        INSPECTION, DEVICE, inspected_at, *CATEGORIES, *undeclared
    )


def build_clean_inspections(
    inspections: DataFrame,
    collapse_columns: Sequence[str] = (OUTCOME,),
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Parse timestamps and collapse rare levels in `collapse_columns` into 'Other'."""
    cleaned = with_inspection_timestamp(inspections, options)
    for name in collapse_columns:
        cleaned = collapse_rare(cleaned, name, options.min_rows(name))
    return cleaned


def get_frequent_outcomes(
    inspections: DataFrame, options: CleaningOptions = CleaningOptions()
) -> list[str]:
    """Return the outcomes frequent enough for `build_clean_inspections` to keep."""
    frequent_outcomes = frequent_groups(
        inspections, OUTCOME, more_than=options.min_outcome_rows - 1
    )
    return sorted(row[OUTCOME] for row in frequent_outcomes.collect())


def clean_with_outcomes(
    inspections: DataFrame,
    kept_outcomes: Sequence[str],
    options: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Parse timestamps and map outcomes not in `kept_outcomes` to 'Other', regardless of frequency."""
    allowlist = create_small_df(
        inspections.sparkSession, zip(kept_outcomes), f"{OUTCOME} string"
    )
    return collapse_unlisted(
        with_inspection_timestamp(inspections, options), OUTCOME, allowlist
    )


def build_indicators(
    cleaned: DataFrame, levels: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """One-hot encode type and outcome, returning the encoded rows and the indicator names."""
    return one_hot(cleaned.drop(TIME), CATEGORIES, levels, keep=True)


def mark_current(inspections: DataFrame, current: str = "latest") -> DataFrame:
    """Flag each device's 'latest' or 'earliest' inspection as `is_current`."""
    parsed = with_inspection_timestamp(inspections).select(
        DEVICE, INSPECTION, TIME, OUTCOME
    )
    return split_current_history(
        parsed, DEVICE, [TIME, INSPECTION], INSPECTION, current
    )


def run_clean_inspections(
    spark: SparkSession,
    inspections: str,
    output: str,
    keep_undeclared: bool = False,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Clean the inspections and write them, oldest first, as CSV to `<output>/inspections`."""
    require_disjoint_paths(spark, output, inspections)
    raw = options.read(spark, inspections, "inspections", keep_undeclared)
    inspected_at = parse_timestamp(INSPECTION_DATE, options.time_formats)
    quarantine_unparseable_dates(raw, INSPECTION_DATE, inspected_at, output)
    cleaned = build_clean_inspections(raw, options=options)
    write_csv(sort_rows(cleaned, [TIME, INSPECTION]), join_path(output, "inspections"))
    return cleaned


def run_indicators(
    spark: SparkSession,
    inspections: str,
    output: str,
    vocabulary: str | None = None,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Write one-hot type and outcome columns (1 or null) as CSV, and save the indicator names.

    Set `vocabulary` to the output path of an earlier run to reuse that run's outcomes and columns.
    """
    require_disjoint_paths(spark, output, inspections)
    raw = options.read(spark, inspections, "inspections")
    if vocabulary:
        kept_outcomes, names = (
            read_names(spark, join_path(vocabulary, file)) for file in _INDICATOR_FILES
        )
    else:
        kept_outcomes = get_frequent_outcomes(raw, options)
        names = None
    encoded, names = build_indicators(clean_with_outcomes(raw, kept_outcomes), names)
    with level_columns(spark):
        wide = expand_array(
            encoded.select("indicators", DEVICE, INSPECTION), "indicators", names
        )
        write_csv(value_to_null(wide, 0, names), join_path(output, "indicators"))
    for file, values in zip(_INDICATOR_FILES, (kept_outcomes, names)):
        write_names(spark, join_path(output, file), values)
    return encoded


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse inspection timestamps and collapse outcomes with fewer than 500 rows into 'Other'."""
    source_path = table_path(spark, data_dir, "inspections")
    return run_clean_inspections(
        spark, source_path, create_run_dir(spark, "inspections")
    )


def inspection_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection's type and cleaned outcome, as strings and as one-hot indicators."""
    source_path = table_path(spark, data_dir, "inspections")
    return run_indicators(spark, source_path, create_run_dir(spark, "indicators"))


def inspection_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outcomes and types by frequency, before and after collapsing rare levels."""
    inspections = read_table(spark, data_dir, "inspections")

    def count_levels_by_stage(name: str) -> DataFrame:
        merged = when(
            col("n_rows") < CleaningOptions().min_rows(name), OTHER
        ).otherwise(col(name))
        stages = create_map(lit("raw"), col(name), lit("merged"), merged)
        return group_counts(inspections, name, {}).select(
            lit(name).alias("column_name"),
            explode(stages).alias("stage", "category"),
            "n_rows",
        )

    group_keys = ["column_name", "stage"]
    counts = (
        stack(map(count_levels_by_stage, CATEGORIES))
        .groupBy(*group_keys, "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    ranked = add_position_in_group(
        counts, group_keys, [desc("n_rows"), "category"], "count_rank"
    )
    return ranked.withColumn("count_rank", col("count_rank") + 1)


def inspections_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inspection a zero-based position by timestamp, with null timestamps last."""
    sort_keys = [TIME, INSPECTION, DEVICE, *CATEGORIES]
    parsed = with_inspection_timestamp(read_table(spark, data_dir, "inspections"))
    return row_position(parsed, sort_keys).select("row_position", *sort_keys)


def first_inspection_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's earliest non-null inspection number, timestamp, type and outcome."""
    parsed = with_inspection_timestamp(read_table(spark, data_dir, "inspections"))
    return first_per_group(
        parsed, DEVICE, [TIME, INSPECTION, *CATEGORIES], [INSPECTION, TIME, *CATEGORIES]
    )


def current_history_split(
    spark: SparkSession, data_dir: str, current: str = "latest"
) -> DataFrame:
    """Flag each device's current inspection (the latest by default), leaving the rest as history."""
    return mark_current(read_table(spark, data_dir, "inspections"), current)


def device_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's inspections by type and by outcome, with rare levels collapsed."""
    cleaned = build_clean_inspections(
        read_table(spark, data_dir, "inspections"), CATEGORIES
    )
    return category_counts(cleaned, DEVICE, CATEGORIES)


def repeated_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate inspection number, for review."""
    return filter_group_size(
        read_table(spark, data_dir, "inspections"), INSPECTION, more_than=1
    )
