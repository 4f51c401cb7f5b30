"""Clean corrective orders and match them to inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from hoistway.functions.dates import parse_timestamp
from hoistway.functions.names import columns
from hoistway.functions.strings import concat_text
from hoistway.operators.aggregates import group_by_non_null_keys, percent
from hoistway.operators.cleaning import OTHER, fill_missing
from hoistway.operators.columns import columns_except
from hoistway.operators.joins import flag_membership, join_anti, join_semi
from hoistway.operators.ordering import head, sort_rows
from hoistway.plans.options import CleaningOptions, ParseOptions, ReadOptions
from hoistway.plans.outputs import quarantine_unparseable_dates
from hoistway.schemas import (
    DEVICE,
    INSPECTION,
    ISSUE_DATE,
    ORDER_NOTE,
    ORDER_TEXT,
    OUTCOME,
    RISK,
    TABLES,
)
from hoistway.sources.csv_tables import (
    read_written_csv,
    nullify_missing_markers,
    write_csv,
)
from hoistway.sources.tables import read_table, table_path
from hoistway.storage import join_path, require_disjoint_paths, create_run_dir

ISSUED = "issued_at"
MISSING_TEXT_PLACEHOLDER = " "

_TEXT_COLS = ["directive", ORDER_NOTE]


def with_text_and_score(orders: DataFrame) -> DataFrame:
    """Fill missing text and risk scores, and add a column concatenating directive and note."""
    filled = fill_missing(
        orders, {**dict.fromkeys(_TEXT_COLS, MISSING_TEXT_PLACEHOLDER), RISK: 0}
    )
    return filled.withColumn(ORDER_TEXT, concat_text(_TEXT_COLS))


def build_clean_orders(
    orders: DataFrame, options: ParseOptions = ParseOptions()
) -> DataFrame:
    """Apply `with_text_and_score` and parse the issue timestamp, preserving undeclared columns.

    The transformation is stateless, so it works on both batch and streaming DataFrames.
    """
    return with_text_and_score(orders).select(
        INSPECTION,
        DEVICE,
        parse_timestamp(ISSUE_DATE, options.time_formats).alias(ISSUED),
        *_TEXT_COLS,
        ORDER_TEXT,
        RISK,
        *columns(columns_except(orders, TABLES["inspection_orders"].names)),
    )


def run_clean_orders(
    spark: SparkSession,
    orders: str,
    output: str,
    keep_undeclared: bool = False,
    options: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Clean the orders and write them, oldest first, as CSV to `<output>/orders`."""
    require_disjoint_paths(spark, output, orders)
    raw = options.read(spark, orders, "inspection_orders", keep_undeclared)
    issued_at = parse_timestamp(ISSUE_DATE, options.time_formats)
    quarantine_unparseable_dates(raw, ISSUE_DATE, issued_at, output)
    cleaned = build_clean_orders(raw, options)
    write_csv(sort_rows(cleaned, [ISSUED, INSPECTION]), join_path(output, "orders"))
    return cleaned


def run_export_orders(
    spark: SparkSession, orders: str, output: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Export the orders as CSV to `<output>/exported_orders` and read them back."""
    require_disjoint_paths(spark, output, orders)
    schema = TABLES["inspection_orders"]
    path = join_path(output, "exported_orders")
    write_csv(options.read(spark, orders, "inspection_orders"), path)
    return nullify_missing_markers(read_written_csv(spark, path, schema))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with parsed timestamps, concatenated text and missing risk scores set to 0."""
    source = table_path(spark, data_dir, "inspection_orders")
    return run_clean_orders(spark, source, create_run_dir(spark, "orders"))


def orders_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the orders through CSV. Lossless, except that markers like N/A become null."""
    source = table_path(spark, data_dir, "inspection_orders")
    return run_export_orders(spark, source, create_run_dir(spark, "export"))


def readable_order_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each order's directive and note for display, using N/A for missing values."""
    text = concat_text(_TEXT_COLS, sep=" - ", fill="N/A").alias(ORDER_TEXT)
    return read_table(spark, data_dir, "inspection_orders").select(
        INSPECTION, DEVICE, text
    )


def earliest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned orders by issue timestamp."""
    sort_cols = [ISSUED, INSPECTION, DEVICE, ORDER_TEXT, RISK]
    cleaned = build_clean_orders(
        read_table(spark, data_dir, "inspection_orders")
    ).select(*sort_cols)
    return head(cleaned, 5, sort_cols, position="row_position").select(
        "row_position", *sort_cols
    )


def inspections_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections with no matching order."""
    orders = read_table(spark, data_dir, "inspection_orders")
    return join_anti(read_table(spark, data_dir, "inspections"), orders, INSPECTION)


def inspections_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections with at least one matching order, using a semi join to avoid fan-out."""
    orders = read_table(spark, data_dir, "inspection_orders")
    return join_semi(read_table(spark, data_dir, "inspections"), orders, INSPECTION)


def inspection_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inspection with a `has_order` flag indicating a matching order."""
    return _flag_inspections_with_orders(spark, data_dir, DEVICE)


def order_coverage_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of inspections with an order for each cleaned outcome."""
    outcome_counts = group_by_non_null_keys(
        _flag_inspections_with_orders(spark, data_dir, OUTCOME), OUTCOME
    ).agg(count("*").alias("n_rows"), count_if("has_order").alias("n_with_orders"))
    collapsed_outcome = when(
        col("n_rows") < CleaningOptions.min_outcome_rows, OTHER
    ).otherwise(col(OUTCOME))
    return (
        outcome_counts.groupBy(collapsed_outcome.alias(OUTCOME))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_with_orders").alias("n_with_orders"),
        )
        .withColumn("percent_with_orders", percent(col("n_with_orders"), col("n_rows")))
    )


def _flag_inspections_with_orders(
    spark: SparkSession, data_dir: str, col_name: str
) -> DataFrame:
    inspections = read_table(spark, data_dir, "inspections").select(
        INSPECTION, col_name
    )
    orders = read_table(spark, data_dir, "inspection_orders")
    return flag_membership(inspections, orders, INSPECTION, "has_order")
