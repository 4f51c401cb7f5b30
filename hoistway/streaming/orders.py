"""Streaming jobs that clean orders and match them to inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from hoistway.operators.aggregates import group_by_non_null_keys
from hoistway.plans.orders import build_clean_orders
from hoistway.schemas import INSPECTION
from hoistway.sources.tables import table_path
from hoistway.storage import join_path, require_disjoint_paths, create_run_dir
from hoistway.streaming.arrivals import read_parquet_stream, start, read_sink_table
from hoistway.streaming.upsert import KeyedTable

_CLEAN_ORDERS_SCHEMA = (
    "inspectionnumber bigint, elevatingdevicesnumber bigint, issued_at timestamp_ntz, "
    "directive string, inspectionsadditionalinformation string, directivewithinformation string, "
    "riskscore double"
)
_COVERAGE_SCHEMA = "inspectionnumber bigint, n_inspection_rows bigint, n_orders bigint, coverage string"


def start_clean_orders(
    spark: SparkSession, orders: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Clean incoming orders and append them to `<output>/table`."""
    require_disjoint_paths(spark, output, orders)
    cleaned_df = build_clean_orders(
        read_parquet_stream(spark, orders, "inspection_orders")
    )
    writer = cleaned_df.writeStream.format("parquet").option(
        "path", join_path(output, "table")
    )
    return start(writer, output, interval)


def read_clean_orders(spark: SparkSession, output: str) -> DataFrame:
    return read_sink_table(spark, join_path(output, "table"), _CLEAN_ORDERS_SCHEMA)


def coverage_table(output: str) -> KeyedTable:
    return KeyedTable(output, _COVERAGE_SCHEMA, _aggregate_coverage)


def start_order_coverage(
    spark: SparkSession,
    inspections: str,
    orders: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain inspection and order counts per inspection number in `<output>/table`.

    The streams are unioned and aggregated rather than joined, so either can be arbitrarily late.
    """
    require_disjoint_paths(spark, output, inspections, orders)

    def read_counts(path: str, table: str) -> DataFrame:
        return read_parquet_stream(spark, path, table).select(
            INSPECTION,
            lit(int(table == "inspections")).alias("n_inspection_rows"),
            lit(int(table == "inspection_orders")).alias("n_orders"),
        )

    counts_df = read_counts(inspections, "inspections").unionByName(
        read_counts(orders, "inspection_orders")
    )
    return start(
        counts_df.writeStream.foreachBatch(coverage_table(output).upsert),
        output,
        interval,
    )


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders and return the cleaned order table."""
    orders = table_path(spark, data_dir, "inspection_orders")
    output = create_run_dir(spark, "stream")
    start_clean_orders(spark, orders, output).awaitTermination()
    return read_clean_orders(spark, output)


def stream_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both tables and report which inspections have orders and which orders are orphaned."""
    inspections = table_path(spark, data_dir, "inspections")
    orders = table_path(spark, data_dir, "inspection_orders")
    output = create_run_dir(spark, "stream")
    start_order_coverage(spark, inspections, orders, output).awaitTermination()
    return coverage_table(output).read(spark)


def _aggregate_coverage(rows: DataFrame) -> DataFrame:
    totals_df = group_by_non_null_keys(rows, INSPECTION).agg(
        F.sum("n_inspection_rows").alias("n_inspection_rows"),
        F.sum("n_orders").alias("n_orders"),
    )
    coverage = (
        when(col("n_orders") == 0, "no_orders")
        .when(col("n_inspection_rows") == 0, "no_inspection")
        .otherwise("matched")
    )
    return totals_df.withColumn("coverage", coverage)
