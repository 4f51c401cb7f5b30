"""Exactly-once streaming ingestion of deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from hoistway.sources.csv_tables import write_csv
from hoistway.sources.deliveries import manifest, parse_archive, rejected_files
from hoistway.sources.delivery_output import table_id, write_records
from hoistway.sources.tables import table_path, write_table
from hoistway.storage import join_path, require_disjoint_paths, create_run_dir
from hoistway.streaming.arrivals import read_parquet_stream, start, read_sink_table

_MANIFEST = "file_id bigint, dataset string, status string, n_records bigint"


def start_ingest(
    spark: SparkSession, deliveries: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming rows of a delivery table into `<output>/records/dataset=<name>`.

    `<output>/manifest` records each file's status, and `<output>/rejected` lists rejected files.
    """
    require_disjoint_paths(spark, output, deliveries)
    writer = read_parquet_stream(spark, deliveries, "raw_files").writeStream
    return start(writer.foreachBatch(partial(ingest_batch, output)), output, interval)


def ingest_batch(output: str, files: DataFrame, batch_id: int) -> None:
    """Ingest a micro-batch. Each overwrites its own directories, so retries are idempotent."""
    parsed_df = parse_archive(files).persist()
    try:
        routed_df = parsed_df.withColumn("table", table_id())
        write_records(
            routed_df, join_path(output, "records"), by=["dataset"], batch=batch_id
        )
        write_csv(
            rejected_files(parsed_df),
            join_path(output, "rejected", f"batch={batch_id}"),
        )
        write_table(
            manifest(routed_df), join_path(output, "manifest", f"batch={batch_id}")
        )
    finally:
        parsed_df.unpersist()


def ingest_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return cumulative file and record counts per dataset and status."""
    return (
        read_sink_table(spark, join_path(output, "manifest"), _MANIFEST)
        .groupBy("dataset", "status")
        .agg(
            count("*").alias("n_files"),
            coalesce(F.sum("n_records"), lit(0)).alias("n_records"),
        )
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return file and record counts per dataset and status."""
    source = table_path(spark, data_dir, "raw_files")
    output = create_run_dir(spark, "stream")
    start_ingest(spark, source, output).awaitTermination()
    return ingest_totals(spark, output)
