"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hoistway.schemas import TABLES
from hoistway.storage import join_path, exists, require_path

MAX_BATCH_BYTES_CONF = "spark.hoistway.streaming.maxBytesPerBatch"
DEFAULT_MAX_BATCH_BYTES = 1 << 40


def read_parquet_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files at `path` as a stream, using the declared schema of `table`."""
    require_path(spark, path)
    # The file source requires a directory or a glob. Using a glob lets `path` be a single file too.
    parent, slash, name = re.sub(
        r"[][*?{},\\]", r"\\\g<0>", str(path).rstrip("/")
    ).rpartition("/")
    return (
        spark.readStream.schema(TABLES[table])
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(MAX_BATCH_BYTES_CONF, str(DEFAULT_MAX_BATCH_BYTES)),
        )
        .parquet(f"{parent}{slash}{{{name}}}")
    )


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", join_path(output, "progress"))
        .trigger(**trigger)
        .start()
    )


def read_sink_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's Parquet sink table, which is empty until the first batch is written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
