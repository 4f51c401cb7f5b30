"""Track the latest inspection per device, handling late and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from hoistway.operators.aggregates import group_by_non_null_keys
from hoistway.plans.inspections import TIME, with_inspection_timestamp
from hoistway.schemas import DEVICE, INSPECTION, INSPECTION_TYPE, OUTCOME
from hoistway.sources.tables import table_path
from hoistway.storage import require_disjoint_paths, create_run_dir
from hoistway.streaming.arrivals import read_parquet_stream, start
from hoistway.streaming.upsert import KeyedTable

_CURRENT_INSPECTION_SCHEMA = (
    "elevatingdevicesnumber bigint, inspectionnumber bigint, inspected_at timestamp_ntz, "
    "inspectiontype string, inspectionoutcome string, n_rows bigint"
)


def current_inspection_table(output: str) -> KeyedTable:
    return KeyedTable(output, _CURRENT_INSPECTION_SCHEMA, _keep_latest)


def start_current_inspections(
    spark: SparkSession, inspections: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each device's latest inspection and inspection count into `<output>/table`."""
    require_disjoint_paths(spark, output, inspections)
    stream_df = with_inspection_timestamp(
        read_parquet_stream(spark, inspections, "inspections")
    )
    writer = stream_df.withColumn("n_rows", lit(1)).writeStream
    return start(
        writer.foreachBatch(current_inspection_table(output).upsert), output, interval
    )


def stream_current_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all inspections and return the latest one for each device."""
    source = table_path(spark, data_dir, "inspections")
    output = create_run_dir(spark, "stream")
    start_current_inspections(spark, source, output).awaitTermination()
    return current_inspection_table(output).read(spark)


def _keep_latest(rows: DataFrame) -> DataFrame:
    """Keep each device's latest row by event time, so late data never overwrites a newer row."""
    latest = F.max(struct(TIME, INSPECTION, OUTCOME, INSPECTION_TYPE))
    return group_by_non_null_keys(rows, DEVICE).agg(
        *[
            latest[name].alias(name)
            for name in (INSPECTION, TIME, INSPECTION_TYPE, OUTCOME)
        ],
        F.sum("n_rows").alias("n_rows"),
    )
