"""Upsert records from delivered files into the licence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from hoistway.operators.aggregates import group_by_non_null_keys
from hoistway.operators.profiling import key_uniqueness
from hoistway.plans.ingest import load_dataset
from hoistway.plans.outputs import quarantine_rows
from hoistway.schemas import DEVICE, TABLES
from hoistway.sources.deliveries import prepare_archived_files
from hoistway.sources.tables import read_records, table_path, write_table
from hoistway.storage import (
    checkpoint,
    join_path,
    require_disjoint_paths,
    create_run_dir,
)

_FIELDS = TABLES["licences"].names[1:]


def merge_licences(licences: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert licences by device, taking all fields from its last record in its latest file.

    `updates` must have the licence columns plus `file_id` and `record_no`. The result includes
    `merge_action` and the `file_id` of the applied update.
    """
    latest_updates = group_by_non_null_keys(updates, DEVICE).agg(
        F.max(struct("file_id", "record_no", *_FIELDS)).alias("new")
    )
    existing = licences.select(DEVICE, struct(*_FIELDS).alias("old"))
    new, old = col("new"), col("old")
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return existing.join(latest_updates, DEVICE, "full").select(
        DEVICE,
        *[
            when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
            for name in _FIELDS
        ],
        action.alias("merge_action"),
        new["file_id"].alias("file_id"),
    )


def run_merge_licences(
    spark: SparkSession, licences: str, deliveries: str, output: str
) -> DataFrame:
    """Upsert the licence files from a deliveries table and write to `<output>/licences`.

    Records without a valid device number are quarantined in `<output>/rejected_records`. The
    merged table is written only if its device numbers are unique. The merge is idempotent.
    """
    require_disjoint_paths(spark, output, licences, deliveries)
    existing = read_records(spark, licences, TABLES["licences"])
    archive = read_records(spark, deliveries, TABLES["raw_files"])
    files = prepare_archived_files(archive.filter(col("dataset") == "licence"))
    updates = load_dataset(files, "licence", output)
    quarantine_rows(
        updates.filter(col(DEVICE).isNull()).select(
            "file_id", "file_name", "record_no", *_FIELDS
        ),
        join_path(output, "rejected_records"),
        "licence records without a usable device number",
    )

    merged = checkpoint(merge_licences(existing, updates))
    key_stats = key_uniqueness(merged, DEVICE).first()
    if not key_stats.is_unique:
        raise ValueError(
            f"{key_stats.n_rows} licences have only {key_stats.n_distinct} devices"
        )
    write_table(merged.select(DEVICE, *_FIELDS), join_path(output, "licences"))
    return merged


def merge_licence_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered licence files and return the licences with their merge actions."""
    return run_merge_licences(
        spark,
        table_path(spark, data_dir, "licences"),
        table_path(spark, data_dir, "raw_files"),
        create_run_dir(spark, "licences"),
    )
