"""Resumable pipeline that builds the training table, including embeddings, from raw records."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from hoistway.operators.encoding import vocabulary
from hoistway.operators.profiling import stack
from hoistway.plans.embeddings import (
    EMBEDDED_COLUMNS,
    embedding_sources,
    load_encoder,
    with_embeddings,
)
from hoistway.plans.features import build_device_features, summarize_inspections
from hoistway.plans.inspections import (
    CATEGORIES,
    build_clean_inspections,
    build_indicators,
)
from hoistway.plans.options import CleaningOptions
from hoistway.plans.orders import build_clean_orders
from hoistway.schemas import DEVICE, ORDER_TEXT
from hoistway.sources.tables import write_table
from hoistway.storage import (
    join_path,
    fingerprint,
    read_text,
    require_disjoint_paths,
    create_run_dir,
    write_text,
)

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


def run_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Run all five pipeline stages, write them to `output` and return a summary of each.

    A stage is complete when its marker matches the current input fingerprints and options. A rerun
    skips completed stages and rebuilds any that were interrupted or are stale.
    """
    inspections_path, orders_path, tokens_path = embedding_sources(spark, data_dir)
    require_disjoint_paths(spark, output, inspections_path, orders_path, tokens_path)
    raw_inspections = options.read(spark, inspections_path, "inspections")
    raw_orders = options.read(spark, orders_path, "inspection_orders")
    encoder = load_encoder(spark, tokens_path)
    fingerprints = {
        path: fingerprint(spark, path)
        for path in (inspections_path, orders_path, tokens_path)
    }
    stage_outputs: dict[str, DataFrame] = {}

    def run_stage(
        name: str, inputs: list[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        version = "\n".join(
            [json.dumps(asdict(options)), *(fingerprints[path] for path in inputs)]
        )
        stage_outputs[name] = _materialize_if_stale(
            spark, join_path(output, name), version, build
        )
        return stage_outputs[name]

    cleaned_orders = run_stage(
        "clean_orders", [orders_path], lambda: build_clean_orders(raw_orders, options)
    )
    cleaned_inspections = run_stage(
        "clean_inspections",
        [inspections_path],
        lambda: build_clean_inspections(raw_inspections, options=options),
    )
    summary = summarize_inspections(cleaned_inspections)
    run_stage(
        "inspection_indicators",
        [inspections_path],
        lambda: build_indicators(
            cleaned_inspections, vocabulary(summary.categories, CATEGORIES)
        )[0],
    )
    devices = run_stage(
        "device_features",
        [inspections_path, orders_path],
        lambda: build_device_features(cleaned_inspections, cleaned_orders, summary),
    )
    run_stage(
        "device_embeddings",
        [inspections_path, orders_path, tokens_path],
        lambda: with_embeddings(devices, encoder).select(*EMBEDDED_COLUMNS),
    )
    sizes = {name: _sizes_by_device(df) for name, df in stage_outputs.items()}
    # Reuse the summary's counts to avoid scanning this stage's output again.
    sizes["clean_inspections"] = summary.devices.withColumn("text_chars", lit(0))
    return stack(
        _summarize_stage(df, name, stage_no)
        for stage_no, (name, df) in enumerate(sizes.items(), start=1)
    )


def rebuild_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return row, device and text character counts for each stage."""
    return run_rebuild(spark, data_dir, create_run_dir(spark, "rebuild"))


def _materialize_if_stale(
    spark: SparkSession, path: str, version: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at `path`, rebuilding it unless its completion marker matches `version`.

    The marker is written last and deleted when the directory is overwritten, so its presence
    means the data is complete.
    """
    marker_path = join_path(path, FINISHED_MARKER)
    if read_text(spark, marker_path) == version:
        log.info("Keeping the finished stage in %s", path)
        return spark.read.parquet(path)
    df = write_table(build(), path)
    write_text(spark, marker_path, version)
    return df


def _sizes_by_device(df: DataFrame) -> DataFrame:
    n_chars = length(ORDER_TEXT) if ORDER_TEXT in df.columns else lit(0)
    return df.groupBy(DEVICE).agg(
        count("*").alias("n_rows"), F.sum(n_chars).alias("text_chars")
    )


def _summarize_stage(sizes: DataFrame, name: str, stage_no: int) -> DataFrame:
    return sizes.agg(
        lit(name).alias("stage"),
        lit(stage_no).alias("stage_no"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        count(DEVICE).alias("n_devices"),
        coalesce(F.sum("text_chars"), lit(0)).alias("text_chars"),
    )
