"""Build the per-device training tables.

The target is the outcome of a device's latest inspection. To prevent target leakage, features come
only from its earlier inspections and their orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, collect_set, posexplode, struct

from hoistway.functions.values import category_ordinal
from hoistway.operators.aggregates import group_by_non_null_keys
from hoistway.operators.bounds import create_small_df
from hoistway.operators.columns import expand_array
from hoistway.operators.encoding import (
    Levels,
    category_count_lists,
    densify_counts,
    factorize,
    sort_by_vocabulary_order,
    collect_levels_if_small,
    vocabulary,
)
from hoistway.operators.history import get_current_events, split_current_history
from hoistway.operators.joins import attach_columns, lookup
from hoistway.operators.skew import ensure_min_parallelism
from hoistway.plans.inspections import (
    CATEGORIES,
    TIME,
    build_clean_inspections,
    clean_with_outcomes,
    get_frequent_outcomes,
)
from hoistway.plans.options import CleaningOptions
from hoistway.plans.orders import ISSUED, MISSING_TEXT_PLACEHOLDER, build_clean_orders
from hoistway.plans.outputs import write_names
from hoistway.plans.vocabulary import Vocabulary
from hoistway.schemas import DEVICE, INSPECTION, ORDER_TEXT, OUTCOME
from hoistway.sources.csv_tables import level_columns, write_csv
from hoistway.sources.tables import table_path
from hoistway.storage import (
    checkpoint,
    join_path,
    require_disjoint_paths,
    create_run_dir,
)

TARGET = "current_outcome"

_COLUMNS = [DEVICE, "features", "counts", TARGET, "label", ORDER_TEXT]
_LATEST = {
    "order_by": [TIME, INSPECTION, OUTCOME],
    "event": INSPECTION,
    "carry": [OUTCOME],
}


class InspectionSummary(NamedTuple):
    """Each device's `n_rows` and latest inspection, and a small table of all types and outcomes."""

    devices: DataFrame
    categories: DataFrame


def summarize_inspections(cleaned: DataFrame) -> InspectionSummary:
    """Summarize the cleaned inspections in one pass to avoid repeated scans downstream."""
    observation = Observation()
    observed = cleaned.observe(
        observation, *[collect_set(name).alias(name) for name in CATEGORIES]
    )
    devices = checkpoint(get_current_events(observed, DEVICE, **_LATEST))
    # Spark prunes an empty stage from the plan along with its observation, so check for rows first.
    distinct_values = (
        [observation.get[name] for name in CATEGORIES] if devices.take(1) else []
    )
    schema = ", ".join(f"{name} string" for name in CATEGORIES)
    categories = create_small_df(
        cleaned.sparkSession, zip_longest(*distinct_values), schema
    )
    return InspectionSummary(devices, categories.coalesce(1))


def with_current_outcome(
    cleaned: DataFrame, summary: InspectionSummary | None = None
) -> DataFrame:
    """Flag each device's latest inspection as `is_current` and add its outcome to every row."""
    current_events = summary.devices if summary else None
    flagged = split_current_history(cleaned, DEVICE, **_LATEST, stored=current_events)
    return flagged.withColumnRenamed(f"current_{OUTCOME}", TARGET)


def get_inspection_history(
    cleaned: DataFrame, summary: InspectionSummary | None = None
) -> DataFrame:
    """Return each device's earlier inspections with the target, dropping rows where it is null."""
    flagged = with_current_outcome(cleaned, summary)
    history = flagged.filter(~col("is_current") & col(TARGET).isNotNull())
    return history.select(DEVICE, INSPECTION, *CATEGORIES, TARGET)


def count_history(history: DataFrame, levels: Levels | None = None) -> DataFrame:
    """Aggregate the history to one row per device with `features`, `counts` and the target."""
    counts = category_count_lists(history, DEVICE, CATEGORIES, [TARGET], levels)
    return counts.select(DEVICE, "features", "counts", TARGET)


def materialize_history_counts(
    inspections: DataFrame,
    collapse_columns: Sequence[str] = (OUTCOME,),
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Compute `count_history` from raw inspections and checkpoint it for reuse downstream."""
    cleaned = build_clean_inspections(inspections, collapse_columns, options)
    return checkpoint(count_history(get_inspection_history(cleaned)))


def with_labels(devices: DataFrame) -> DataFrame:
    """Encode a materialized table's outcomes as `label`, ordered by their lowest device number."""
    return factorize(devices, TARGET, [DEVICE], "label")


def feature_names(devices: DataFrame) -> list[str]:
    """Return the distinct names in `features`, with types before outcomes."""
    return vocabulary(devices, CATEGORIES, "features")


def learn_vocabulary(devices: DataFrame, kept_outcomes: list[str]) -> Vocabulary:
    return Vocabulary(kept_outcomes, *_collect_feature_names_and_labels(devices))


def with_order_texts(
    history: DataFrame,
    cleaned_orders: DataFrame,
    summary: InspectionSummary | None = None,
) -> DataFrame:
    """Apply `count_history` to a materialized history and add its latest order text per device.

    Orders are deduplicated by inspection number first to avoid a many-to-many join: an inspection
    number can have a very large number of orders and can also belong to many devices.
    """
    latest_order = group_by_non_null_keys(cleaned_orders, INSPECTION).agg(
        F.max(struct(ISSUED, ORDER_TEXT)).alias("order")
    )
    order_texts = (
        lookup(history.select(DEVICE, INSPECTION), latest_order, INSPECTION, "inner")
        .groupBy(DEVICE)
        .agg(F.max("order")[ORDER_TEXT].alias(ORDER_TEXT))
    )
    level_source = (
        summary.categories.withColumn(TARGET, col(OUTCOME)) if summary else history
    )
    counts = count_history(
        history, collect_levels_if_small(level_source, [*CATEGORIES, TARGET])
    )
    return attach_columns(
        counts,
        order_texts,
        DEVICE,
        DEVICE,
        [ORDER_TEXT],
        fill=MISSING_TEXT_PLACEHOLDER,
        hot={},
    )


def build_device_features(
    cleaned_inspections: DataFrame,
    cleaned_orders: DataFrame,
    summary: InspectionSummary | None = None,
) -> DataFrame:
    """Build each device's history counts, order text and label from cleaned records."""
    devices = _checkpoint_device_features(cleaned_inspections, cleaned_orders, summary)
    return with_labels(devices).select(*_COLUMNS)


def read_device_features(
    spark: SparkSession,
    inspections: str,
    orders: str,
    options: CleaningOptions = CleaningOptions(),
    stored: Vocabulary | None = None,
) -> tuple[DataFrame, Vocabulary]:
    """Build device features and their vocabulary from raw records, reusing `stored` if given."""
    raw_orders = ensure_min_parallelism(
        options.read(spark, orders, "inspection_orders"), INSPECTION
    )
    cleaned_orders = build_clean_orders(raw_orders, options)
    raw = options.read(spark, inspections, "inspections")
    kept_outcomes = (
        stored.kept_outcomes if stored else get_frequent_outcomes(raw, options)
    )
    cleaned = clean_with_outcomes(
        ensure_min_parallelism(raw, DEVICE), kept_outcomes, options
    )
    devices = _checkpoint_device_features(cleaned, cleaned_orders)
    vocab = stored or learn_vocabulary(devices, kept_outcomes)
    labelled = devices.withColumn("label", category_ordinal(TARGET, vocab.labels))
    return labelled.select(*_COLUMNS), vocab


def get_feature_source_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return the paths of the inspections and orders tables in `data_dir`."""
    inspections_path = table_path(spark, data_dir, "inspections")
    return inspections_path, table_path(spark, data_dir, "inspection_orders")


def to_wide_format(devices: DataFrame, names: list[str]) -> DataFrame:
    """Convert a training table to the wide export format, with one count column per feature."""
    return expand_array(densify_counts(devices, names).drop(TARGET), "counts", names)


def run_features(
    spark: SparkSession,
    inspections: str,
    orders: str,
    output: str,
    vocabulary: str | None = None,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Write the training table, including order text, as a wide CSV to `<output>/features`.

    The vocabulary is saved alongside it. Set `vocabulary` to the output path of an earlier run to
    reuse that run's outcomes, columns and labels.
    """
    require_disjoint_paths(spark, output, inspections, orders)
    saved_vocab = Vocabulary.load(spark, vocabulary) if vocabulary else None
    devices, vocab = read_device_features(
        spark, inspections, orders, options, saved_vocab
    )
    vocab.save(spark, output)
    with level_columns(spark):
        write_csv(
            to_wide_format(devices, vocab.feature_names), join_path(output, "features")
        )
    return devices


def run_history_features(
    spark: SparkSession,
    inspections: str,
    output: str,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Write the counts-only training table to `<output>/history_features`, collapsing rare types."""
    require_disjoint_paths(spark, output, inspections)
    raw = options.read(spark, inspections, "inspections")
    devices = with_labels(materialize_history_counts(raw, CATEGORIES, options))
    names, labels = _collect_feature_names_and_labels(devices)
    write_names(spark, join_path(output, "feature_names.json"), names)
    write_names(spark, join_path(output, "labels.json"), labels)
    with level_columns(spark):
        write_csv(to_wide_format(devices, names), join_path(output, "history_features"))
    return densify_counts(devices, names)


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's history counts, latest outcome and latest historical order text."""
    return run_features(
        spark,
        *get_feature_source_paths(spark, data_dir),
        create_run_dir(spark, "features"),
    )


def device_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's history counts by frequent type and outcome, and its latest outcome."""
    source_path = table_path(spark, data_dir, "inspections")
    return run_history_features(
        spark, source_path, create_run_dir(spark, "history-features")
    )


def _checkpoint_device_features(
    cleaned_inspections: DataFrame,
    cleaned_orders: DataFrame,
    summary: InspectionSummary | None = None,
) -> DataFrame:
    history = checkpoint(get_inspection_history(cleaned_inspections, summary))
    return checkpoint(with_order_texts(history, cleaned_orders, summary))


def _collect_feature_names_and_labels(
    devices: DataFrame,
) -> tuple[list[str], list[str]]:
    """Collect the feature names and the outcomes (in `with_labels` order) in a single pass."""
    exploded = devices.select(
        DEVICE, posexplode(array_prepend("features", col(TARGET)))
    )
    rows = exploded.groupBy(col("pos") == 0, "col").agg(F.min(DEVICE)).collect()
    names = [name for is_outcome, name, _ in rows if not is_outcome]
    outcomes = sorted(
        (min_device, name) for is_outcome, name, min_device in rows if is_outcome
    )
    return sort_by_vocabulary_order(names, CATEGORIES), [name for _, name in outcomes]
