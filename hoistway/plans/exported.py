"""Fit and evaluate a model on a training table exported as a wide CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoistway.ml.logistic import LogisticClassifier
from hoistway.ml.metrics import weighted_precision
from hoistway.ml.scaling import FeatureUnion, feature_vector, standard, unscaled
from hoistway.ml.splits import held_out_rows, ordered_split, training_rows
from hoistway.ml.validation import fit_pipeline, predict
from hoistway.operators.columns import select_matching
from hoistway.operators.encoding import level_prefix
from hoistway.plans.embeddings import EMBEDDING_PREFIX
from hoistway.plans.features import run_history_features
from hoistway.plans.inspections import CATEGORIES
from hoistway.schemas import DEVICE
from hoistway.sources.csv_tables import level_columns, read_csv
from hoistway.sources.tables import table_path, write_table
from hoistway.storage import (
    checkpoint,
    join_path,
    require_disjoint_paths,
    create_run_dir,
)

_INPUT_PATTERNS = [
    f"^{prefix}" for prefix in [*map(level_prefix, CATEGORIES), EMBEDDING_PREFIX]
]


def read_training_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide training table as device, `label` and `inputs` (counts, then any embedding)."""
    with level_columns(spark):
        wide = read_csv(spark, path)
        missing_columns = [
            name for name in (DEVICE, "label") if name not in wide.columns
        ]
        if missing_columns:
            raise ValueError(f"{path} lacks the required columns {missing_columns}")
        inputs = feature_vector(select_matching(wide, _INPUT_PATTERNS).columns).alias(
            "inputs"
        )
        return checkpoint(wide.select(col(DEVICE).cast("bigint"), "label", inputs))


def run_score_export(
    spark: SparkSession, table: str, output: str, mode: str = "multinomial"
) -> DataFrame:
    """Fit and evaluate a scaler and logistic regression pipeline on an exported training table.

    Holds out the last 25% of devices and writes the test scores to `<output>/scores`.
    """
    require_disjoint_paths(spark, output, table)
    stages = [
        FeatureUnion("inputs", [standard], "scaled"),
        LogisticClassifier("scaled", "label", mode, [unscaled]),
    ]
    split = ordered_split(read_training_export(spark, table), DEVICE)
    predictions = predict(
        fit_pipeline(training_rows(split), stages), held_out_rows(split)
    )
    scores = weighted_precision(predictions, "label", "prediction").withColumnRenamed(
        "n_rows", "n_test"
    )
    return write_table(scores, join_path(output, "scores"))


def exported_table_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the counts-only training table and return hold-out scores for a model fit on it."""
    run_dir = create_run_dir(spark, "export")
    run_history_features(spark, table_path(spark, data_dir, "inspections"), run_dir)
    return run_score_export(
        spark, join_path(run_dir, "history_features"), join_path(run_dir, "model")
    )
