"""Evaluate baselines and models that predict each device's latest inspection outcome."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    substr,
    when,
    zip_with,
)

from hoistway.ml.forest import random_forest
from hoistway.ml.logistic import LogisticClassifier
from hoistway.ml.logistic_model import MODES
from hoistway.ml.metrics import accuracy, weighted_precision
from hoistway.ml.scaling import ALL_BRANCHES
from hoistway.ml.splits import Folds, held_out_rows, ordered_split, training_rows
from hoistway.ml.validation import (
    FoldedRows,
    assign_folds,
    compare_models,
    cross_validate,
    predict,
)
from hoistway.operators.aggregates import value_counts
from hoistway.operators.cleaning import OTHER
from hoistway.operators.encoding import level_prefix
from hoistway.operators.skew import round_up_to_core_multiple
from hoistway.plans.embeddings import embedding_sources, load_encoder
from hoistway.plans.features import (
    TARGET,
    read_device_features,
    materialize_history_counts,
)
from hoistway.plans.model_inputs import build_random_split_counts, with_model_inputs
from hoistway.plans.options import CleaningOptions
from hoistway.schemas import DEVICE, ORDER_TEXT, OUTCOME
from hoistway.sources.tables import read_table, write_table
from hoistway.storage import (
    checkpoint,
    join_path,
    require_disjoint_paths,
    create_run_dir,
    write_text,
)
from hoistway.text.embeddings import embed_text

log = logging.getLogger(__name__)

PREDICTION = "predicted_outcome"
UNION_FOLDS = Folds(k=10, repeats=3, seed=1)

# About 170 MB per task, including embeddings.
_DEVICES_PER_TASK = 100_000


def prepare_experiment(
    spark: SparkSession,
    inspections: str,
    orders: str,
    encoder: str,
    folds: Folds = Folds(),
    options: CleaningOptions = CleaningOptions(),
) -> tuple[FoldedRows, DataFrame]:
    """Return the training set with folds assigned, and the test set.

    In both, `inputs` holds the counts and embedding, and excludes the label and device number.
    """
    encoder_model = load_encoder(spark, encoder)
    devices, vocab = read_device_features(spark, inspections, orders, options)
    split = ordered_split(devices.drop("label"), DEVICE)
    feature_names = vocab.feature_names
    # Assign folds before embedding the text to keep the wide vectors out of that shuffle.
    # Counts are checkpointed in sparse form and only densified when read for fitting.
    folded = assign_folds(training_rows(split), DEVICE, TARGET, folds)
    # Repartition explicitly: every training iteration scans these partitions, and Spark would
    # size them from the narrow, pre-embedding rows.
    n_partitions = round_up_to_core_multiple(spark, folded.n_rows / _DEVICES_PER_TASK)
    train, test = (
        embed_text(df.repartition(n_partitions), ORDER_TEXT, encoder_model)
        for df in (folded.rows, held_out_rows(split))
    )
    checkpointed = checkpoint(train.drop(ORDER_TEXT))
    return replace(
        folded, rows=with_model_inputs(checkpointed, feature_names)
    ), with_model_inputs(test, feature_names)


def run_train(
    spark: SparkSession,
    inspections: str,
    orders: str,
    encoder: str,
    output: str,
    max_iterations: int = 100,
    folds: Folds = Folds(),
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Fit and evaluate the main model: multinomial logistic regression on counts and embeddings.

    Writes test set predictions to `<output>/predictions` and scores to `<output>/scores.txt`.
    """
    require_disjoint_paths(spark, output, inspections, orders, encoder)
    train, test = prepare_experiment(
        spark, inspections, orders, encoder, folds, options
    )
    estimator = LogisticClassifier("inputs", TARGET, max_iterations=max_iterations)
    cv_result = cross_validate(train, estimator, refit=True)
    predicted = predict(cv_result.model, test, PREDICTION).select(
        DEVICE, TARGET, PREDICTION
    )
    predictions = write_table(predicted, join_path(output, "predictions"))
    test_accuracy = accuracy(predictions, TARGET, PREDICTION).first().accuracy
    test_summary = (
        "no test devices"
        if test_accuracy is None
        else f"hold-out accuracy {test_accuracy:.3f}"
    )
    _report_scores(spark, output, f"{test_summary}, {cv_result}")
    scores = {
        "test_accuracy": test_accuracy,
        "cv_mean": cv_result.mean,
        "cv_std": cv_result.std,
    }
    return predictions.withColumns(_scores_to_literals(scores))


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model and return its test predictions with hold-out and CV accuracy."""
    return run_train(
        spark, *embedding_sources(spark, data_dir), create_run_dir(spark, "train")
    )


def compare_outcome_models(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Compare multinomial and one-vs-rest logistic regression on hold-out and CV accuracy.

    Custom `candidates` must use `inputs` as the features column and `current_outcome` as the target.
    """
    if candidates is None:
        candidates = {
            mode: LogisticClassifier("inputs", TARGET, mode) for mode in MODES
        }
    train, test = prepare_experiment(spark, *embedding_sources(spark, data_dir))
    return compare_models(train, test, candidates)


def forest_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on history counts and evaluate it on a random 25% of devices."""
    devices = build_random_split_counts(read_table(spark, data_dir, "inspections"))
    train = training_rows(devices)
    columns = [DEVICE, TARGET, "split_name"]
    model = random_forest(train, "counts", TARGET, key=DEVICE)
    predictions = checkpoint(
        predict(model, held_out_rows(devices), PREDICTION).drop("counts")
    )
    scores = weighted_precision(predictions, TARGET, PREDICTION).first()
    all_devices = train.select(*columns).unionByName(
        predictions, allowMissingColumns=True
    )
    metrics = {
        "test_accuracy": scores.accuracy,
        "weighted_precision": scores.weighted_precision,
    }
    return all_devices.withColumns(_scores_to_literals(metrics))


def union_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy of one-vs-rest logistic regression on the full feature union."""
    devices = training_rows(
        build_random_split_counts(read_table(spark, data_dir, "inspections"))
    )
    train = assign_folds(devices, DEVICE, TARGET, UNION_FOLDS)
    estimator = LogisticClassifier("counts", TARGET, "one_vs_rest", ALL_BRANCHES)
    cv_result = cross_validate(train, estimator)
    _report_scores(spark, create_run_dir(spark, "union-model"), str(cv_result))
    return cv_result.scores.select(
        "repeat_no",
        "fold_no",
        lit(train.n_rows).cast("bigint").alias("n_devices"),
        col("n_rows").alias("n_held_out"),
        "n_correct",
        "accuracy",
    )


def baseline_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score two baselines: the majority class and each device's most frequent past outcome."""
    split = ordered_split(
        materialize_history_counts(read_table(spark, data_dir, "inspections")), DEVICE
    )
    majority_row = value_counts(training_rows(split), TARGET).first()
    rules = create_map(
        lit("majority"),
        lit(majority_row[TARGET] if majority_row else OTHER),
        lit("habit"),
        coalesce(_most_frequent_outcome(), lit(OTHER)),
    )
    predictions = held_out_rows(split).select(
        TARGET, explode(rules).alias("rule_name", PREDICTION)
    )
    scores = weighted_precision(predictions, TARGET, PREDICTION, by=["rule_name"])
    all_rules = spark.sql("VALUES ('majority'), ('habit') AS rules(rule_name)")
    all_scores = all_rules.join(scores, "rule_name", "left").fillna(
        0, ["n_rows", "n_correct"]
    )
    return all_scores.withColumnRenamed("n_rows", "n_test")


def _most_frequent_outcome() -> Column:
    """Return the outcome with the highest history count, breaking ties by ascending name."""
    prefix = level_prefix(OUTCOME)
    sort_keys = zip_with(
        "features",
        "counts",
        lambda name, n: when(name.startswith(prefix), struct(-n, name.alias("name"))),
    )
    return substr(array_min(sort_keys)["name"], lit(len(prefix) + 1))


def _scores_to_literals(scores: Mapping[str, float | None]) -> dict[str, Column]:
    return {name: lit(value).cast("double") for name, value in scores.items()}


def _report_scores(spark: SparkSession, output: str, summary: str) -> None:
    log.info("Outcome model: %s", summary)
    write_text(spark, join_path(output, "scores.txt"), summary + "\n")
