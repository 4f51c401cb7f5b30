"""Train the production outcome model on history counts, save it and score every device."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, arrays_zip, col, inline

from hoistway.functions.values import array_literal
from hoistway.ml.logistic import logistic_regression
from hoistway.ml.logistic_model import LogisticModel
from hoistway.ml.splits import held_out_rows, training_rows
from hoistway.operators.bounds import create_small_df
from hoistway.operators.encoding import category_count_lists, densify_counts
from hoistway.plans.features import TARGET
from hoistway.plans.inspections import (
    CATEGORIES,
    clean_with_outcomes,
    get_frequent_outcomes,
)
from hoistway.plans.model_inputs import build_ordered_split_counts
from hoistway.plans.options import CleaningOptions, ReadOptions
from hoistway.schemas import DEVICE
from hoistway.sources.tables import read_table, table_path, write_table
from hoistway.storage import (
    join_path,
    read_text,
    require_disjoint_paths,
    require_path,
    create_run_dir,
    write_text,
)

MODEL_FILE = "outcome_model.json"
INTERCEPT = "(intercept)"

# One-vs-rest needs a tighter tolerance: normalising magnifies errors when all probabilities are small.
_TOLERANCES = {"multinomial": 1e-7, "one_vs_rest": 1e-9}
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted classifier with its scaling parameters, outcome vocabulary and feature names."""

    kept_outcomes: list[str]
    feature_names: list[str]
    classifier: LogisticModel

    def save(self, spark: SparkSession, model_dir: str) -> None:
        payload = {**vars(self), "classifier": self.classifier.to_dict()}
        write_text(
            spark,
            join_path(model_dir, MODEL_FILE),
            json.dumps(payload, ensure_ascii=False),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> OutcomeModel:
        require_path(spark, join_path(model_dir, MODEL_FILE))
        payload = json.loads(read_text(spark, join_path(model_dir, MODEL_FILE)))
        return cls(
            **{**payload, "classifier": LogisticModel.from_dict(payload["classifier"])}
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return each outcome's intercept and its weight for each standardised feature."""
        model = self.classifier
        features = [*self.feature_names, INTERCEPT]
        rows = [
            (outcome, feature, float(weight))
            for outcome, weights, intercept in zip(
                model.classes, model.weights, model.intercepts
            )
            for feature, weight in zip(features, [*weights, intercept])
        ]
        return create_small_df(
            spark, rows, "outcome string, feature string, weight double"
        )

    def predict_next(self, inspections: DataFrame) -> DataFrame:
        """Predict each device's most likely next outcome from its full inspection history.

        Nothing is fitted on these records, so each device's prediction is independent of the rest.
        """
        cleaned = clean_with_outcomes(inspections, self.kept_outcomes)
        sparse_counts = category_count_lists(cleaned, DEVICE, CATEGORIES)
        return self.classifier.transform(
            densify_counts(sparse_counts, self.feature_names)
        ).select(
            DEVICE,
            "n_rows",
            col("prediction").alias("predicted_outcome"),
            array_max("probabilities").alias("probability"),
        )


def run_fit(
    spark: SparkSession,
    inspections: str,
    output: str,
    options: CleaningOptions = CleaningOptions(),
) -> DataFrame:
    """Fit the outcome model on the training devices' history counts and save it to `output`."""
    require_disjoint_paths(spark, output, inspections)
    raw = options.read(spark, inspections, "inspections")
    devices, feature_names = build_ordered_split_counts(raw, options)
    classifier = _fit_to_convergence(devices, "multinomial")
    model = OutcomeModel(get_frequent_outcomes(raw, options), feature_names, classifier)
    model.save(spark, output)
    return model.weights(spark)


def run_predict(
    spark: SparkSession,
    model: str,
    inspections: str,
    output: str,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Load the model saved by the fit job and write its predictions to `<output>/next_outcomes`."""
    require_disjoint_paths(spark, output, inspections)
    outcome_model = OutcomeModel.load(spark, model)
    raw = options.read(spark, inspections, "inspections")
    return write_table(
        outcome_model.predict_next(raw), join_path(output, "next_outcomes")
    )


def outcome_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial logistic regression on standardised history counts and return its weights."""
    return run_fit(
        spark,
        table_path(spark, data_dir, "inspections"),
        create_run_dir(spark, "model"),
    )


def predict_next_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely next outcome and its probability for every inspected device."""
    inspections_path = table_path(spark, data_dir, "inspections")
    model_dir = create_run_dir(spark, "model")
    run_fit(spark, inspections_path, model_dir)
    return run_predict(spark, model_dir, inspections_path, model_dir)


def one_vs_rest_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for each test device using one binary model per outcome."""
    devices, _ = build_ordered_split_counts(read_table(spark, data_dir, "inspections"))
    model = _fit_to_convergence(devices, "one_vs_rest")
    class_probabilities = arrays_zip(
        array_literal(model.classes, "string"), "probabilities"
    )
    return (
        model.transform(held_out_rows(devices))
        .select("*", inline(class_probabilities).alias("outcome", "probability"))
        .select(
            DEVICE,
            "outcome",
            "probability",
            (col("outcome") == col("prediction")).alias("is_predicted"),
            (col("outcome") == col(TARGET)).alias("is_actual"),
        )
    )


def _fit_to_convergence(devices: DataFrame, mode: str) -> LogisticModel:
    stopping_criteria = {
        "max_iterations": _MAX_ITERATIONS,
        "tolerance": _TOLERANCES[mode],
    }
    return logistic_regression(
        training_rows(devices), "counts", TARGET, mode, **stopping_criteria
    )
