"""Hold-out evaluation, repeated cross-validation and model comparison.

An estimator is any `pyspark.ml` estimator or pipeline whose model adds a `prediction` that can be
compared with the label. It is refitted for every fold, including any scaling.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean, pstdev

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from hoistway.functions.names import column
from hoistway.ml.logistic import LogisticClassifier
from hoistway.ml.metrics import accuracy
from hoistway.ml.splits import Folds, stratified_folds
from hoistway.operators.bounds import create_small_df
from hoistway.storage import checkpoint

log = logging.getLogger(__name__)

_FOLD_SCORES_SCHEMA = (
    "repeat_no int, fold_no int, n_rows bigint, n_correct bigint, accuracy double"
)
_COMPARISON_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint, test_accuracy double, "
    "fold_accuracies array<double>, cv_mean double, cv_std double"
)

# (held-out row count, correct prediction count) per repeat and fold, and the model fitted on all
# rows, if requested.
_FoldFits = tuple[list[tuple[int, int]], Transformer | None]


@dataclass(frozen=True)
class FoldedRows:
    """Checkpointed training rows, where `fold_nos` holds the row's fold in each repeat."""

    rows: DataFrame
    n_rows: int
    label: str
    folds: Folds


@dataclass(frozen=True)
class Validation:
    """Cross-validation results.

    `scores` has one row per repeat and fold, and `accuracies` follows the same order. Both are
    empty if there were fewer rows than folds. `model` is fitted on all rows, if requested.
    """

    scores: DataFrame
    accuracies: list[float]
    model: Transformer | None

    @property
    def mean(self) -> float | None:
        return fmean(self.accuracies) if self.accuracies else None

    @property
    def std(self) -> float | None:
        return pstdev(self.accuracies) if self.accuracies else None

    def __str__(self) -> str:
        if not self.accuracies:
            return "too few rows to cross-validate"
        return f"cross-validated accuracy {self.mean:.3f}, deviation {self.std:.3f}"


def fit_pipeline(
    df: DataFrame, stages: Sequence[Estimator | Transformer]
) -> PipelineModel:
    """Fit the stages in order using only `df`, each on the output of the previous stages."""
    return Pipeline(stages=list(stages)).fit(df)


def predict(model: Transformer, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the predicted class to `df` as `out`, dropping the model's other output columns."""
    return model.transform(df).select(
        *map(column, df.columns), col("prediction").alias(out)
    )


def assign_folds(
    df: DataFrame, key: str, label: str, folds: Folds = Folds()
) -> FoldedRows:
    """Assign labelled rows to folds once, so that estimators are evaluated on the same folds."""
    df = df.filter(column(label).isNotNull())
    folds_by_repeat = sort_array(collect_list(struct("repeat_no", "fold_no")))[
        "fold_no"
    ]
    folds_df = (
        stratified_folds(df, key, label, folds)
        .groupBy(key)
        .agg(folds_by_repeat.alias("fold_nos"))
    )
    assigned_df = checkpoint(df.join(folds_df, key))
    return FoldedRows(assigned_df, assigned_df.count(), label, folds)


def cross_validate(
    data: FoldedRows, estimator: Estimator, refit: bool = False
) -> Validation:
    """Score `estimator` on every fold after fitting it to the other folds of the same repeat."""
    spark = data.rows.sparkSession
    if data.n_rows < data.folds.k:
        model = estimator.fit(data.rows) if refit else None
        return Validation(create_small_df(spark, [], _FOLD_SCORES_SCHEMA), [], model)
    can_batch = isinstance(estimator, LogisticClassifier)
    counts, model = (_fit_folds_batched if can_batch else _fit_folds_sequentially)(
        data, estimator, refit
    )
    accuracies = [n_correct / n_rows for n_rows, n_correct in counts]
    scores = [
        (*divmod(i, data.folds.k), *counts[i], accuracies[i])
        for i in range(len(counts))
    ]
    return Validation(
        create_small_df(spark, scores, _FOLD_SCORES_SCHEMA), accuracies, model
    )


def compare_models(
    train: FoldedRows, test_df: DataFrame, candidates: Mapping[str, Estimator]
) -> DataFrame:
    """Return one row per named candidate with its hold-out and cross-validated accuracy.

    The scores are null if there are fewer training rows than folds.
    """
    results = []
    for name, estimator in candidates.items():
        validation = cross_validate(train, estimator, refit=True)
        test_score = accuracy(
            predict(validation.model, test_df), train.label, "prediction"
        ).first()
        log.info("%s: hold-out accuracy %s, %s", name, test_score.accuracy, validation)
        scores = (
            test_score.accuracy,
            validation.accuracies,
            validation.mean,
            validation.std,
        )
        if not validation.accuracies:
            scores = (None,) * len(scores)
        results.append((name, train.n_rows, test_score.n_rows, *scores))
    return create_small_df(test_df.sparkSession, results, _COMPARISON_SCHEMA)


def _fit_folds_batched(
    data: FoldedRows, estimator: LogisticClassifier, refit: bool
) -> _FoldFits:
    """Fit all folds in one batch.

    Subset `repeat * k + fold` excludes that fold. With `refit`, a final subset contains all rows.
    """
    k = data.folds.k
    n_folds = data.folds.k * data.folds.repeats
    excluded_subsets = transform("fold_nos", lambda fold, repeat: repeat * k + fold)
    subsets = array_except(sequence(lit(0), lit(n_folds + refit - 1)), excluded_subsets)
    counts = []
    for fit in estimator.fit_subsets(data.rows, subsets, n_folds + refit):
        counts.append((fit.n_held_out, fit.n_correct))
    return counts[:n_folds], fit.model if refit else None


def _fit_folds_sequentially(
    data: FoldedRows, estimator: Estimator, refit: bool
) -> _FoldFits:
    counts = []
    for repeat, fold in product(range(data.folds.repeats), range(data.folds.k)):
        is_held_out = col("fold_nos")[repeat] == fold
        predictions_df = predict(
            estimator.fit(data.rows.filter(~is_held_out)), data.rows.filter(is_held_out)
        )
        score = accuracy(predictions_df, data.label, "prediction").first()
        counts.append((score.n_rows, score.n_correct))
    return counts, estimator.fit(data.rows) if refit else None
