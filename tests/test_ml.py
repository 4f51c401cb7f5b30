"""Tests for splits, scalers, classifiers and validation against exact in-memory results."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from hoistway.ml import quantile_sketch, scaling
from hoistway.ml.descent import minimize_batched
from hoistway.ml.forest import ForestClassifier, random_forest
from hoistway.ml.logistic import LogisticClassifier, logistic_regression
from hoistway.ml.logistic_model import MODES
from hoistway.ml.metrics import accuracy, weighted_precision
from hoistway.ml.splits import Folds, ordered_split, random_split, stratified_folds
from hoistway.ml.validation import (
    assign_folds,
    compare_models,
    fit_pipeline,
    predict,
)
from tests.support import assert_rows_equal

_RNG = np.random.default_rng(6)
LABELS = _RNG.choice(3, size=240, p=[0.6, 0.3, 0.1])
COUNT_FEATURES = np.column_stack(
    [_RNG.poisson(1 + 4 * np.eye(3)[LABELS]), _RNG.poisson(0.1, 240), np.full(240, 0.1)]
)


@pytest.fixture
def examples(table):
    rows = zip(range(len(LABELS)), COUNT_FEATURES.tolist(), LABELS.tolist())
    return table("id int, x array<double>, y int", *rows)


def matrix(df, column: str) -> np.ndarray:
    return np.array([row[column] for row in sorted(df.collect())])


@pytest.mark.parametrize(("size", "n_test"), [(10, 3), (4, 1), (1, 1), (0, 0)])
def test_ordered_split_rounds_test_size_up(spark, size, n_test):
    split_names = [
        row.split_name
        for row in sorted(ordered_split(spark.range(size), "id").collect())
    ]
    assert split_names == ["train"] * (size - n_test) + ["test"] * n_test


def test_random_split_depends_on_seed_not_partitioning(spark):
    def get_test_ids(df, seed: int) -> set[int]:
        return {
            id_
            for id_, name in random_split(df, "id", seed=seed).collect()
            if name == "test"
        }

    test_ids = get_test_ids(spark.range(2001), 0)
    assert len(test_ids) == 501
    assert 0.4 < np.mean([id_ < 1000 for id_ in test_ids]) < 0.6
    assert (
        test_ids
        == get_test_ids(spark.range(2001).repartition(7), 0)
        != get_test_ids(spark.range(2001), 1)
    )


def test_folds_are_balanced_overall_and_per_label(spark, large_table_paths):
    df = spark.range(103).selectExpr(
        "id", "CASE WHEN id < 7 THEN id % 3 ELSE 3 + id % 2 END y"
    )
    folds = stratified_folds(df, "id", "y").collect()
    assert_rows_equal(stratified_folds(df.repartition(3), "id", "y"), folds)
    distinct_splits = set()
    for repeat in range(3):
        rows = [row for row in folds if row.repeat_no == repeat]
        assert sorted(row.id for row in rows) == list(range(103))
        for label in [None, *range(5)]:
            fold_sizes = Counter(row.fold_no for row in rows if label in (None, row.y))
            assert np.ptp([fold_sizes[fold] for fold in range(5)]) <= 1
        ids_per_fold = (
            frozenset(row.id for row in rows if row.fold_no == fold)
            for fold in range(5)
        )
        distinct_splits.add(frozenset(ids_per_fold))
    assert len(distinct_splits) == 3


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (scaling.standard_scale, [-0.8485, -0.5657, -0.2828, 1.6971]),
        (scaling.minmax_scale, [0, 0.1111, 0.2222, 1]),
        (scaling.robust_scale, [-0.5, -0.1667, 0.1667, 2.5]),
    ],
)
def test_scalers_match_expected_values(table, scale, expected):
    rows = [(n, value, 0.1) for n, value in enumerate([1, 2, 3, 10, None])]
    scaled = matrix(
        scale(table("id int, v int, same double", *rows), ["v", "same"]), "scaled"
    )
    assert scaled[:, 0].tolist() == pytest.approx([*expected, None], abs=1e-4)
    assert scaled[:, 1].tolist() == [0] * 5


def test_pca_returns_null_when_fit_on_empty_data(examples):
    scores_df = scaling.pca_project(examples, "x", fit_on=examples.filter("id < 0"))
    assert {row.scores for row in scores_df.collect()} == {None}


@pytest.mark.parametrize("lanes", [2, 120])
def test_approx_quartiles_are_input_values_within_rank_tolerance(
    spark, monkeypatch, lanes
):
    monkeypatch.setattr(quantile_sketch, "_MOST_LANES", lanes)
    df = spark.range(0, 40_000, numPartitions=5).selectExpr(
        "id", "hash(id) h", "id % 10 = 0 AS z"
    )
    values = np.array(df.collect(), dtype=float)
    estimates = quantile_sketch.approx_quartiles(df, df.columns, 3).collect()
    assert sorted(row[:2] for row in estimates) == [
        (col_index, 40_000) for col_index in range(3)
    ]
    for col_index, n_rows, *quartiles in estimates:
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert estimate in values[:, col_index]
            assert (values[:, col_index] < estimate).sum() <= (
                quantile + 0.002
            ) * n_rows + 1
            assert (values[:, col_index] <= estimate).sum() >= (
                quantile - 0.002
            ) * n_rows - 1


def test_metrics_match_expected_values(table):
    df = table("y int, p int", (0, 0), (0, 1), (1, 1), (2, 1))
    assert_rows_equal(weighted_precision(df, "y", "p"), [(4, 2, 0.5, (2 + 1 / 3) / 4)])
    assert_rows_equal(
        accuracy(table("y int, p int", (0, None)), "y", "p"), [(1, 0, 0.0)]
    )
    assert_rows_equal(weighted_precision(df.limit(0), "y", "p"), [(0, 0, None, None)])


def test_optimizer_stops_early_at_precision_limit():
    rng, calls = np.random.default_rng(7), []

    def objective(points, active):
        calls.append(active)
        return 1 + ((points - 3) ** 2).sum(axis=1) / 2, points - 3 + rng.normal(
            0, 1e-4, (2, 5)
        )

    solution = minimize_batched(
        objective, np.zeros((2, 5)), max_iterations=1000, tolerance=1e-15
    )
    np.testing.assert_allclose(solution, 3, atol=1e-2)
    assert len(calls) < 50


def test_random_forest_is_independent_of_partitioning(examples):
    forests = [
        random_forest(
            examples.repartition(partitions), "x", "y", trees=5, key="id"
        ).forest
        for partitions in (1, 3)
    ]
    assert len({forest.toDebugString.partition("\n")[2] for forest in forests}) == 1


def test_multinomial_weights_match_mllib(examples):
    scaled_df = scaling.standard_scale(examples, "x").withColumn(
        "features", array_to_vector("scaled")
    )
    mllib_estimator = LogisticRegression(
        labelCol="y", regParam=1 / len(LABELS), standardization=False
    )
    model = logistic_regression(examples, "x", "y", tolerance=1e-10)
    mllib_weights = mllib_estimator.fit(scaled_df).coefficientMatrix.toArray()
    np.testing.assert_allclose(model.weights, mllib_weights, atol=0.01)


@pytest.mark.parametrize("mode", MODES)
def test_probabilities_are_finite_for_extreme_feature_values(examples, table, mode):
    outlier_df = table(
        "id int, x array<double>, y int", (999, [1e7, 0.0, 0.0, 1e6, 0.1], 0)
    )
    model = logistic_regression(examples.union(outlier_df), "x", "y", mode)
    test_df = table("x array<double>", [1e15, 0.0, 0.0, 0.0, 0.0], [-1e15] * 5)
    for row in model.transform(test_df).collect():
        assert sum(row.probabilities) == pytest.approx(1)


@pytest.mark.parametrize("fit", [logistic_regression, random_forest])
@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], None),
        ([([], None)], None),
        ([([], "only")], "only"),
        ([([], "few"), *[([], "many")] * 9], "many"),
    ],
)
def test_classifiers_handle_degenerate_training_data(table, fit, rows, expected):
    model = fit(table("x array<double>, y string", *rows), "x", "y")
    assert_rows_equal(predict(model, table("x array<double>", [])), [([], expected)])


def test_logistic_regression_rejects_null_features(table):
    with pytest.raises(Exception, match="finite"):
        logistic_regression(
            table("x array<double>, y int", ([None], 0), ([1.0], 1)), "x", "y"
        )


def test_pipeline_chains_scaler_and_random_forest(examples):
    scaler = scaling.FeatureUnion("x", [scaling.robust], "z")
    model = fit_pipeline(
        examples.filter("id < 160"), [scaler, ForestClassifier("z", "y", trees=20)]
    )
    predictions_df = predict(model, examples.filter("id >= 160"))
    assert accuracy(predictions_df, "y", "prediction").first().accuracy > 0.8


def test_compare_models_accepts_mixed_estimators_and_scores_noise_low(examples):
    df = examples.withColumn("noise", array(F.hash("id"), F.hash("id", "id")))
    train_df = assign_folds(df.filter("id < 160"), "id", "y", Folds(k=2, repeats=1))
    candidates = {
        "forest": ForestClassifier("x", "y", trees=10),
        "blind": LogisticClassifier("noise", "y"),
    }
    forest_scores, noise_scores = compare_models(
        train_df, df.filter("id >= 160"), candidates
    ).collect()
    assert (forest_scores.model_name, forest_scores.n_train, forest_scores.n_test) == (
        "forest",
        160,
        80,
    )
    assert min(forest_scores.test_accuracy, forest_scores.cv_mean) > 0.8
    assert max(noise_scores.test_accuracy, noise_scores.cv_mean) < 0.7
