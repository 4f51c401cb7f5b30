"""Train/test device splits and history count scaling fitted on the training set."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from hoistway.functions.values import array_literal
from hoistway.ml.quantile_sketch import approx_quartiles
from hoistway.ml.scaling import (
    feature_union,
    minmax_scale,
    pca_project,
    robust_scale,
    standard_scale,
)
from hoistway.ml.splits import (
    ordered_split,
    random_split,
    stratified_folds,
    training_rows,
)
from hoistway.operators.encoding import densify_counts
from hoistway.plans.embeddings import (
    EMBEDDING_PREFIX,
    embedding_sources,
    load_encoder,
    with_embeddings,
)
from hoistway.plans.features import (
    TARGET,
    feature_names,
    get_inspection_history,
    read_device_features,
    materialize_history_counts,
)
from hoistway.plans.inspections import CATEGORIES, build_clean_inspections
from hoistway.plans.options import CleaningOptions
from hoistway.schemas import DEVICE
from hoistway.sources.tables import read_table
from hoistway.storage import checkpoint


def build_ordered_split_counts(
    inspections: DataFrame, options: CleaningOptions = CleaningOptions()
) -> tuple[DataFrame, list[str]]:
    """Return dense history counts and feature names, holding out the last 25% by device number."""
    split = ordered_split(
        materialize_history_counts(inspections, options=options), DEVICE
    )
    names = feature_names(split)
    return densify_counts(split, names), names


def build_random_split_counts(inspections: DataFrame) -> DataFrame:
    """Return dense history counts with a random 25% holdout, collapsing rare types and outcomes."""
    split = random_split(materialize_history_counts(inspections, CATEGORIES), DEVICE)
    return densify_counts(split, feature_names(split))


def with_model_inputs(df: DataFrame, count_names: Sequence[str]) -> DataFrame:
    """Replace sparse counts and the embedding with `inputs`: dense counts, then the embedding."""
    inputs = concat(col("counts").cast("array<float>"), "embedding")
    return (
        densify_counts(df, count_names)
        .withColumn("inputs", inputs)
        .drop("counts", "embedding")
    )


def ordered_device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table's devices 75/25 into train and test sets by device number."""
    return ordered_split(_read_device_outcomes(spark, data_dir), DEVICE)


def random_device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table's devices, holding out a reproducible random 25% for testing."""
    return random_split(_read_device_outcomes(spark, data_dir), DEVICE)


def stratified_device_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training devices to five folds stratified by outcome, with three repeats."""
    return stratified_folds(
        training_rows(ordered_device_split(spark, data_dir)), DEVICE, TARGET
    )


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise history counts using the training mean and standard deviation."""
    return _build_transformed_features(spark, data_dir, standard_scale, "scaled")


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale history counts so that training values range from 0 to 1."""
    return _build_transformed_features(spark, data_dir, minmax_scale, "scaled")


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale history counts using the training median and IQR, which are robust to outliers."""
    return _build_transformed_features(spark, data_dir, robust_scale, "scaled")


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project history counts onto seven principal components fitted on the training set."""
    return _build_transformed_features(spark, data_dir, pca_project, "scores")


def feature_union_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the standard, min-max and robust scaled history counts and the PCA scores."""
    return _build_transformed_features(spark, data_dir, feature_union, "union_vector")


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate training quartiles of every count and embedding dimension for robust scaling."""
    inspections_path, orders_path, tokens_path = embedding_sources(spark, data_dir)
    encoder = load_encoder(spark, tokens_path)
    devices, encodings = read_device_features(spark, inspections_path, orders_path)
    train = training_rows(ordered_split(devices, DEVICE))
    count_names = encodings.feature_names
    inputs = with_model_inputs(with_embeddings(train, encoder), count_names)
    input_names = [
        *count_names,
        *(f"{EMBEDDING_PREFIX}{i}" for i in range(encoder.dimensions)),
    ]
    iqr = col("q3") - col("q1")
    return approx_quartiles(inputs, "inputs", len(input_names)).select(
        array_literal(input_names, "string")[col("position")].alias("feature"),
        col("n_rows").alias("n_devices"),
        "q1",
        "q2",
        "q3",
        when(iqr == 0, 1.0).otherwise(iqr).alias("divisor"),
    )


def _read_device_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's devices and targets without computing history counts."""
    cleaned = build_clean_inspections(read_table(spark, data_dir, "inspections"))
    return checkpoint(get_inspection_history(cleaned).select(DEVICE, TARGET).distinct())


def _build_transformed_features(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[..., DataFrame],
    output_col: str,
) -> DataFrame:
    devices, _ = build_ordered_split_counts(read_table(spark, data_dir, "inspections"))
    transformed = transform(devices, "counts", fit_on=training_rows(devices))
    return transformed.select(DEVICE, "split_name", output_col)
