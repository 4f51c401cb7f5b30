"""Feature scalers and PCA, applied individually or concatenated in a feature union.

MLlib's scalers differ from the usual definitions: they use the sample standard deviation and
uninterpolated quartiles, map constants to 0.5, and leave principal components uncentred. The
transforms here are fitted from plain aggregates instead, and applied as column expressions. A scale
of 0 is replaced with 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, concat, lit, zip_with

from hoistway.functions.names import column, columns
from hoistway.functions.values import array_literal
from hoistway.ml.statistics import SubsetStatistics

N_COMPONENTS = 7

_NEGLIGIBLE_VARIANCE = 1e-12
_TIED_MAGNITUDE = 1 - 1e-9

# The name of an array column, or the names of several numeric columns.
Features = str | Sequence[str]


@dataclass(frozen=True)
class Scaling:
    """Per-feature scaling: `(x - centre) / divisor`."""

    centre: np.ndarray
    divisor: np.ndarray

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        return inputs / self.divisor

    def backward(self, weights: np.ndarray) -> np.ndarray:
        return weights / self.divisor

    def apply(self, vector: Column) -> Column:
        centre = _double_array_literal(self.centre)
        divisor = _double_array_literal(self.divisor)
        return F.transform(vector, lambda value, i: (value - centre[i]) / divisor[i])


@dataclass(frozen=True)
class Projection:
    """Centred linear projection: `(x - centre) @ matrix`."""

    centre: np.ndarray
    matrix: np.ndarray

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.matrix

    def backward(self, weights: np.ndarray) -> np.ndarray:
        return weights @ self.matrix.T

    def apply(self, vector: Column) -> Column:
        def project(axis: Column, offset: Column) -> Column:
            terms = zip_with(vector, axis, lambda value, weight: value * weight)
            return aggregate(terms, lit(0.0), lambda acc, term: acc + term) - offset

        axes = array_literal(self.matrix.T.tolist(), "array<double>")
        return zip_with(axes, _double_array_literal(self.centre @ self.matrix), project)


Transform = Scaling | Projection

# A branch fits a transform from the statistics of one subset of the rows.
Branch = Callable[[SubsetStatistics, int], Transform]


def unscaled(statistics: SubsetStatistics, subset: int) -> Scaling:
    """Return the identity transform, for a classifier that follows a scaler in a pipeline."""
    return Scaling(np.zeros(statistics.width), np.ones(statistics.width))


def standard(statistics: SubsetStatistics, subset: int) -> Scaling:
    """Fit a scaler that gives mean 0 and population standard deviation 1."""
    return _make_scaling(statistics.mean[subset], statistics.deviation[subset])


def minmax(statistics: SubsetStatistics, subset: int) -> Scaling:
    """Fit a scaler that maps the training range to [0, 1]. Values outside it are not clipped."""
    minimum = statistics.minimum[subset]
    return _make_scaling(minimum, statistics.maximum[subset] - minimum)


def robust(statistics: SubsetStatistics, subset: int) -> Scaling:
    """Fit a scaler that gives median 0 and interquartile range 1."""
    q1, median, q3 = (quartile[subset] for quartile in statistics.quartiles)
    return _make_scaling(median, q3 - q1)


def principal_components(
    statistics: SubsetStatistics, subset: int, k: int = N_COMPONENTS
) -> Projection:
    """Fit a projection onto the top `k` principal components.

    Each component's sign is chosen so that its largest-magnitude entry is positive. A component
    that does not exist or has no variance scores 0.
    """
    variances, axes = (part[subset] for part in statistics.principal_axes(k))
    matrix = np.zeros((statistics.width, k))
    for index, (variance, axis) in enumerate(zip(variances, axes.T)):
        if variance > _NEGLIGIBLE_VARIANCE * variances[0]:
            max_abs_index = np.argmax(
                np.abs(axis) >= _TIED_MAGNITUDE * np.abs(axis).max()
            )
            matrix[:, index] = axis * np.sign(axis[max_abs_index])
    return Projection(statistics.mean[subset], matrix)


ALL_BRANCHES = (minmax, standard, robust, principal_components)


def apply_transforms(transforms: Sequence[Transform], point: np.ndarray) -> np.ndarray:
    """Apply each transform to one point and concatenate the outputs."""
    return np.concatenate(
        [transform.forward(point - transform.centre) for transform in transforms]
    )


def forward(transforms: Sequence[Transform], shifts: np.ndarray) -> np.ndarray:
    """Map the input deltas in `shifts` to deltas of the concatenated outputs."""
    return np.concatenate(
        [transform.forward(shifts) for transform in transforms], axis=-1
    )


def backward(transforms: Sequence[Transform], weights: np.ndarray) -> np.ndarray:
    """Map output-space `weights` to input-space weights that are equivalent up to a constant."""
    end_offsets = np.cumsum(
        [len(transform.forward(transform.centre)) for transform in transforms]
    )
    parts = np.split(weights, end_offsets[:-1], axis=-1)
    return sum(transform.backward(part) for transform, part in zip(transforms, parts))


def feature_vector(features: Features) -> Column:
    """Return the features as a numeric array. An array column keeps its possibly narrower type."""
    if isinstance(features, str):
        return column(features)
    return array(*[feature.cast("double") for feature in columns(features)]).cast(
        "array<double>"
    )


class FeatureUnion(Estimator):
    """Fits each branch to the same input and concatenates their outputs into `out`."""

    def __init__(self, features: Features, branches: Sequence[Branch], out: str):
        super().__init__()
        self.features = features
        self.branches = branches
        self.out = out

    def _fit(self, dataset: DataFrame) -> FeatureUnionModel:
        statistics = SubsetStatistics.of_table(dataset, feature_vector(self.features))
        transforms = (
            [] if statistics.is_empty else [fit(statistics, 0) for fit in self.branches]
        )
        return FeatureUnionModel(self.features, transforms, self.out)


class FeatureUnionModel(Model):
    """A fitted `FeatureUnion`. Its output is null if it was fitted on an empty DataFrame."""

    def __init__(self, features: Features, transforms: Sequence[Transform], out: str):
        super().__init__()
        self.features = features
        self.transforms = transforms
        self.out = out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = [transform.apply(col("_vector")) for transform in self.transforms]
        union = concat(*outputs) if outputs else lit(None).cast("array<double>")
        vectors_df = dataset.withColumn("_vector", feature_vector(self.features))
        return vectors_df.withColumn(self.out, union).drop("_vector")


def feature_union(
    df: DataFrame,
    features: Features,
    branches: Sequence[Branch] = ALL_BRANCHES,
    fit_on: DataFrame | None = None,
    out: str = "union_vector",
) -> DataFrame:
    """Fit the branches on `fit_on` (default: `df`) and add their concatenated outputs as `out`."""
    return (
        FeatureUnion(features, branches, out)
        .fit(df if fit_on is None else fit_on)
        .transform(df)
    )


def standard_scale(
    df: DataFrame, features: Features, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add a `scaled` column using the `standard` scaler."""
    return feature_union(df, features, [standard], fit_on, "scaled")


def minmax_scale(
    df: DataFrame, features: Features, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add a `scaled` column using the `minmax` scaler."""
    return feature_union(df, features, [minmax], fit_on, "scaled")


def robust_scale(
    df: DataFrame, features: Features, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add a `scaled` column using the `robust` scaler."""
    return feature_union(df, features, [robust], fit_on, "scaled")


def pca_project(
    df: DataFrame,
    features: Features,
    fit_on: DataFrame | None = None,
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Add a `scores` column with the projection onto the first `k` principal components."""
    return feature_union(
        df, features, [partial(principal_components, k=k)], fit_on, "scores"
    )


def _make_scaling(centre: np.ndarray, scale: np.ndarray) -> Scaling:
    return Scaling(centre, np.where(scale == 0, 1.0, scale))


def _double_array_literal(values: np.ndarray) -> Column:
    return array_literal(values.tolist(), "double")
