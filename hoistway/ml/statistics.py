"""Feature statistics for many overlapping subsets of a table, such as cross-validation folds.

Each statistic is computed on first use, in a single aggregation over all subsets. Only the
aggregated results are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    get,
    lit,
    posexplode_outer,
)

from hoistway.arrays import tree_merge, tree_sum
from hoistway.functions.values import array_literal
from hoistway.ml.blocks import Block, to_blocks
from hoistway.operators.ordering import add_running_total

QUARTILES = (0.25, 0.5, 0.75)

# Oversampling the subspace makes the leading eigenvectors converge in a few passes.
_OVERSAMPLING_AXES = 64
_EIGEN_TOLERANCE = 1e-11
_MAX_EIGEN_PASSES = 500


class SubsetStatistics:
    """Statistics as arrays indexed by subset and then feature. Missing values are skipped.

    `rows` has `features`, a numeric array, and `subsets`, the indices of the row's subsets.
    `blocks` holds the same rows, converted by `to_blocks`.
    """

    def __init__(self, rows: DataFrame, blocks: RDD, n_subsets: int):
        self._rows = rows
        self._blocks = blocks
        self._axes = {}
        moments = tree_merge(blocks.map(_block_moments), _merge_moments)
        self.is_empty = moments is None
        count, mean, m2, minimum, maximum = (
            np.zeros((5, n_subsets, 0)) if moments is None else np.nan_to_num(moments)
        )
        self.width = count.shape[1]
        self.count = count.astype(np.int64)
        self.minimum = minimum
        self.maximum = maximum
        # Keep a constant feature's mean exact and its standard deviation 0 despite rounding error.
        self.mean = mean.clip(minimum, maximum)
        self.deviation = np.sqrt(m2 / np.maximum(count, 1)) * (minimum < maximum)

    @classmethod
    def of_table(cls, df: DataFrame, features: Column) -> SubsetStatistics:
        """Compute statistics over all rows, treated as subset 0."""
        features_df = df.select(
            features.alias("features"), array(lit(0)).alias("subsets")
        )
        return cls(features_df, to_blocks(features_df, 1), 1)

    @cached_property
    def quartiles(self) -> np.ndarray:
        """The three exact quartiles, interpolated linearly between neighbouring values.

        They are computed from a cumulative histogram built with a distributed sort, because
        `percentile` would collect all values of a feature in one task.
        """
        # Outer explodes stop Spark from inferring filters that would recompute both arrays.
        histogram_df = (
            self._rows.select(explode_outer("subsets").alias("subset"), "features")
            .select("subset", posexplode_outer("features").alias("feature", "value"))
            .withColumn("value", col("value").cast("double"))
            .dropna()
            .groupBy(
                (col("subset") * self.width + col("feature")).alias("cell"), "value"
            )
            .count()
        )
        sizes = self.count.ravel()
        size = get(array_literal(sizes.tolist(), "bigint"), "cell")
        offset = get(array_literal((sizes.cumsum() - sizes).tolist(), "bigint"), "cell")
        cumulative_df = add_running_total(
            histogram_df, ["cell", "value"], "count", "through"
        ).select(
            "cell",
            "value",
            size.alias("size"),
            (col("through") - offset).alias("through"),
        )

        def quantile(probability: float) -> Column:
            rank = f"{probability}D * (size - 1)"
            lower = f"min(value) FILTER (WHERE through > floor({rank}))"
            upper = f"min(value) FILTER (WHERE through > ceil({rank}))"
            return expr(f"{lower} + ({rank}) % 1 * ({upper} - {lower})")

        table = (
            cumulative_df.groupBy("cell", "size")
            .agg(*map(quantile, QUARTILES))
            .toArrow()
        )
        quartiles = np.zeros((len(QUARTILES), sizes.size))
        quartiles[:, table["cell"].to_numpy()] = [
            values.to_numpy() for values in table.columns[2:]
        ]
        return quartiles.reshape(len(QUARTILES), *self.count.shape)

    def covariance_times(
        self, subsets: Sequence[int], probes: np.ndarray
    ) -> np.ndarray:
        """Multiply each subset's population covariance matrix by its probe vectors (as columns).

        The covariance matrix is quadratic in the number of features and is never materialised.
        Missing values are imputed with the mean.
        """
        subsets = list(subsets)
        centres = self.mean[subsets]
        broadcast_probes = self._blocks.context.broadcast(probes)

        def multiply_partition(blocks: Iterator[Block]) -> Iterator[np.ndarray]:
            totals = np.zeros_like(broadcast_probes.value)
            for block in blocks:
                per_subset = zip(
                    totals, broadcast_probes.value, block.member[subsets], centres
                )
                for total, subset_probes, row_mask, centre in per_subset:
                    centred = block.values[row_mask] - centre[block.features]
                    centred[np.isnan(centred)] = 0
                    centred_zeros = -centre
                    centred_zeros[block.features] = 0
                    projected = (
                        centred @ subset_probes[block.features]
                        + centred_zeros @ subset_probes
                    )
                    total += np.outer(centred_zeros, projected.sum(axis=0))
                    total[block.features] += centred.T @ projected
            yield totals

        sizes = self.count[subsets].max(axis=1, initial=1)
        summed = tree_sum(self._blocks.mapPartitions(multiply_partition), probes.nbytes)
        broadcast_probes.destroy()
        return summed / sizes[:, None, None]

    def principal_axes(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each subset's top `k` explained variances and principal axes (as columns)."""
        if k not in self._axes:
            matmul = partial(self.covariance_times, range(len(self.mean)))
            variances, axes = leading_eigenpairs(
                matmul, self.mean.shape, k + _OVERSAMPLING_AXES, k
            )
            self._axes[k] = variances[:, :k], axes[:, :, :k]
        return self._axes[k]


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
    rank: int,
    n_exact: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` eigenvalues (descending) and eigenvectors of batched symmetric matrices.

    `shape` is (number of matrices, matrix size), and `matmul` multiplies each matrix by a basis.
    Subspace iteration runs until the first `n_exact` pairs converge; the rest are estimates.
    """
    n_matrices, size = shape
    is_full_basis = rank >= size
    initial_basis = (
        np.eye(size)
        if is_full_basis
        else np.random.default_rng(0).normal(size=(size, rank))
    )
    product = matmul(basis := np.tile(initial_basis, (n_matrices, 1, 1)))
    for _ in range(_MAX_EIGEN_PASSES):
        if not is_full_basis:
            product = matmul(basis := np.linalg.qr(product).Q)
        values, rotation = (
            part[..., ::-1] for part in np.linalg.eigh(basis.mT @ product)
        )
        rotation = np.ascontiguousarray(rotation)
        vectors = basis @ rotation
        residuals = (
            product @ rotation[..., :n_exact]
            - (vectors * values[:, None])[..., :n_exact]
        )
        if (
            is_full_basis
            or np.abs(residuals).max(initial=0) <= _EIGEN_TOLERANCE * values.max()
        ):
            break
    return values, vectors


def _block_moments(block: Block) -> np.ndarray:
    """Compute count, mean, sum of squared deviations (M2), min and max per subset and feature."""
    moments = np.zeros((5, len(block.member), block.width))
    values = block.values.astype(np.float64, copy=False)
    has_missing = np.isnan(values).any()
    for subset, row_mask in enumerate(block.member):
        samples = values[row_mask]
        minimum = np.fmin.reduce(samples, initial=np.nan)
        maximum = np.fmax.reduce(samples, initial=np.nan)
        count = np.full(samples.shape[1], len(samples))
        if has_missing:
            nan_mask = np.isnan(samples)
            count -= np.count_nonzero(nan_mask, axis=0)
            samples[nan_mask] = 0
        mean = samples.sum(axis=0) / np.maximum(count, 1)
        samples -= mean
        if has_missing:
            samples[nan_mask] = 0
        m2 = np.einsum("rf,rf->f", samples, samples)
        moments[0, subset], moments[3:, subset] = len(samples), (
            0 if len(samples) else np.nan
        )
        moments[:, subset, block.features] = count, mean, m2, minimum, maximum
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge moments using the pairwise update of Chan, Golub and LeVeque (1979).

    This avoids the catastrophic cancellation caused by subtracting large squares.
    """
    count = left[0] + right[0]
    delta = right[1] - left[1]
    weight = right[0] / np.maximum(count, 1)
    mean = left[1] + delta * weight
    m2 = left[2] + right[2] + delta**2 * left[0] * weight
    return np.stack(
        [count, mean, m2, np.fmin(left[3], right[3]), np.fmax(left[4], right[4])]
    )
