"""L2-regularised logistic regression, fitted on many subsets of a DataFrame at once.

Repeated cross-validation of one-vs-rest models takes several hundred fits. MLlib scans the data
once per fit and iteration; here all fits share one pass per iteration. Scalers are still fitted
per subset: they are affine, so they are folded into the weights and tasks read unscaled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from hoistway.functions.names import column
from hoistway.functions.values import category_ordinal
from hoistway.ml.blocks import cached, to_blocks
from hoistway.ml.descent import minimize_batched
from hoistway.ml.log_loss import centred_blocks, count_held_out_correct, log_loss
from hoistway.ml.logistic_model import MODES, LogisticModel
from hoistway.ml.scaling import (
    Branch,
    Features,
    Transform,
    backward,
    feature_vector,
    forward,
    standard,
    apply_transforms,
)
from hoistway.ml.statistics import SubsetStatistics, leading_eigenpairs
from hoistway.operators.skew import ensure_min_parallelism

# Maximum weights per group of subsets fitted together. A subset that exceeds it is fitted alone.
_WEIGHTS_PER_PASS = 1 << 20

# The preconditioner scales this many principal axes individually, and other directions uniformly.
_SCALED_AXES = 512

# To preserve sparsity, skip centring when a mean is within this many standard deviations of 0.
_NEGLIGIBLE_MEAN = 0.05

# Intercept for a class absent from a subset, which forces its probability to 0 for any input.
_IMPOSSIBLE_LOGIT = -1e30


class SubsetFit(NamedTuple):
    """A fitted model with its counts of held-out rows and correct held-out predictions."""

    model: LogisticModel
    n_held_out: int
    n_correct: int


class _ClassCounts(NamedTuple):
    label_type: str
    classes: list
    class_sizes: np.ndarray


class _TrainingSet(NamedTuple):
    """Centred blocks and the principal `axes` of the scaled features, used for preconditioning.

    `block_mean` is the residual feature `mean` after centring. `variances` has one entry per
    axis, followed by one shared by all other directions.
    """

    census: _ClassCounts
    transforms: list[list[Transform]]
    mean: np.ndarray
    block_mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    blocks: RDD


class LogisticClassifier(Estimator):
    """Scales features with `branches`, then minimises log loss plus half the squared weight norm.

    The loss is summed over the rows, and intercepts are not penalised. `mode` is 'multinomial' or
    'one_vs_rest'. A fit stops after `max_iterations`, or once it is estimated to be within the
    relative `tolerance` of its minimum. Rows with a null label are ignored.
    """

    def __init__(
        self,
        features: Features,
        label: str,
        mode: str = "multinomial",
        branches: Sequence[Branch] = (standard,),
        max_iterations: int = 100,
        tolerance: float = 1e-6,
    ):
        super().__init__()
        if mode not in MODES:
            raise ValueError(f"The mode must be one of {MODES}, not {mode!r}")
        self.features = features
        self.label = label
        self.mode = mode
        self.branches = branches
        self.max_iterations = max_iterations
        self.tolerance = tolerance

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        (fit,) = self.fit_subsets(dataset, array(lit(0)), 1)
        return fit.model

    def fit_subsets(
        self, df: DataFrame, subsets: Column, n_subsets: int
    ) -> Iterator[SubsetFit]:
        """Yield one fit per subset. `subsets` holds the indices of the subsets a row belongs to.

        Groups of subsets are fitted lazily, so the caller need not keep every model in memory.
        """
        labelled_df = df.select(
            feature_vector(self.features).alias("features"),
            subsets.alias("subsets"),
            column(self.label).alias("label"),
        ).filter(col("label").isNotNull())
        class_counts = _count_classes(labelled_df, n_subsets)
        if not class_counts.classes:
            untrained = LogisticModel.untrained(
                self.features, self.mode, class_counts.label_type
            )
            yield from [SubsetFit(untrained, 0, 0)] * n_subsets
            return

        largest_subset = int(class_counts.class_sizes.sum(axis=1).argmax())
        indexed_df = labelled_df.withColumn(
            "label", category_ordinal("label", class_counts.classes)
        )
        with cached(
            to_blocks(ensure_min_parallelism(indexed_df), n_subsets)
        ) as raw_blocks:
            stats = SubsetStatistics(labelled_df, raw_blocks, n_subsets)
            transforms = [
                [fit(stats, s) for fit in self.branches] for s in range(n_subsets)
            ]
            mean = stats.mean[largest_subset]
            std = stats.deviation[largest_subset]
            centre = mean * (np.abs(mean) > _NEGLIGIBLE_MEAN * std)
            variances, axes = _principal_axes(
                stats, largest_subset, transforms[largest_subset]
            )
            group_size = max(
                1, _WEIGHTS_PER_PASS // (len(class_counts.classes) * (len(axes) + 1))
            )
            with cached(centred_blocks(raw_blocks, centre)) as blocks:
                data = _TrainingSet(
                    class_counts,
                    transforms,
                    mean,
                    mean - centre,
                    variances,
                    axes,
                    blocks,
                )
                for start in range(0, n_subsets, group_size):
                    yield from self._fit_group(
                        data, np.arange(n_subsets)[start:][:group_size]
                    )

    def _fit_group(self, data: _TrainingSet, subsets: np.ndarray) -> list[SubsetFit]:
        """Fit `subsets` together. Preconditioning to a curvature near 1 saves most data passes."""
        one_vs_rest = self.mode == "one_vs_rest"
        class_sizes = data.census.class_sizes[subsets]
        transforms = [data.transforms[subset] for subset in subsets]
        precondition, intercepts = _init_preconditioner(data, class_sizes, one_vs_rest)
        shape = (*class_sizes.shape, len(data.axes) + 1)
        n_problems = class_sizes.size if one_vs_rest else len(subsets)
        problem_subsets = np.repeat(subsets, n_problems // len(subsets))
        problem_targets = np.tile(np.arange(class_sizes.shape[1]), len(subsets))

        def unpack_weights(points: np.ndarray) -> np.ndarray:
            weights = precondition(points.reshape(shape))
            weights[..., -1] += intercepts
            return weights

        def to_block_weights(weights: np.ndarray) -> np.ndarray:
            """Convert weights from the scaled feature space to the blocks' feature space."""
            raw = np.stack(
                [backward(t, w[:, :-1]) for t, w in zip(transforms, weights)]
            )
            return np.dstack([raw, weights[..., -1] - raw @ data.block_mean])

        def to_scaled_gradient(gradient: np.ndarray) -> np.ndarray:
            """Map a gradient back to the scaled space (the transpose of `to_block_weights`)."""
            raw = gradient[..., :-1] - gradient[..., -1:] * data.block_mean
            return np.dstack(
                [np.stack(list(map(forward, transforms, raw))), gradient[..., -1]]
            )

        def objective(
            points: np.ndarray, active: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            weights = unpack_weights(points)
            block_weights = to_block_weights(weights).reshape(
                n_problems, -1, len(data.mean) + 1
            )
            targets = problem_targets[active] if one_vs_rest else None
            loss = np.zeros(n_problems)
            block_gradient = np.zeros_like(block_weights)
            loss[active], block_gradient[active] = log_loss(
                data.blocks, block_weights[active], problem_subsets[active], targets
            )
            weights[..., -1] = 0
            penalty = (weights**2).reshape(n_problems, -1).sum(axis=1) / 2
            gradient = precondition(
                to_scaled_gradient(block_gradient.reshape(*class_sizes.shape, -1))
                + weights
            )
            return loss + penalty, gradient.reshape(n_problems, -1)

        x0 = np.zeros(shape).reshape(n_problems, -1)
        solutions = unpack_weights(
            minimize_batched(objective, x0, self.max_iterations, self.tolerance)
        )
        held_out_counts = count_held_out_correct(
            data.blocks, to_block_weights(solutions), subsets
        ).tolist()
        return [
            SubsetFit(self._model(data, subset, solution), *counts)
            for subset, solution, counts in zip(subsets, solutions, held_out_counts)
        ]

    def _model(
        self, data: _TrainingSet, subset: int, solution: np.ndarray
    ) -> LogisticModel:
        """Build a model from each class's scaled-feature weights and logit at the feature mean."""
        class_counts = data.census
        transforms = data.transforms[subset]
        present_mask = class_counts.class_sizes[subset] > 0
        weights = solution[present_mask, :-1]
        intercepts = solution[present_mask, -1] - weights @ apply_transforms(
            transforms, data.mean
        )
        if self.mode == "multinomial" and present_mask.any():
            intercepts -= intercepts.mean()
        classes = [
            label
            for label, present in zip(class_counts.classes, present_mask)
            if present
        ]
        return LogisticModel(
            self.features,
            self.mode,
            class_counts.label_type,
            classes,
            transforms,
            weights,
            intercepts,
        )


def logistic_regression(
    df: DataFrame, features: Features, label: str, mode: str = "multinomial", **settings
) -> LogisticModel:
    """Fit a `LogisticClassifier` to all rows of `df`."""
    return LogisticClassifier(features, label, mode, **settings).fit(df)


def _count_classes(df: DataFrame, n_subsets: int) -> _ClassCounts:
    """Return the sorted classes and the row count per subset and class."""
    exploded_df = df.select(explode("subsets").alias("subset"), "label")
    count_rows = (
        exploded_df.groupBy("subset", "label").agg(count("*").alias("size")).collect()
    )
    classes = sorted({row.label for row in count_rows})
    label_to_index = {label: index for index, label in enumerate(classes)}
    class_sizes = np.zeros((n_subsets, len(classes)), dtype=np.int64)
    for row in count_rows:
        class_sizes[row.subset, label_to_index[row.label]] = row.size
    return _ClassCounts(
        df.schema["label"].dataType.simpleString(), classes, class_sizes
    )


def _principal_axes(
    stats: SubsetStatistics, subset: int, transforms: list[Transform]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `variances` and `axes` for a `_TrainingSet`, in memory linear in feature count."""

    def covariance_matmul(basis: np.ndarray) -> np.ndarray:
        raw_basis = np.ascontiguousarray(backward(transforms, basis.mT).mT)
        return forward(transforms, stats.covariance_times([subset], raw_basis).mT).mT

    n_outputs = len(apply_transforms(transforms, stats.mean[subset]))
    (variances,), (axes,) = leading_eigenpairs(
        covariance_matmul, (1, n_outputs), _SCALED_AXES, 0
    )
    return np.append(variances, variances.min(initial=1)).clip(min=0), axes


def _init_preconditioner(
    data: _TrainingSet, class_sizes: np.ndarray, one_vs_rest: bool
) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """Return a symmetric preconditioner and initial intercepts from the intercept-only model.

    A class that is absent from a subset, or is its only class, is not trainable: its steps are 0.
    """
    n_negative = class_sizes.sum(axis=1, keepdims=True) - class_sizes
    trainable = (class_sizes > 0) & (n_negative > 0)
    curvature = np.where(
        trainable,
        class_sizes * (n_negative / np.maximum(class_sizes + n_negative, 1)),
        1,
    )
    curvature, update_mask = curvature.reshape(-1, 1), trainable.reshape(-1, 1)
    scales = update_mask / np.sqrt(curvature * data.variances + 1)
    base_scale = scales[:, -1:]
    axis_corrections = scales[:, :-1] - scales[:, -1:]

    def precondition(steps: np.ndarray) -> np.ndarray:
        weights, intercepts = np.hsplit(steps.reshape(len(curvature), -1), [-1])
        weights = (
            base_scale * weights
            + (axis_corrections * (weights @ data.axes)) @ data.axes.T
        )
        return np.hstack(
            [weights, intercepts * update_mask / np.sqrt(curvature)]
        ).reshape(steps.shape)

    denominator = n_negative if one_vs_rest else class_sizes + n_negative
    prior_logits = np.log(np.maximum(class_sizes, 1) / np.maximum(denominator, 1))
    return precondition, np.where(
        class_sizes > 0, prior_logits * trainable, _IMPOSSIBLE_LOGIT
    )
