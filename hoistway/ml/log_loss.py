"""Loss, gradients and held-out counts for many logistic models per pass over training blocks.

`weights` is indexed by model, class and feature, with the intercept last. `subsets` gives the
index of each model's training subset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import RDD

from hoistway.arrays import tree_sum
from hoistway.ml.blocks import Block

# Smaller exponents produce subnormal floats, which are negligible and slow down arithmetic.
_MIN_EXPONENT = -60.0


def centred_blocks(blocks: RDD, centre: np.ndarray) -> RDD:
    """Subtract `centre` from each block, append an intercept feature of 1 and cast to float32.

    To preserve sparsity, a feature whose centre is 0 is not added to blocks that omit it.
    """
    offsets = np.append(centre, -1.0)

    def centre_block(block: Block) -> Block:
        features = np.union1d(block.features, np.flatnonzero(offsets))
        values = np.tile(-offsets[features], (len(block.values), 1))
        values[:, np.searchsorted(features, block.features)] += block.values
        if not np.isfinite(values := values.astype(np.float32)).all():
            raise ValueError("Features must be finite numbers; fill or drop the others")
        return block._replace(width=len(offsets), features=features, values=values)

    return blocks.map(centre_block)


def log_loss(
    blocks: RDD, weights: np.ndarray, subsets: np.ndarray, targets: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's loss summed over its subset, and gradients shaped like `weights`.

    If `targets` is given, each model has one row of weights and is one-vs-rest for its target.
    """
    n_models, n_classes, width = weights.shape
    weights_bc = blocks.context.broadcast(_to_feature_major(weights, np.float32))

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        loss = np.zeros(n_models)
        gradient = np.zeros(weights_bc.value.shape)
        for _, features, values, membership, labels in partition:
            logits = weights_bc.value[features].T @ values.T
            train_mask = membership[subsets].astype(np.float32)
            if targets is None:
                loss += _softmax_loss(
                    logits.reshape(n_models, n_classes, -1), labels, train_mask
                )
            else:
                loss += _binary_loss(logits, labels == targets[:, None], train_mask)
            gradient[features] += values.T @ logits.T
        yield np.concatenate([loss, gradient.ravel()])

    total = tree_sum(blocks.mapPartitions(aggregate_partition), weights.nbytes)
    weights_bc.destroy()
    return total[:n_models], total[n_models:].reshape(width, -1).T.reshape(
        weights.shape
    )


def count_held_out_correct(
    blocks: RDD, weights: np.ndarray, subsets: np.ndarray
) -> np.ndarray:
    """Count each model's held-out rows and how many of them it classifies correctly."""
    shape = weights.shape[:2]
    weights_bc = blocks.context.broadcast(_to_feature_major(weights, np.float64))

    def evaluate_block(block: Block) -> np.ndarray:
        logits = block.values @ weights_bc.value[block.features]
        is_correct = (
            logits.reshape(len(logits), *shape).argmax(axis=2).T == block.labels
        )
        is_held_out = ~block.member[subsets]
        return np.stack(
            [is_held_out.sum(axis=1), (is_held_out & is_correct).sum(axis=1)], axis=1
        )

    counts = tree_sum(blocks.map(evaluate_block))
    weights_bc.destroy()
    return counts


def _to_feature_major(weights: np.ndarray, dtype: type) -> np.ndarray:
    """Lay out weights with one row per feature, so a block reads only the features it contains."""
    return np.ascontiguousarray(weights.reshape(-1, weights.shape[2]).T, dtype)


def _softmax_loss(
    logits: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return softmax cross-entropy per model, overwriting `logits` with their gradients."""
    label_index = np.s_[:, labels, np.arange(len(labels))]
    logits -= logits.max(axis=1, keepdims=True)
    label_logits = logits[label_index]
    np.exp(np.maximum(logits, _MIN_EXPONENT, out=logits), out=logits)
    sum_exp = logits.sum(axis=1)
    logits *= (train_mask / sum_exp)[:, None]
    logits[label_index] -= train_mask
    return ((np.log(sum_exp) - label_logits) * train_mask).sum(axis=1, dtype=np.float64)


def _binary_loss(
    logits: np.ndarray, is_target: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return binary cross-entropy per model, overwriting `logits` with their gradients."""
    target = is_target.astype(np.float32)
    odds = logits.clip(_MIN_EXPONENT, -_MIN_EXPONENT)
    sum_exp = np.exp(odds, out=odds) + 1
    residuals = np.divide(odds, sum_exp, out=odds)
    residuals -= target
    losses = np.maximum(np.log(sum_exp, out=sum_exp), logits, out=sum_exp)
    losses -= np.multiply(target, logits, out=target)
    losses *= train_mask
    np.multiply(residuals, train_mask, out=logits)
    return losses.sum(axis=1, dtype=np.float64)
