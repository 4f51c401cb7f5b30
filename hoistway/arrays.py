"""NumPy inside tasks: Arrow columns as matrices, and sums of arrays over a whole table."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

_MAX_MERGE_FAN_IN = 32
_MAX_MERGE_BYTES = 256 << 20

# Parts of at most this size in all are not worth a further stage.
_MAX_COLLECT_BYTES = 6 << 20

Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def map_to_arrays(
    df: DataFrame, convert: Callable[[Iterator[pa.RecordBatch]], Iterable]
) -> RDD:
    """Turn each partition's Arrow batches into NumPy objects, as the elements of an RDD.

    Dense numerical work needs two things that DataFrames lack: a cache that holds matrices, and a
    tree-shaped sum of them.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in convert(batches):
            yield pa.record_batch({"item": pa.array([pickle.dumps(item)], pa.binary())})

    return df.mapInArrow(packed, "item binary").rdd.map(
        lambda row: pickle.loads(row.item)
    )


def tree_merge(parts: RDD, merge: Merge, part_bytes: int = 0) -> np.ndarray | None:
    """Merge all parts, if there are any, in a tree that is the deeper the larger they are.

    No process receives more than a few dozen parts, or more than a few large ones. Unless the
    parts are few and small, tasks merge them to the end and the caller receives only the result.
    """

    def merge_present(
        left: np.ndarray | None, right: np.ndarray | None
    ) -> np.ndarray | None:
        if left is None or right is None:
            return right if left is None else left
        return merge(left, right)

    def merged_with_index(
        index: int, own: Iterator[np.ndarray | None]
    ) -> Iterator[tuple]:
        yield index, reduce(merge_present, own, None)

    fan_in = max(2, min(_MAX_MERGE_FAN_IN, _MAX_MERGE_BYTES // max(part_bytes, 1)))
    n_parts = parts.getNumPartitions()
    if n_parts > fan_in or n_parts * part_bytes > _MAX_COLLECT_BYTES:
        while n_parts > 1:
            n_parts = math.ceil(n_parts / fan_in)
            parts = (
                parts.mapPartitionsWithIndex(merged_with_index)
                .partitionBy(n_parts)
                .values()
            )
    return parts.fold(None, merge_present)


def tree_sum(arrays: RDD, part_bytes: int = 0) -> np.ndarray | None:
    return tree_merge(arrays, operator.add, part_bytes)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of equally long vectors as a matrix with one row each."""
    if not (vectors.value_lengths().fill_null(-1).to_numpy() == width).all():
        raise ValueError(f"Every row needs a vector of {width} numbers")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def row_offsets(lists: pa.Array) -> np.ndarray:
    """Where each row starts in `lists.flatten()`, and where the last one ends."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)])


def to_multi_hot(lists: pa.Array, width: int) -> np.ndarray:
    """A column of index lists as a boolean matrix that is true at each row's indexes."""
    member = np.zeros((len(lists), width), dtype=bool)
    rows = np.repeat(np.arange(len(lists)), np.diff(row_offsets(lists)))
    member[rows, lists.flatten().to_numpy()] = True
    return member
