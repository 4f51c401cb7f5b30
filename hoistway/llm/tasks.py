"""Task-side helpers for corpus operators: batch slicing, per-worker caching and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from hoistway.arrays import row_offsets
from hoistway.functions.names import ColumnOrName, column

SLICE_BYTES = 4 << 20

Built = TypeVar("Built")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def iter_slices(batch: Rows) -> Iterator[Rows]:
    """Yield consecutive slices of at most `SLICE_BYTES` to keep intermediate arrays small.

    A row that exceeds the limit is yielded as its own slice.
    """
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from iter_slices(batch[: len(batch) // 2])
        yield from iter_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def map_column(
    input_col: Column,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: pa.DataType,
) -> Column:
    """Apply `func` to slices of `input_col` in an Arrow UDF. No other column is sent to Python."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.array(func(chunk), return_type)

    # Marked nondeterministic so the optimiser does not inline the expensive UDF into every filter.
    return arrow_udf(map_batches, from_arrow_type(return_type)).asNondeterministic()(
        input_col
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a getter that lazily computes `factory(source)` once per Python worker.

    `source` is broadcast, so it must be plain data of a bounded size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


class MemoCache(dict):
    """A memoization cache with native dict lookup speed. It evicts all entries when full."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the dictionary, the index of every word in order, and each text's offsets into those
    indices.
    """
    words = pc.ascii_split_whitespace(texts)
    flat_words = words.flatten()
    is_word = pc.binary_length(flat_words).to_numpy() > 0
    encoded = flat_words.dictionary_encode()
    indices = encoded.indices.to_numpy()[is_word]
    return encoded.dictionary, indices, lengths_to_offsets(is_word)[row_offsets(words)]


def join_pieces(
    pieces: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary `pieces` selected by `indices` into rows delimited by `offsets`."""
    piece_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pieces.take(indices)
    )
    return pc.binary_join(piece_lists, pa.scalar(b"", pieces.type))


def padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack variable-length vectors as matrix rows, truncated or zero-padded to `width`."""
    values = pc.list_slice(vectors, 0, width).flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(row_offsets(vectors))[:, None]] = values
    return matrix
