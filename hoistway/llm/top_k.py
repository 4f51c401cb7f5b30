"""Exact top-k search by inner product, with branch and bound over a vertical layout.

Candidates are stored in dimension-major order. Scores are accumulated one block of dimensions at a
time, and after each block the residual norms of both vectors give an upper bound on the remaining
score (Cauchy-Schwarz). Candidates that can no longer exceed the k-th best score are pruned, so
their remaining dimensions are never read.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from hoistway.arrays import row_offsets
from hoistway.functions.names import ColumnOrName, column
from hoistway.functions.values import is_finite
from hoistway.llm.tasks import padded_matrix
from hoistway.storage import checkpoint

_DIMENSION_BLOCKS = 4
_QUERY_BATCH_SIZE = 64
_INITIAL_CANDIDATE_BATCH_SIZE = 128
_MAX_CANDIDATE_BATCH_SIZE = 2048

# Below this fraction of unpruned pairs, a sparse list is cheaper to process than a dense matrix.
_SPARSE_SHARE = 0.15

# Doubles represent every partial score exactly as long as no product of two norms exceeds this.
_EXACT_DOUBLE_LIMIT = 2.0**48

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component as floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component.
    """
    quantized = transform(column(vector), lambda x: floor(x.cast("double") * scale))
    return when(forall(column(vector), is_finite), quantized)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return the top `k` candidates per query: query_id, rank (1-based), `key` and score.

    Both inputs hold integer ids and integer vectors. The score is the exact inner product, clamped
    to the bigint range. Ties go to the smaller id, and self-matches by id are excluded. Both sides
    are partitioned into blocks of about `block_values` components and each block pair is searched
    independently, so neither side is broadcast and each pair emits at most `k` rows per query.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately; queries are deduplicated by id, keeping the smallest vector.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries_df = (
        _filter_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    spark = candidates.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    query_blocks_df, n_query_blocks = _assign_blocks(
        unique_queries_df, block_values, math.isqrt(parallelism)
    )
    candidate_blocks_df, n_candidate_blocks = _assign_blocks(
        _filter_valid_vectors(candidates, key, vector),
        block_values,
        parallelism // n_query_blocks,
    )
    n_tasks = min(
        n_query_blocks * n_candidate_blocks,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def group_by_block_pair(df: DataFrame, n_replicas: int, pair_id_expr: str):
        replicated_df = df.withColumn(
            "partner", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        # Block pairs are few and expensive, so assign them round-robin; hashing would cause skew.
        pairs_df = replicated_df.selectExpr(f"{pair_id_expr} AS cell", "id", "vector")
        assigned_df = pairs_df.withColumn("task", (col("cell") % n_tasks).cast("int"))
        return assigned_df.repartitionById(n_tasks, "task").groupBy("task", "cell")

    hits_df = (
        group_by_block_pair(
            query_blocks_df,
            n_candidate_blocks,
            f"block * {n_candidate_blocks}L + partner",
        )
        .cogroup(
            group_by_block_pair(
                candidate_blocks_df,
                n_query_blocks,
                f"partner * {n_candidate_blocks}L + block",
            )
        )
        .applyInArrow(
            lambda left, right: search_block(left, right, k),
            "query_id bigint, id bigint, score bigint",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = hits_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select("query_id", "rank", col("id").alias(key), "score")


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("bigint").alias("id"),
        column(vector).cast("array<bigint>").alias("vector"),
    )
    return vectors_df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(
    df: DataFrame, block_values: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Return `df` with a `block` column, and the block count. Salting spreads duplicate rows."""
    salted_df = checkpoint(
        df.withColumn("draw", xxhash64(monotonically_increasing_id()))
    )
    n_values = salted_df.agg(
        count("*") * greatest(F.max(size("vector")), lit(1))
    ).first()[0]
    n_blocks = max(1, min_blocks, math.ceil(n_values / block_values))
    return salted_df.withColumn("block", pmod("draw", lit(n_blocks))), n_blocks


class _VerticalLayout(NamedTuple):
    """Vectors as [dimension block, dimension, vector], with the residual norm after each block."""

    ids: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> _VerticalLayout:
        blocks = np.ascontiguousarray(matrix.T).reshape(_DIMENSION_BLOCKS, -1, len(ids))
        squared_norms = np.einsum("bdv,bdv->bv", blocks, blocks)
        suffix_sums = np.vstack(
            [
                np.cumsum(squared_norms[:0:-1], axis=0)[::-1],
                np.zeros_like(squared_norms[:1]),
            ]
        )
        # Inflate the norms slightly so floating-point error never prunes a valid candidate.
        return cls(ids, blocks, np.sqrt(suffix_sums) * (1 + 1e-12))

    def part(self, start: int, end: int) -> _VerticalLayout:
        return _VerticalLayout(*(values[..., start:end] for values in self))


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` hits per query in one block pair. Both tables need `id` and `vector`."""
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    query_layout, candidate_layout = _build_vertical_layouts(
        queries, candidates.sort_by("id")
    )
    return pa.concat_tables(
        _top_k_candidates(
            query_layout.part(start, start + _QUERY_BATCH_SIZE), candidate_layout, k
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )


def _build_vertical_layouts(*tables: pa.Table) -> list[_VerticalLayout]:
    """Build each table's layout with the highest-energy dimensions first to tighten bounds early."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    max_length = max(
        1, *(np.diff(row_offsets(vectors)).max() for vectors in vector_arrays)
    )
    width = math.ceil(max_length / _DIMENSION_BLOCKS) * _DIMENSION_BLOCKS
    matrices = [padded_matrix(vectors, width) for vectors in vector_arrays]
    squares = [np.square(matrix, dtype=np.float64) for matrix in matrices]
    dim_order = np.argsort(-math.prod(squared.sum(axis=0) for squared in squares))
    max_norm_product = math.prod(
        np.sqrt(squared.sum(axis=1).max()) for squared in squares
    )
    dtype = np.float64 if max_norm_product < _EXACT_DOUBLE_LIMIT else np.longdouble
    return [
        _VerticalLayout.of(table["id"].to_numpy(), matrix[:, dim_order].astype(dtype))
        for table, matrix in zip(tables, matrices)
    ]


def _top_k_candidates(
    queries: _VerticalLayout, candidates: _VerticalLayout, k: int
) -> pa.Table:
    """Scan candidates in batches and return the top `k` per query.

    Candidates must be sorted by id, so a later one has to strictly exceed the k-th score.
    """
    kth_scores = np.full(len(queries.ids), -np.inf, queries.blocks.dtype)
    top_k = (np.empty(0, np.int64), np.empty(0, np.int64), kth_scores[:0])
    start = 0
    while start < len(candidates.ids):
        end = start + min(
            max(start, _INITIAL_CANDIDATE_BATCH_SIZE), _MAX_CANDIDATE_BATCH_SIZE
        )
        batch_hits = _prune_candidates(queries, candidates.part(start, end), kth_scores)
        query_idx, ids, scores = map(np.concatenate, zip(top_k, batch_hits))
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = tuple(values[order[rank < k]] for values in (query_idx, ids, scores))
        kth_idx = order[rank == k - 1]
        kth_scores[query_idx[kth_idx]] = scores[kth_idx]
        start = end
    query_idx, ids, scores = top_k
    limits = np.iinfo(np.int64)
    int_scores = np.clip(scores, limits.min, limits.max).astype(np.int64)
    return pa.table([queries.ids[query_idx], ids, int_scores], _HITS_SCHEMA)


def _prune_candidates(
    queries: _VerticalLayout, candidates: _VerticalLayout, kth_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, candidate id, score) arrays for pairs that score above `kth_scores`."""
    # Scores are integers, so a strictly higher score is higher by more than 0.5.
    thresholds = kth_scores + 0.5
    candidate_idx = np.arange(len(candidates.ids))
    scores = np.where(queries.ids[:, None] == candidates.ids, -np.inf, 0).astype(
        thresholds.dtype
    )
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores += query_block.T @ candidate_block[:, candidate_idx]
        keep_mask = (
            scores + np.outer(query_residual, candidate_residual[candidate_idx])
            >= thresholds[:, None]
        )
        if np.count_nonzero(keep_mask) <= _SPARSE_SHARE * keep_mask.size:
            break
        if not (column_mask := keep_mask.any(axis=0)).all():
            candidate_idx = candidate_idx[column_mask]
            scores = scores[:, column_mask]
            keep_mask = keep_mask[:, column_mask]

    query_idx, column_idx = np.nonzero(keep_mask)
    candidate_idx = candidate_idx[column_idx]
    scores = scores[query_idx, column_idx]
    for query_block, candidate_block, query_residual, candidate_residual in block_iter:
        scores += np.einsum(
            "dp,dp->p", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        keep_mask = (
            scores + query_residual[query_idx] * candidate_residual[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    keep_mask = scores > -np.inf
    return (
        query_idx[keep_mask],
        candidates.ids[candidate_idx[keep_mask]],
        scores[keep_mask],
    )
