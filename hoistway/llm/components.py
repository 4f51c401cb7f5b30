"""Connected components over an edge DataFrame, computed in tasks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from hoistway.storage import checkpoint

EDGES_PER_TASK_SETTING = "spark.hoistway.components.linksPerTask"
DEFAULT_EDGES_PER_TASK = 500_000

EDGE_SCHEMA = "id bigint, root bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (id, root) for each non-root vertex, where root is the lowest ID in its component.

    `edges_df` has two vertex ID columns. Edges are undirected; duplicates, self-loops and nulls are
    ignored. Each iteration first contracts the edges within each partition to star graphs. It then
    hooks every vertex to its smallest neighbour and applies path halving, using an aggregation and
    joins that adaptive query execution splits on skewed keys. Each iteration is checkpointed to
    truncate the lineage.
    """
    spark = edges_df.sparkSession
    edges_per_task = int(
        spark.conf.get(EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK))
    )
    forest_df = checkpoint(edges_df.toDF("id", "root").filter("id != root"))
    while True:
        n_partitions = max(1, math.ceil(forest_df.count() / edges_per_task))
        star_edges_df = checkpoint(
            forest_df.select("id", "root")
            .coalesce(n_partitions)
            .mapInArrow(
                lambda batches: _contract_edges(batches, edges_per_task), EDGE_SCHEMA
            )
        )
        if n_partitions == 1:
            return star_edges_df
        forest_df = checkpoint(_hook_and_halve(star_edges_df))
        if forest_df.filter("moved").isEmpty():
            return forest_df.select("id", "root")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union (left, right) pairs into a copy of `roots`. A component's root is its lowest index."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered > max_edges:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    ids, indexes = np.unique(endpoints, return_inverse=True)
    roots = ids[merge_roots(np.arange(len(ids)), *indexes.reshape(endpoints.shape))]
    return pa.record_batch({"id": ids[roots != ids], "root": roots[roots != ids]})


def _hook_and_halve(edges_df: DataFrame) -> DataFrame:
    """Run one round of hooking and path halving, preserving the connected components.

    Output edges point from higher to lower IDs. They form star graphs if none is flagged `moved`.
    """
    parents_df = checkpoint(edges_df.groupBy("id").agg(F.min("root").alias("parent")))
    joined_df = edges_df.join(parents_df, "id").join(
        parents_df.toDF("root", "above"), "root", "left"
    )
    src = when(col("root") == col("parent"), col("id")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    has_moved = (src != col("id")) | (dst != col("root"))
    return (
        joined_df.filter(src != dst)
        .groupBy(greatest(src, dst).alias("id"), least(src, dst).alias("root"))
        .agg(F.max(has_moved).alias("moved"))
    )
