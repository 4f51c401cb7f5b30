"""Exact near-duplicate vector detection with an epsilon grid order join (Böhm et al., 2001).

Two unit vectors have cosine similarity >= t if and only if their Euclidean distance is at most
epsilon = sqrt(2 - 2t). Vectors are projected onto the top principal axes and sorted by grid cell,
with cell width epsilon, so each interval of the sorted sequence has a small bounding box.
Projection never increases distances, so interval pairs whose boxes are more than epsilon apart can
be pruned without false negatives. The remaining pairs are split and joined recursively: by Spark
down to the block level, then locally within each task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hoistway.arrays import from_matrix, map_to_arrays, to_matrix, tree_sum
from hoistway.functions.names import column
from hoistway.functions.values import is_finite
from hoistway.llm.components import connected_components, merge_roots
from hoistway.llm.tasks import map_column, padded_matrix, iter_slices
from hoistway.operators.ordering import number_rows
from hoistway.storage import checkpoint

_FAN_OUT = 32
_LEAF_ROWS = 256

# PCA uses at most this many leading dimensions, to bound the size of the covariance matrix.
_COVARIANCE_WIDTH = 1024

# Added to the squared distance limit so that rounding errors in the projection never prune a match.
_TOLERANCE = 1e-9


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    n_axes: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `key`, n_links, component_id and kept for each row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold` and, if
    `within` is set, they share a non-null value in that column. `n_links` is the number of other
    rows directly linked, `component_id` is the smallest id in the connected component, and `kept`
    is true if that is the row's own id. Identical vectors are deduplicated before the join, and
    tasks return counts and spanning forests, so pairs of exact duplicates are never materialized.

    A row has no links if its id is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths are not compared. Rows that share an id are
    counted separately but share a component. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold must lie between -1 and 1")
    rows = _rows(df, key, vector, within)
    valid_rows = rows.filter("fingerprint IS NOT NULL")
    points = checkpoint(
        valid_rows.groupBy("fingerprint", "group").agg(
            F.min("id").alias("point"),
            count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    ordered, n_points = _assign_grid_order(
        points, math.sqrt(2 - 2 * threshold + _TOLERANCE), n_axes
    )
    blocks = ordered.withColumn("node", expr(f"place div {block_rows}"))
    pairs = _candidate_block_pairs(blocks, math.ceil(n_points / block_rows), threshold)
    matches = checkpoint(_join_blocks(blocks, pairs, threshold))

    neighbours = matches.groupBy("place").agg(F.sum("neighbours").alias("neighbours"))
    link_counts = checkpoint(
        ordered.join(neighbours, "place", "left").selectExpr(
            "fingerprint", "point", "copies - 1 + coalesce(neighbours, 0) AS n_links"
        )
    )
    members = checkpoint(
        rows.select("id", "fingerprint").join(link_counts, "fingerprint", "left")
    )
    roots = connected_components(
        members.select("id", "point").union(matches.select("point", "root"))
    )
    return members.join(roots, "id", "left").select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("root", "id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def _rows(df: DataFrame, key: str, vector: str, within: str | None) -> DataFrame:
    """Add a `fingerprint` to valid rows. Identical vectors in the same group share one."""
    label = column(within).cast("string") if within else lit("")
    rows = df.select(
        column(key).cast("bigint").alias("id"),
        column(vector).alias("vector"),
        concat(size(column(vector)), lit(":"), label).alias("group"),
    )
    is_valid = (
        expr("id IS NOT NULL AND group IS NOT NULL")
        & forall("vector", is_finite)
        & exists("vector", lambda x: x != 0)
    )
    hashes = [F.hex(xxhash64(lit(seed), "group", "vector")) for seed in range(2)]
    return rows.withColumn("fingerprint", when(is_valid, concat_ws(":", *hashes)))


def _assign_grid_order(
    points: DataFrame, epsilon: float, n_axes: int
) -> tuple[DataFrame, int]:
    """Add projected coordinates (`axes`) and a grid order index (`place`), and count the points."""
    axes = _principal_axes(points, n_axes)

    def project(vectors: pa.Array) -> pa.Array:
        return from_matrix(_leading_components(vectors, len(axes)) @ axes)

    coordinates = map_column(col("vector"), project, pa.list_(pa.float64()))
    projected = points.withColumn("axes", coordinates)
    cell = transform("axes", lambda x: floor(x / epsilon))
    return number_rows(
        projected, ["group", cell, col("axes")[0], "fingerprint"], "place"
    )


def _principal_axes(points: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the normalized vectors as orthonormal columns."""
    max_length = points.agg(F.max(size("vector"))).first()[0]
    if max_length is None:
        return np.ones((1, 1))
    width = min(max_length, _COVARIANCE_WIDTH)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        total = None
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["vector"])
        ):
            augmented = np.column_stack(
                [_leading_components(chunk, width), np.ones(len(chunk))]
            )
            total = augmented.T @ augmented + (0 if total is None else total)
        yield total

    total = tree_sum(map_to_arrays(points.select("vector"), sum_moments))
    means = total / total[-1, -1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]


def _leading_components(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalize the vectors, then truncate or zero-pad them to `width` dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    leading = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        normalized = _normalize_rows(
            padded_matrix(vectors.filter(lengths == length), length)
        )
        leading[lengths == length, :length] = normalized[:, :width]
    return leading


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, threshold: float
) -> DataFrame:
    """Return the (group, left, right) block pairs, left <= right, after bounding box pruning."""
    coordinates = blocks.select("group", "node", posexplode("axes").alias("axis", "x"))
    extents = checkpoint(
        coordinates.groupBy("group", "node", "axis").agg(
            F.min("x").alias("low"), F.max("x").alias("high")
        )
    )
    gaps = "zip_with(left_box, right_box, (a, b) -> greatest(0D, a.low - b.high, b.low - a.high))"
    sq_dist = expr(f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap)")
    pairs = extents.select(
        "group", lit(0).alias("left"), lit(0).alias("right")
    ).distinct()
    depth = next(levels for levels in range(1, 64) if _FAN_OUT**levels >= n_blocks)
    for level in reversed(range(depth)):
        intervals = _bounding_boxes(extents, expr(f"node div {_FAN_OUT**level}"))
        for side in ("left", "right"):
            children = intervals.selectExpr(
                "group",
                f"node div {_FAN_OUT} AS `{side}`",
                "node",
                f"box AS {side}_box",
            )
            pairs = (
                pairs.join(children, ["group", side])
                .drop(side)
                .withColumnRenamed("node", side)
            )
        is_candidate = (col("left") <= col("right")) & (
            sq_dist <= 2 - 2 * threshold + _TOLERANCE
        )
        pairs = pairs.filter(is_candidate).select("group", "left", "right")
    return pairs


def _bounding_boxes(extents: DataFrame, node: Column) -> DataFrame:
    per_axis = extents.groupBy("group", node.alias("node"), "axis").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    box = sort_array(collect_list(struct("axis", "low", "high")))
    return per_axis.groupBy("group", "node").agg(box.alias("box"))


def _join_blocks(blocks: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Join each block pair, returning place, point, neighbours and local root per linked point."""
    pair_blocks = pairs.withColumn(
        "node", explode(array_distinct(array("left", "right")))
    )
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.drop("fingerprint")
        .join(pair_blocks, ["group", "node"])
        .repartition(n_partitions, "group", "left", "right")
        .groupBy("group", "left", "right")
        .applyInArrow(
            lambda points: _join_points(points, threshold),
            "place bigint, point bigint, neighbours bigint, root bigint",
        )
    )


def _join_points(points: pa.Table, threshold: float) -> pa.Table:
    """Run a similarity join between two blocks, or a self-join on a single block."""
    points = points.sort_by("place")
    vectors, coordinates = (
        to_matrix(points[name].combine_chunks(), len(points[name][0]))
        for name in ("vector", "axes")
    )
    normalized = _normalize_rows(vectors)
    nodes, ids, copies = (
        points[name].to_numpy() for name in ("node", "point", "copies")
    )
    first = range(np.searchsorted(nodes, nodes[0], "right"))
    second = range(first.stop, len(nodes)) or first

    neighbours = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in candidate_interval_pairs(
        coordinates, first, second, 2 - 2 * threshold + _TOLERANCE
    ):
        linked = (
            normalized[left.start : left.stop] @ normalized[right.start : right.stop].T
            >= threshold
        )
        if left == right:
            linked = np.triu(linked, 1)
        if linked.any():
            neighbours[left] += linked @ copies[right]
            neighbours[right] += copies[left] @ linked
            left_idx, right_idx = np.nonzero(linked)
            roots = merge_roots(roots, left_idx + left.start, right_idx + right.start)
    result = {
        "place": points["place"],
        "point": ids,
        "neighbours": neighbours,
        "root": ids[roots],
    }
    return pa.table(result).filter(neighbours > 0)


def candidate_interval_pairs(
    coordinates: np.ndarray, left: range, right: range, max_sq_dist: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs whose bounding boxes are within squared distance `max_sq_dist`.

    `left` and `right` must be equal or disjoint.
    """
    a = coordinates[left.start : left.stop]
    b = coordinates[right.start : right.stop]
    gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    if np.square(gaps.clip(0)).sum() > max_sq_dist:
        return
    if max(len(left), len(right)) <= _LEAF_ROWS:
        yield left, right
        return
    for left_part in _split_interval(left):
        for right_part in _split_interval(right):
            if left_part.start <= right_part.start:
                yield from candidate_interval_pairs(
                    coordinates, left_part, right_part, max_sq_dist
                )


def _split_interval(interval: range) -> list[range]:
    middle = len(interval) // 2
    return (
        [interval]
        if len(interval) <= _LEAF_ROWS
        else [interval[:middle], interval[middle:]]
    )
