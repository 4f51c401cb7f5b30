"""Approximate quartiles of wide feature vectors, computed in one pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    posexplode,
    sequence,
)

from hoistway.ml.scaling import Features, feature_vector
from hoistway.ml.statistics import QUARTILES

# Spark falls back from in-memory hash to sort-based aggregation once a task reaches 128 groups.
_MOST_LANES = 120


def approx_quartiles(
    df: DataFrame, features: Features, width: int, accuracy: int = 1000
) -> DataFrame:
    """Return `n_rows` and approximate quartiles `q1` to `q3` per `position` of `width` features.

    Each estimate is an observed value with a relative rank error of at most `1 / accuracy`.
    Features are split into buckets so that sketch merging is distributed across tasks.
    """
    bucket_size = max(1, math.ceil(width / _MOST_LANES))
    bucketed_df = df.select(
        feature_vector(features).alias("vector"),
        explode(sequence(lit(0), lit(max(width - 1, 0)), lit(bucket_size))).alias(
            "first"
        ),
    )
    values = [
        get("vector", col("first") + i).cast("double") for i in range(bucket_size)
    ]
    sketches = array(
        *[percentile_approx(value, QUARTILES, accuracy) for value in values]
    )
    return (
        bucketed_df.groupBy("first")
        .agg(count("*").alias("n_rows"), sketches.alias("quartiles"))
        .select("first", "n_rows", posexplode("quartiles").alias("place", "q"))
        .selectExpr(
            "first + place AS position", "n_rows", "q[0] q1", "q[1] q2", "q[2] q3"
        )
        .filter(col("position") < width)
    )
