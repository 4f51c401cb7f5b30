"""Tests that arrays are merged on the executors regardless of the partition count."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext

from hoistway.arrays import tree_merge, tree_sum


@pytest.mark.parametrize("part_bytes", [1 << 20, 64 << 20])
def test_large_partial_results_are_merged_on_executors(spark, part_bytes):
    def add_on_executor(left, right):
        if TaskContext.get() is None:
            raise AssertionError("Partial sums were collected")
        return left + right

    partials_rdd = spark.sparkContext.parallelize([np.full(2, n) for n in range(7)], 9)
    assert tree_merge(partials_rdd, add_on_executor, part_bytes).tolist() == [21, 21]


def test_tree_sum_returns_none_for_empty_rdd(spark):
    assert tree_sum(spark.sparkContext.parallelize([], 3), 64 << 20) is None
