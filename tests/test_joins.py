"""Tests that join operators match standard Spark join results regardless of key skew."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from hoistway.operators import joins
from hoistway.operators.bounds import create_small_df
from hoistway.operators.skew import ROWS_PER_SLICE_CONF, detect_hot_keys, salted_join
from hoistway.session import session_settings
from tests.support import assert_rows_equal

JOIN_KEYS_STRATEGY = st.lists(st.sampled_from([None, 0, 1, 1, 1, 2, 3]), max_size=14)


def nested_loop_join(left: list[tuple], right: list[tuple], how: str) -> list[tuple]:
    joined_rows = [
        (k, a, b)
        for k, a in left
        for right_key, b in right
        if k is not None and k == right_key
    ]
    matched_keys = {row[0] for row in joined_rows}
    if how in ("semi", "anti"):
        return [row for row in left if (row[0] in matched_keys) == (how == "semi")]
    if how != "inner":
        joined_rows += [(k, a, None) for k, a in left if k not in matched_keys]
    if how == "full":
        joined_rows += [(k, None, b) for k, b in right if k not in matched_keys]
    return joined_rows


@pytest.mark.parametrize("how", ["inner", "left", "full", "semi", "anti"])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(left_keys=JOIN_KEYS_STRATEGY, right_keys=JOIN_KEYS_STRATEGY)
def test_salted_join_matches_nested_loop_join(spark, how, left_keys, right_keys):
    left, right = (
        [(k, i) for i, k in enumerate(keys)] for keys in (left_keys, right_keys)
    )
    # Use more salt buckets than rows so that many buckets are empty.
    left_hot_keys = dict.fromkeys(left_keys[::2], 8)
    right_hot_keys = (
        {} if how in ("semi", "anti") else dict.fromkeys(right_keys[::2], 4)
    )
    input_dfs = create_small_df(spark, left, "k int, a int"), create_small_df(
        spark, right, "k int, b int"
    )
    joined_df = salted_join(*input_dfs, "k", how, left_hot_keys, right_hot_keys)
    assert_rows_equal(joined_df, nested_loop_join(left, right, how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_distributes_hot_key_across_partitions(spark, hot_key):
    facts_df = spark.range(0, 90_000, numPartitions=30).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) k"
    )
    shuffle_join_conf = {
        ROWS_PER_SLICE_CONF: "1000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
    }
    with session_settings(spark, shuffle_join_conf):
        assert len(detect_hot_keys(facts_df, "k")) == 1
        joined_df = joins.join_full(facts_df, spark.range(100).toDF("k"), "k")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_034
    assert max(partition_sizes) < 9_000


def test_join_suffixes_overlapping_columns_and_drops_null_keys(table):
    left = table("k int, v string", (1, "a"), (None, "b"))
    right = table("k int, v string", (1, "c"), (1, "d"), (None, "e"))
    joined_df = joins.join_inner(left, right, "k")
    assert joined_df.columns == ["k", "v_x", "v_y"]
    assert_rows_equal(joined_df, [(1, "a", "c"), (1, "a", "d")])
    assert joins.join_many([left, right, right], "k").count() == 4


def test_semi_and_anti_joins_are_complementary(table):
    left = table("k int", 1, 1, 2, None)
    right = table("k int", 1, 1, None)
    assert_rows_equal(joins.join_semi(left, right, "k"), [(1,), (1,)])
    assert_rows_equal(joins.join_anti(left, right, "k"), [(2,), (None,)])
    expected_flags = [(1, True), (1, True), (2, False), (None, False)]
    assert_rows_equal(joins.flag_membership(left, right, "k", "found"), expected_flags)
    assert_rows_equal(
        joins.flag_membership_inline(left, right, "k", "found"), expected_flags
    )


def test_attach_columns_joins_by_key_and_fills_nulls(table):
    notes_df = table("id int, note string, extra int", (2, "two", 0), (3, None, 0))
    joined_df = joins.attach_columns(
        table("k int", 1, 2, 3), notes_df, "k", "id", ["note"], fill="-"
    )
    assert_rows_equal(joined_df, [(1, "-"), (2, "two"), (3, "-")])


def test_lookup_rejects_column_name_collisions(table):
    with pytest.raises(ValueError, match="named"):
        joins.lookup(table("k int, v int"), table("k int, v int"), "k")
