"""Tests for physical plan properties that determine performance on large tables."""

from __future__ import annotations

import re

import pytest

from hoistway.catalog import REPORTS
from hoistway.operators.skew import detect_hot_keys, ensure_min_parallelism
from hoistway.plans import features, rebuild
from hoistway.schemas import DEVICE
from hoistway.session import session_settings
from hoistway.storage import checkpoint
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(REPORTS[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("licence_expiry_dates", 0),
        ("unscored_orders", 0),
        ("earliest_orders", 0),
        ("first_inspection_values", 1),
        ("device_category_counts", 1),
        ("device_narratives", 1),
    ],
)
def test_reports_have_expected_shuffle_count(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(licensestatus,ACTIVE)" in plan_of("active_licences")
    assert "ReadSchema: struct<inspectionnumber:bigint>" in plan_of(
        "inspections_without_orders"
    )


@pytest.mark.parametrize("name", ["current_history_split", "repeated_inspections"])
def test_grouped_reports_avoid_window_operators(plan_of, name):
    assert "Window" not in plan_of(name)


def test_history_counts_and_texts_join_without_extra_shuffle(
    spark, sample_dir, monkeypatch
):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(features, "checkpoint", checkpoint_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features.read_device_features(
            spark, *features.get_feature_source_paths(spark, sample_dir)
        )
    # One shuffle for the counts and one for the texts.
    assert plans[-1].count(f"Exchange hashpartitioning({DEVICE}") == 2


@pytest.mark.parametrize(
    ("before", "keys", "after"),
    [(3, ["id"], 8), (4, ["id"], 4), (7, ["id"], 7), (7, [], 8)],
)
def test_repartitions_by_key_only_if_most_cores_would_idle(
    spark, monkeypatch, before, keys, after
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    result_df = ensure_min_parallelism(spark.range(100, numPartitions=before), *keys)
    assert result_df.rdd.getNumPartitions() == after


def test_rebuild_scans_clean_inspections_three_times(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    df_class = type(spark.range(0))
    for target, name in (
        (df_class, "collect"),
        (df_class, "checkpoint"),
        (rebuild, "write_table"),
    ):
        monkeypatch.setattr(target, name, with_plan_capture(getattr(target, name)))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        rebuild.run_rebuild(spark, awkward_dir, str(tmp_path)).collect()
    # One scan each for the summary, the indicators and the history.
    assert len(re.findall(r"FileScan .*/clean_inspections\]", "\n".join(plans))) == 3


def test_hot_keys_from_precomputed_counts_match_sampling(table, large_table_paths):
    df = table("k bigint", *[1] * 200, *[None] * 40, *[2] * 9, *range(3, 50))
    assert detect_hot_keys(df.groupBy("k").count(), "k", "count") == detect_hot_keys(
        df, "k"
    )
    assert set(detect_hot_keys(df, "k")) == {1, None}
