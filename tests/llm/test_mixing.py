"""Tests for weighted source mixing.

The schedule must match a sequential reference scheduler and keep each source within one block of
its target share.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from hoistway.llm import mixing
from hoistway.llm.mixing import capped_source_weights, mix_sources
from hoistway.llm.reports import source_schedule
from tests.support import assert_rows_equal, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, source string"


def make_corpus(**sizes):
    return list(enumerate(Counter(sizes).elements()))


def build_reference_schedule(weights, block_counts):
    """Return the source assigned to each slot, stopping when the next source due is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    allocated, schedule = Counter(), []
    while True:
        eligible = [
            name
            for name in shares
            if math.floor(allocated[name] / shares[name]) <= len(schedule)
        ]
        name = min(
            eligible,
            key=lambda name: (math.ceil((allocated[name] + 1) / shares[name]), name),
        )
        if allocated[name] == block_counts[name]:
            return schedule
        allocated[name] += 1
        schedule.append(name)


def get_ordered_mix_rows(mixed):
    return sorted((row for row in mixed if row.in_mix), key=lambda row: row.position)


@pytest.mark.parametrize(
    "weights, block_rows",
    [({"a": 10, "b": 1, "c": 1, "d": 1}, 1), ({"a": 7, "b": 5, "c": 3, "d": 2}, 3)],
)
def test_assigns_slots_earliest_deadline_first(table, weights, block_rows):
    sizes = {"a": 400, "b": 90, "c": 70, "d": 50}
    df = table(DOCUMENTS_SCHEMA, *make_corpus(**sizes))
    mixed = mix_sources(df, weights, block_rows=block_rows).collect()
    ordered_rows = get_ordered_mix_rows(mixed)
    schedule = build_reference_schedule(
        weights, {name: size // block_rows for name, size in sizes.items()}
    )
    assert [row.source for row in ordered_rows] == [
        name for name in schedule for _ in range(block_rows)
    ]
    assert [row.position for row in ordered_rows] == list(range(len(ordered_rows)))
    assert (
        len({row.position for row in mixed})
        == len({row.doc_id for row in mixed})
        == 610
    )
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    for name, weight in weights.items():
        share = Fraction(weight, sum(weights.values()))
        assert all(
            abs(schedule[:t].count(name) - share * t) < 1 for t in range(len(schedule))
        )


def test_order_depends_on_seed_not_partitioning(table):
    df = table(DOCUMENTS_SCHEMA, *make_corpus(a=30, b=30))
    weights = {"a": 0.3, "b": 0.7}
    mixed = mix_sources(df, weights).collect()
    assert {row.source: row.weight for row in mixed} == weights
    assert_rows_equal(mix_sources(df.repartition(5), weights), mixed)
    assert sorted(mix_sources(df, weights, seed=1).collect()) != sorted(mixed)


def test_interleaves_low_weight_sources_with_high_weight_source(table):
    df = table(
        DOCUMENTS_SCHEMA, *make_corpus(hot=300, **{f"s{i}": 2 for i in range(50)})
    )
    weights = table(
        "source string, weight int", ("hot", 100), *[(f"s{i}", 2) for i in range(50)]
    )
    ordered_rows = get_ordered_mix_rows(mix_sources(df, weights).collect())
    assert [row.source == "hot" for row in ordered_rows[:200]] == [True, False] * 100


def test_small_sources_in_large_corpus_stay_within_one_block_of_target(spark):
    total = 1_000_270
    source_expr = "CASE WHEN id < 90 THEN 'tiny' WHEN id < 270 THEN 'small' ELSE string(id % 20) END"
    df = spark.range(total).selectExpr("id AS doc_id", f"{source_expr} AS source")
    mixed = mix_sources(df, df.groupBy("source").count()).where("in_mix")
    schedule = (
        mixed.select("source", "position").toArrow().sort_by("position").to_pydict()
    )
    assert len(schedule["position"]) == total
    assert schedule["position"] == list(range(total))
    sizes = Counter(schedule["source"])
    allocated = Counter()
    assert (sizes["tiny"], sizes["small"]) == (90, 180)
    for slot, name in enumerate(schedule["source"]):
        assert abs(allocated[name] * total - sizes[name] * slot) < total
        allocated[name] += 1
        assert abs(allocated[name] * total - sizes[name] * (slot + 1)) < total


@pytest.mark.parametrize("exponent", [0, -4, 30])
def test_short_scheduling_rounds_match_reference_schedule(table, monkeypatch, exponent):
    monkeypatch.setattr(mixing, "_LAP_BLOCKS", 1)
    weights = dict(
        zip("abcdefghi", [701, 30_011, 1, 9_973, 97, 4_999, 97, 12_000, 350])
    )
    sizes = {name: weight // 40 + 9 for name, weight in weights.items()}
    scaled_weights = {
        name: float(f"{weight}e{exponent}") for name, weight in weights.items()
    }
    mixed = mix_sources(
        table(DOCUMENTS_SCHEMA, *make_corpus(**sizes)), scaled_weights
    ).collect()
    assert [
        row.source for row in get_ordered_mix_rows(mixed)
    ] == build_reference_schedule(weights, sizes)
    assert len({row.position for row in mixed}) == len(mixed) == sum(sizes.values())
    for row in mixed:
        share = Fraction(weights[row.source], sum(weights.values()))
        assert math.floor(row.block / share) == row.release <= row.slot
        assert row.slot < row.deadline == math.ceil((row.block + 1) / share)


def test_rejects_weights_that_overflow_positions(table):
    with pytest.raises(ValueError, match="far apart"):
        mix_sources(
            table(DOCUMENTS_SCHEMA, *make_corpus(a=1, b=1)), {"a": 1, "b": 1e-30}
        )


def test_handles_edge_case_rows_and_conflicting_columns(table):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, None),
        (2, None),
        (3, "null"),
        (4, "zero"),
    ]
    df = table(
        f"{DOCUMENTS_SCHEMA}, rank int, Slot string", *[(*row, 7, "x") for row in rows]
    )
    mixed = mix_sources(df, {"a": 3, None: 2, "zero": 0}).collect()
    assert_rows_equal([row[:3] for row in mixed], [(*row, 7) for row in rows])
    assert [row.source for row in get_ordered_mix_rows(mixed)] == [
        "a",
        None,
        "a",
        "a",
        None,
    ]
    assert {row.source for row in mixed if row.slot is None} == {"null", "zero"}
    assert mix_sources(df.limit(0), capped_source_weights(df.limit(0))).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(df, {"a": -1})


def test_report_caps_dominant_source_without_python_udfs(spark, table, tmp_path):
    rows = make_corpus(hot=270, a=70, b=59, c=1)
    table(DOCUMENTS_SCHEMA, *rows).write.parquet(f"{tmp_path}/documents.parquet")
    schedule = source_schedule(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(schedule)
    )
    ordered_rows = get_ordered_mix_rows(schedule.collect())
    assert Counter(row.source for row in ordered_rows[:230]) == {
        "hot": 100,
        "a": 70,
        "b": 59,
        "c": 1,
    }
    assert len(ordered_rows) <= 231
