"""Unit tests for the generic operators, using small DataFrames with hand-computed results."""

from __future__ import annotations

import random
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from hoistway.operators import (
    aggregates,
    cleaning,
    columns,
    encoding,
    filters,
    ordering,
)
from hoistway.operators.calendar import count_by_month_of_year, year_month_report
from hoistway.operators.history import split_current_history
from tests.support import assert_rows_equal

NAN = float("nan")


def test_normalize_columns_renames_and_rejects_collisions(table):
    normalized_df = columns.normalize_columns(table("`Risk Score` int, `a_b.c` int"))
    assert normalized_df.columns == ["RISKSCORE", "A_B.C"]
    with pytest.raises(ValueError, match="RISKSCORE"):
        columns.normalize_columns(table("`Risk Score` int, RISKSCORE int"))


def test_selects_columns_by_name_position_or_pattern(table):
    df = table("id int, `TYPE_a.b` int, OUTCOME_x int, TYPE_c int, label int")
    assert columns.select_columns(df, ["TYPE_a.b", "id"]).columns == ["TYPE_a.b", "id"]
    assert columns.select_columns(df, slice(None, -1)).columns == df.columns[:-1]
    selected_df = columns.select_matching(df, ["OUTCOME", "TYPE"], keep=["id"])
    assert selected_df.columns == ["OUTCOME_x", "TYPE_a.b", "TYPE_c", "id"]


def test_expand_vector_replaces_array_with_scalar_columns(table):
    wide_df = columns.expand_vector(
        table("v array<int>, id int", ([4, 5], 0)), "v", 2, "E - "
    )
    assert [row.asDict() for row in wide_df.collect()] == [
        {"E - 0": 4, "E - 1": 5, "id": 0}
    ]


def test_filters_handle_null_and_nan(table):
    assert_rows_equal(
        filters.exclude_value(table("d string", "0", "x", None), "d", 0),
        [["x"], [None]],
    )
    scores_df = table("s double", 0.0, NAN, None)
    assert filters.filter_missing(scores_df, "s").count() == 2
    assert_rows_equal(filters.filter_missing(scores_df, "s", missing=False), [[0.0]])


def test_filters_detect_value_and_token_mismatches(table):
    pairs = [
        ("1 A", "1 A"),
        (" ", " "),
        ("2 ST", "2 STREET"),
        ("3 A", "9 B"),
        ("4 A", None),
    ]
    df = table("a string, b string", *pairs, (None, None))
    assert_rows_equal(filters.filter_mismatch(df, "a", "b"), [*pairs[2:], (None, None)])
    assert_rows_equal(
        filters.filter_token_mismatch(df, "a", "b"), [*pairs[3:], (None, None)]
    )


def test_group_counts_skip_missing_values_and_null_keys(table):
    df = table("k string, v double", ("a", 1.0), ("a", None), ("a", NAN), (None, 2.0))
    assert_rows_equal(aggregates.group_counts(df, "k"), [("a", 3, 1)])
    assert_rows_equal(aggregates.count_combinations(df, ["k", "v"]), [[1]])


def test_value_counts_sorts_by_count_then_value(table):
    counts_df = aggregates.value_counts(
        table("v string", "b", "c", "a", "c", None), "v"
    )
    assert counts_df.collect() == [("c", 2), ("a", 1), ("b", 1)]


def test_group_size_thresholds_are_exclusive(table):
    df = table("k int", *[5] * 5, *[6] * 6, *[None] * 7)
    assert_rows_equal(aggregates.frequent_groups(df, "k", more_than=5), [(6, 6)])
    assert_rows_equal(aggregates.filter_group_size(df, "k", more_than=5), [(6, 6)] * 6)


def test_first_per_group_takes_first_non_null_value_per_column(table):
    df = table(
        "k int, t int, v string", (1, 10, None), (1, 11, "Passed"), (1, None, "undated")
    )
    assert_rows_equal(
        aggregates.first_per_group(df, "k", ["t"], ["t", "v"]), [(1, 10, "Passed")]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_concat_text_chunks_large_groups_by_byte_size(
    table, large_table_paths, partitions
):
    texts = {1: [f"é{n}" for n in range(10, 60)], 2: [""], 3: ["x" * 99, "y", "z"]}
    rows = [(key, n, text) for key in texts for n, text in enumerate(texts[key])]
    random.Random(partitions).shuffle(rows)
    df = table("k int, n int, text string", *rows, (2, 1, None), (None, 0, "x"))
    args = df.repartition(partitions), "k", "text", ["n"]
    expected_parts = [
        (1, part, 5, " ".join(texts[1][5 * part :][:5])) for part in range(10)
    ]
    expected_parts += [(2, 0, 1, ""), (3, 0, 1, "x" * 99), (3, 1, 2, "y z")]
    assert_rows_equal(
        aggregates.concat_text_parts(*args, part_bytes=25), expected_parts
    )
    expected_texts = [(key, len(texts[key]), " ".join(texts[key])) for key in texts]
    assert_rows_equal(aggregates.concat_text(*args, part_bytes=25), expected_texts)


def test_monthly_counts_are_sorted(table):
    df = table(
        "d date",
        *[date(2016, 1, 5)] * 2,
        *[date(2015, 12, 1)] * 3,
        date(2015, 1, 1),
        None,
    )
    assert [row.n_rows for row in count_by_month_of_year(df, "d").collect()] == [
        3,
        *[0] * 10,
        3,
    ]
    months_above_threshold = year_month_report(df, "d", more_than=1).collect()
    assert months_above_threshold == [
        (2015, 12, 3, "December-2015"),
        (2016, 1, 2, "January-2016"),
    ]


def test_missing_values_are_filled_nullified_or_dropped(table):
    df = table("id int, text string, score double", (0, None, NAN), (1, "", 0.0))
    assert_rows_equal(
        cleaning.fill_missing(df, "None"), [(0, "None", NAN), (1, "", 0.0)]
    )
    assert_rows_equal(
        cleaning.fill_missing(df, {"score": 9}), [(0, None, 9.0), (1, "", 0.0)]
    )
    assert_rows_equal(
        cleaning.value_to_null(df, 0, ["score"]), [(0, None, NAN), (1, "", None)]
    )
    assert_rows_equal(cleaning.drop_missing(df), [(1, "", 0.0)])


def test_collapse_rare_keeps_values_at_threshold(table):
    df = table("v string", *["a"] * 7, *["b"] * 6, *[None] * 687)
    expected = [("a", 7), ("Other", 6), (None, 687)]
    assert_rows_equal(cleaning.collapse_rare(df, "v", 7).groupBy("v").count(), expected)
    assert_rows_equal(
        cleaning.collapse_rare_fraction(df, "v", 0.01).groupBy("v").count(), expected
    )


def test_impute_from_group_is_idempotent(table):
    rows = [(1, 2.0), (1, 5.0), (1, NAN), (2, None), (None, 9.0), (None, None)]
    imputed_df = cleaning.impute_from_group(
        table("k int, s double", *rows), "k", "s"
    ).drop("source")
    expected = [(1, 2.0), (1, 5.0), (1, 5.0), (2, None), (None, 9.0), (None, None)]
    assert_rows_equal(imputed_df, expected)
    assert_rows_equal(
        cleaning.impute_from_group(imputed_df, "k", "s").drop("source"), expected
    )


@pytest.mark.parametrize(("current", "events"), [("latest", [3, 3]), ("earliest", [1])])
def test_history_split_flags_latest_or_earliest_event_as_current(
    table, current, events
):
    rows = [
        (0, 1, 10),
        (0, 2, 20),
        (0, 3, 20),
        (0, 3, None),
        (0, 4, None),
        (None, 5, 99),
    ]
    df = table("k int, event int, t int", *rows)
    flagged_rows = split_current_history(
        df, "k", ["t", "event"], "event", current
    ).collect()
    assert len(flagged_rows) == 5
    assert [row.event for row in flagged_rows if row.is_current] == events


def test_fitted_vocabulary_ignores_unseen_levels(table):
    _, levels = encoding.one_hot(
        table("t string, o string", ("b", "x"), ("B", None)), ["t", "o"]
    )
    assert levels == ["T_B", "T_b", "O_x"]
    new_df = table(
        "k int, t string, o string", (1, "b", "new"), (1, "b", "x"), (2, None, None)
    )
    assert_rows_equal(
        encoding.one_hot(new_df, ["t", "o"], levels)[0],
        [(1, [0, 1, 0], ["T_b"]), (1, [0, 1, 1], ["T_b", "O_x"]), (2, [0, 0, 0], [])],
    )
    counts_df = encoding.densify_counts(
        encoding.category_count_lists(new_df, "k", ["t", "o"]), levels
    )
    assert_rows_equal(counts_df, [(1, 2, [0, 2, 1]), (2, 1, [0, 0, 0])])


@pytest.mark.parametrize("max_columns", [-1, 100])
@pytest.mark.parametrize("keys", [[0, 1, 2], [2], []])
def test_category_counts_handle_nulls_and_duplicates_at_low_and_high_cardinality(
    table, monkeypatch, max_columns, keys
):
    monkeypatch.setattr(encoding, "MAX_COUNT_COLUMNS", max_columns)
    rows = [
        (0, "x", "é", "p"),
        (0, "x", "é", "p"),
        (0, "x", "Z", None),
        (1, "", "", "T_p"),
    ]
    rows = [row for row in [*rows, (2, "y", None, None)] if row[0] in keys]
    expected = [
        (0, "x", 3, ["T_Z", "T_é", "O_p"], [1, 2, 2]),
        (1, "", 1, ["T_", "O_T_p"], [1, 1]),
        (2, "y", 1, [], []),
    ]
    for excluded_rows in ([], [(None, "y", "z", "q"), (3, None, "z", "q")]):
        df = table("k int, c string, t string, o string", *rows, *excluded_rows)
        levels = encoding.collect_levels_if_small(df, ["t", "o", "c"])
        counts_df = encoding.category_count_lists(df, "k", ["t", "o"], ["c"], levels)
        assert_rows_equal(counts_df, [expected[key] for key in keys])


def test_invalid_utf8_levels_are_counted_separately(table):
    # Synthetic byte sequences that are not valid UTF-8.
    df = table("k int, t binary", (1, b"\xfe"), (1, b"\xff"), (1, b"\xff"))
    levels = encoding.collect_levels_if_small(df, ["t"])
    assert encoding.category_count_lists(
        df, "k", ["t"], levels=levels
    ).first().counts == [1, 2]


def test_factorize_assigns_codes_by_first_occurrence(table):
    df = table("n int, v string", (0, "b"), (1, "a"), (2, "b"), (3, None))
    encoded_df = encoding.factorize(df, "v", ["n"])
    assert [row.label for row in sorted(encoded_df.collect())] == [0, 1, 0, -1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_positions_and_running_totals_span_partitions(
    table, large_table_paths, partitions
):
    rng = random.Random(1)
    values = [rng.choice([None, 5, 5, rng.randrange(100)]) for _ in range(400)]
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    df = table("v int", *values).repartition(partitions)
    assert_rows_equal(ordering.row_position(df, "v"), zip(sorted_values, range(400)))
    non_null_values = [value for value in sorted_values if value is not None]
    totals_df = ordering.add_running_total(df.dropna(), "v", "v", "total")
    assert_rows_equal(totals_df, zip(non_null_values, accumulate(non_null_values)))


def test_row_position_distributes_duplicate_rows_across_partitions(
    spark, large_table_paths
):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(lit("same").alias("v"))
    numbered_df = ordering.row_position(duplicates_df, "v")
    assert sorted(row.row_position for row in numbered_df.collect()) == list(
        range(8000)
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() >= 4


def test_head_returns_first_rows_in_sort_order(table):
    df = table("v int", 3, None, 1, 1, 2)
    assert ordering.head(df, 3, "v", position="p").collect() == [(1, 0), (1, 1), (2, 2)]
    assert ordering.head(df, 2).count() == 2
