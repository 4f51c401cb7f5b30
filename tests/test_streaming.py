"""Tests that streaming matches batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hoistway.plans.orders_sql import CLEAN_ORDERS_SQL
from hoistway.session import session_settings
from hoistway.streaming import deliveries, inspections, orders, upsert
from hoistway.streaming.arrivals import MAX_BATCH_BYTES_CONF
from hoistway.streaming.inspections_sql import CURRENT_INSPECTIONS_SQL
from hoistway.streaming.orders_sql import ORDER_COVERAGE_SQL
from hoistway.streaming.upsert import KeyedTable
from tests.awkward_records import make_edge_case_tables
from tests.support import (
    assert_rows_equal,
    read_csv_records,
    fetch_sql_rows,
    write_parquet,
)

EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_CONF: "1"}):
        yield


def write_input_batches(directory: Path, table_name: str, *batch_indices: int) -> str:
    for index in batch_indices:
        write_parquet(
            directory / table_name / f"{index}.parquet",
            table_name,
            EDGE_CASE_TABLES[table_name][index::3],
        )
    return str(directory / table_name)


def fail_once_after(monkeypatch, target, name: str, call_number: int) -> None:
    """Patch a function to raise after the given call completes, failing the stream."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args):
        result = original(*args)
        calls.append(name)
        if len(calls) == call_number:
            raise InterruptedError
        return result

    monkeypatch.setattr(target, name, failing_wrapper)


def test_cleaned_orders_are_appended_exactly_once(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "out")
    for batch_indices in ([2], [0, 1], []):
        source = write_input_batches(tmp_path, "inspection_orders", *batch_indices)
        orders.start_clean_orders(spark, source, output).awaitTermination()
    assert_rows_equal(
        orders.read_clean_orders(spark, output),
        fetch_sql_rows(awkward_dir, CLEAN_ORDERS_SQL),
    )


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(KeyedTable, "upsert", 1), (upsert, "write_table", 2), (KeyedTable, "upsert", 2)],
    ids=["first batch written", "second batch stored", "second batch committed"],
)
def test_current_inspections_recover_from_failure_at_any_step(
    spark, awkward_dir, tmp_path, monkeypatch, owner, step, call
):
    source = write_input_batches(tmp_path, "inspections", 2, 0, 1)
    output = str(tmp_path / "out")
    fail_once_after(monkeypatch, owner, step, call)
    with pytest.raises(StreamingQueryException):
        inspections.start_current_inspections(spark, source, output).awaitTermination()
    inspections.start_current_inspections(spark, source, output).awaitTermination()
    result_df = inspections.current_inspection_table(output).read(spark)
    assert_rows_equal(result_df, fetch_sql_rows(awkward_dir, CURRENT_INSPECTIONS_SQL))


def test_orders_may_arrive_before_their_inspections(spark, awkward_dir, tmp_path):
    (tmp_path / "inspections").mkdir()
    sources = write_input_batches(tmp_path, "inspections"), write_input_batches(
        tmp_path, "inspection_orders", 0, 1
    )
    output = str(tmp_path / "out")
    orders.start_order_coverage(spark, *sources, output).awaitTermination()
    table = orders.coverage_table(output)
    assert {row.coverage for row in table.read(spark).collect()} == {"no_inspection"}

    write_input_batches(tmp_path, "inspections", 0, 1, 2)
    write_input_batches(tmp_path, "inspection_orders", 2)
    query = orders.start_order_coverage(spark, *sources, output, interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert_rows_equal(
        table.read(spark), fetch_sql_rows(awkward_dir, ORDER_COVERAGE_SQL)
    )


def make_count_table(directory: Path) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("k").sum("n").toDF("k", "n")

    return KeyedTable(str(directory), "k bigint, n bigint", sum_by_key)


def test_small_upserts_do_not_rewrite_full_table(spark, table, tmp_path):
    count_table = make_count_table(tmp_path)
    count_table.upsert(spark.range(100_000).selectExpr("id AS k", "1L AS n"), 0)
    base_files = set(tmp_path.rglob("*.parquet"))
    for batch_id in range(1, 13):
        count_table.upsert(table("k bigint, n bigint", (7, 1)), batch_id)
    new_files = set(tmp_path.rglob("*.parquet")) - base_files
    sizes = [
        sum(file.stat().st_size for file in files) for files in (new_files, base_files)
    ]
    assert sizes[0] < sizes[1] / 20
    assert len(list(tmp_path.glob("table/run-*"))) <= 8
    result_df = count_table.read(spark)
    assert (result_df.count(), result_df.filter("n > 1").collect()) == (
        100_000,
        [(7, 13)],
    )


def test_truncated_commit_falls_back_to_previous_snapshot(spark, table, tmp_path):
    count_table = make_count_table(tmp_path)
    batch_df = table("k bigint, n bigint", (1, 1))
    count_table.upsert(batch_df, 0)
    snapshot_df = count_table.read(spark)
    count_table.upsert(batch_df, 1)
    (tmp_path / "table" / ".commit-0.json.crc").unlink()
    (tmp_path / "table" / "commit-0.json").write_text("[2, 1, [[")
    assert count_table.read(spark).collect() == snapshot_df.collect() == [(1, 1)]
    for _ in range(2):
        count_table.upsert(batch_df, 1)
    assert_rows_equal(count_table.read(spark), [(1, 2)])


def test_deliveries_are_ingested_exactly_once_across_restart(
    spark, tmp_path, monkeypatch
):
    # Synthetic deliveries, including two with identical content and one that is truncated.
    batches = [
        [(1, "a.csv", "order", "Unit No\n1\n2\n"), (2, "b.json", "altered", "[{")],
        [
            (3, "a.csv", "order", "Unit No\n1\n2\n"),
            (4, "c.json", "altered", '[{"x y": 3}]'),
        ],
    ]
    for index, files in enumerate(batches):
        write_parquet(tmp_path / "in" / f"{index}.parquet", "raw_files", files)
    source = str(tmp_path / "in")
    output = tmp_path / "out"
    fail_once_after(monkeypatch, deliveries, "ingest_batch", 2)
    with pytest.raises(StreamingQueryException):
        deliveries.start_ingest(spark, source, str(output)).awaitTermination()
    deliveries.start_ingest(spark, source, str(output)).awaitTermination()

    expected_totals = [
        ("order", "ok", 2, 4),
        ("altered", "ok", 1, 1),
        ("altered", "unreadable", 1, 0),
    ]
    assert_rows_equal(deliveries.ingest_totals(spark, str(output)), expected_totals)
    order_records = read_csv_records(output / "records" / "dataset=order")
    assert sorted(row["UNITNO"] for row in order_records) == ["1", "1", "2", "2"]
    assert read_csv_records(output / "records" / "dataset=altered") == [{"XY": "3"}]
    assert [row["file_id"] for row in read_csv_records(output / "rejected")] == ["2"]
