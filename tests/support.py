"""Test helpers for writing datasets, running reports and SQL on them, and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hoistway.catalog import REPORTS
from hoistway.operators.bounds import INLINE_MAX_ROWS_CONF
from hoistway.operators.skew import ROWS_PER_SLICE_CONF
from hoistway.schemas import TABLES
from hoistway.session import session_settings

# Force large-table code paths on small inputs: many partitions, skewed-key splitting, and joins
# instead of inlined literals.
LARGE_TABLE_SETTINGS = {
    ROWS_PER_SLICE_CONF: "8",
    INLINE_MAX_ROWS_CONF: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLES[table_name].names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as up to three Parquet files and return the data directory.

    Tables that are not passed in are written with no rows.
    """
    for name in TABLES:
        rows = tables.get(name, [])
        for part in range(3 if rows else 1):
            write_parquet(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            path_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def read_csv_records(output_dir: Path) -> list[dict[str, str]]:
    """Read Spark's CSV output in file order using Python's csv module."""
    records = []
    for part_path in sorted(Path(output_dir).rglob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding errors."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


class Report(NamedTuple):
    columns: list[str]
    rows: list[Row]
    plan: str


@contextmanager
def running_reports(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    settings: dict | None = None,
) -> Iterator[Callable[[str], Report]]:
    """Submit the named reports and yield a function that waits for a report's result by name.

    Query planning dominates the runtime of small queries, so the reports run concurrently,
    each in its own session.
    """

    def run_report(name: str) -> Report:
        session = spark.newSession()
        with session_settings(session, settings or {}):
            report_df = REPORTS[name](session, data_dir)
            return Report(
                report_df.columns, report_df.collect(), get_physical_plan(report_df)
            )

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {name: pool.submit(run_report, name) for name in names}
    try:
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value) -> str:
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(map(_sort_key, value)) + "]"
    return f"{value + 0.0:.5g}" if isinstance(value, float) else repr(value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
