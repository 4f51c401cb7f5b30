"""Tests that every report with a SQL equivalent matches its DuckDB reference query."""

from __future__ import annotations

import importlib
import importlib.util
import re

import pytest

from hoistway.catalog import REPORTS
from hoistway.plans.orders_sql import CLEAN_ORDERS_SQL
from hoistway.streaming.inspections_sql import CURRENT_INSPECTIONS_SQL
from hoistway.streaming.orders_sql import ORDER_COVERAGE_SQL
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_rows_equal,
    run_sql,
    running_reports,
)


def _get_reference_sql(report) -> str | None:
    module_name = f"{report.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{report.__name__.upper()}_SQL", None
    )


REFERENCE_QUERIES = {
    **{
        name: sql
        for name, report in REPORTS.items()
        if (sql := _get_reference_sql(report))
    },
    "stream_clean_orders": CLEAN_ORDERS_SQL,
    "stream_current_inspections": CURRENT_INSPECTIONS_SQL,
    "stream_order_coverage": ORDER_COVERAGE_SQL,
}

# Maps each data directory fixture name to the Spark settings it runs with.
SETTINGS_BY_DATASET = {
    "awkward_dir": LARGE_TABLE_SETTINGS,
    "sample_dir": {},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def case(request, spark):
    """Yield the dataset name, its directory and a result getter for the selected tests' reports."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    report_names = dict.fromkeys(
        item.callspec.params["name"] for item in selected_tests
    )
    with running_reports(
        spark, data_dir, report_names, SETTINGS_BY_DATASET[request.param]
    ) as get_result:
        yield request.param, data_dir, get_result


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_report_matches_reference_query(case, name):
    dataset, data_dir, get_result = case
    columns, rows, plan = get_result(name)
    expected_columns, expected_rows = run_sql(data_dir, REFERENCE_QUERIES[name])
    assert expected_rows or dataset == "empty_dir"
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
