"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hoistway.operators.bounds import create_small_df
from hoistway.session import build_session, session_settings
from tests.awkward_records import make_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session.

    The time zone observes daylight saving, to expose accidental conversion of naive timestamps.
    """
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that takes a schema and rows; single-column rows may be bare values."""

    def create_df(schema: str, *rows):
        return create_small_df(
            spark, [row if type(row) is tuple else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the generated sample dataset (about 2,400 devices)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_table_paths(spark):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield
