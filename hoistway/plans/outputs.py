"""Shared helpers for job side outputs: quarantined rows and vocabularies."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from hoistway.sources.csv_tables import write_csv
from hoistway.storage import join_path, read_text, require_path, write_text

log = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, path: str, description: str) -> int:
    """Write invalid rows as CSV for review, warn if there are any, and return the row count."""
    observation = Observation()
    write_csv(df.observe(observation, count(lit(1)).alias("n_rows")), path)
    n_rows = observation.get["n_rows"]
    if n_rows:
        log.warning("Found %d %s; see %s", n_rows, description, path)
    return n_rows


def quarantine_unparseable_dates(
    df: DataFrame, col_name: str, parsed: Column, output: str
) -> int:
    """Write rows whose non-null `col_name` failed to parse to `<output>/unreadable_dates`."""
    unparseable = df.filter(col(col_name).isNotNull() & parsed.isNull())
    return quarantine_rows(
        unparseable,
        join_path(output, "unreadable_dates"),
        f"rows with unreadable {col_name}",
    )


def write_names(spark: SparkSession, path: str, names: Sequence[str]) -> None:
    """Write an ordered vocabulary as a JSON array. Each name's index is its encoded value."""
    write_text(spark, path, json.dumps(list(names), ensure_ascii=False, indent=0))


def read_names(spark: SparkSession, path: str) -> list[str]:
    require_path(spark, path)
    return json.loads(read_text(spark, path))
