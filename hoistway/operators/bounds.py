"""Size checks for small datasets that are collected to the driver or sent to every task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INLINE_MAX_ROWS_CONF = "spark.hoistway.inline.maxRows"
DEFAULT_INLINE_MAX_ROWS = 2_000


def collect_if_small(df: DataFrame, limit: int | None = None) -> list[Row] | None:
    """Collect `df`, or return None if it exceeds `limit` rows so the caller can join instead.

    The default limit is the maximum number of values worth inlining as literals in a query plan.
    """
    if limit is None:
        limit = int(
            df.sparkSession.conf.get(INLINE_MAX_ROWS_CONF, str(DEFAULT_INLINE_MAX_ROWS))
        )
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, via Arrow so reads start no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
