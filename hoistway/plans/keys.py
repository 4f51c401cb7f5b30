"""Key profiling and referential integrity checks for the record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from hoistway.operators.joins import join_row_counts
from hoistway.operators.profiling import discover_join_keys, screen_columns, stack
from hoistway.schemas import DEVICE, INSPECTION, RECORD_TABLES
from hoistway.sources.tables import read_records, read_table, table_path

# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("installations", DEVICE, "licences"),
    ("inspections", DEVICE, "licences"),
    ("inspection_orders", DEVICE, "licences"),
    ("alterations", DEVICE, "licences"),
    ("incidents", DEVICE, "licences"),
    ("inspection_orders", INSPECTION, "inspections"),
)


def shared_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns shared by all record tables and check their uniqueness in each table."""
    return discover_join_keys(_read_raw_tables(spark, data_dir))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every record table column to identify candidate keys."""
    return stack(
        screen_columns(df.toDF(*map(str.lower, df.columns))).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in _read_raw_tables(spark, data_dir).items()
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, matched and unmatched rows per foreign key to show what inner joins would drop."""
    tables = {name: read_table(spark, data_dir, name) for name in RECORD_TABLES}
    return stack(
        join_row_counts(tables[table], tables[referenced_table], key).select(
            lit(table).alias("table_name"),
            lit(key).alias("column_name"),
            col("n_left").alias("n_rows"),
            col("n_left_null").alias("n_null"),
            col("n_left_matched").alias("n_matched"),
            expr("n_left - n_left_null - n_left_matched").alias("n_unmatched"),
            col("n_left_unmatched_keys").alias("n_unmatched_values"),
        )
        for table, key, referenced_table in FOREIGN_KEYS
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the record tables, including any columns outside their declared schemas."""
    return {
        name: read_records(spark, table_path(spark, data_dir, name))
        for name in RECORD_TABLES
    }
