"""Read and write tables by name or path, validating reads against their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoistway.functions.names import column
from hoistway.operators.columns import require_columns
from hoistway.operators.skew import ensure_min_parallelism
from hoistway.schemas import TABLES
from hoistway.sources.csv_tables import (
    apply_schema,
    read_cells,
    nullify_missing_markers,
)
from hoistway.sources.delivery_output import TABLE_FOLDER_PREFIX
from hoistway.sources.json_tables import read_json
from hoistway.storage import (
    checkpoint,
    join_path,
    exists,
    iter_dir_names,
    require_path,
    require_replaceable,
)

_FORMATS = ("parquet", "csv", "json")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in `data_dir`, trying `<name>.parquet`, then `.csv`, then `.json`."""
    for file_format in _FORMATS:
        path = join_path(data_dir, f"{name}.{file_format}")
        if exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{data_dir} has no {name}.parquet, {name}.csv or {name}.json"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` with its declared schema."""
    return read_records(spark, table_path(spark, data_dir, name), TABLES[name])


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    undeclared: bool = False,
) -> DataFrame:
    """Read Parquet, raw CSV, raw JSON or the `records` directory of an ingest run.

    If `schema` is given, its columns are required and matched ignoring case and spacing, and
    `undeclared` keeps extra columns under their normalised names. Otherwise all columns are
    returned with their original names. Text files are parsed once and materialised in shared
    storage. Each CSV file is read by a single task unless `multiline` is False, which assumes
    there are no quoted line breaks.
    """
    require_path(spark, path)
    file_format = _detect_format(spark, path)
    if file_format == "json":
        return read_json(spark, path, schema, undeclared)
    if file_format != "parquet":
        reader = read_cells if file_format == "csv" else _read_ingested
        raw_df = nullify_missing_markers(reader(spark, path, multiline=multiline))
        return apply_schema(
            checkpoint(ensure_min_parallelism(raw_df)), schema, path, undeclared
        )
    df = spark.read.parquet(path)
    if schema is None or df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schema
    ]:
        return df
    return require_columns(df, schema.names, path, undeclared).withColumns(
        {field.name: column(field.name).cast(field.dataType) for field in schema}
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write `df` as Parquet, overwriting any existing table, and return the written table."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the path's extension, falling back to the directory's contents."""
    suffix = str(path).rstrip("/").rpartition(".")[2]
    if suffix in _FORMATS:
        return suffix
    for name in iter_dir_names(spark, path):
        suffix = name.rpartition(".")[2]
        if name.startswith(TABLE_FOLDER_PREFIX):
            return "ingested"
        if suffix in _FORMATS and not name.startswith(("_", ".")):
            return suffix
        if "=" in name:
            return "parquet"
    raise ValueError(f"Cannot tell the format of {path}: expected one of {_FORMATS}")


def _read_ingested(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    tables = [
        read_cells(spark, join_path(path, name), multiline=multiline)
        for name in iter_dir_names(spark, path)
        if name.startswith(TABLE_FOLDER_PREFIX)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
