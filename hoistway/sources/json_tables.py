"""Read a table from JSON documents: arrays of records, or `{column: {row label: value}}`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from hoistway.functions.names import normalize_name
from hoistway.sources.csv_tables import apply_schema
from hoistway.sources.deliveries import (
    parse_and_materialize,
    read_files,
    rejected_files,
    expand_undeclared_columns,
    extract_text_records,
    extract_typed_records,
)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    undeclared: bool = False,
) -> DataFrame:
    """Read a JSON file or directory in either layout. Raise if any file is unreadable.

    If `schema` is given, its columns are required and matched ignoring case and spacing, and
    `undeclared` keeps extra columns as strings. Otherwise all columns are returned, with types
    inferred from all records. Each document is parsed by a single task, regardless of size.
    """
    file_name = col("file_name")
    is_marker = file_name.rlike("^[_.]") & ~file_name.endswith(".json")
    parsed_df = parse_and_materialize(
        read_files(spark, path).filter(~is_marker), "json"
    )
    rejected_file = rejected_files(parsed_df).first()
    if rejected_file:
        raise ValueError(
            f"Cannot read {rejected_file.file_path}: {rejected_file.reason}"
        )

    headers_df = (
        parsed_df.select(inline("columns")).groupBy("name").agg(F.min("raw_name"))
    )
    headers = dict(sorted(headers_df.collect()))
    if schema is None:
        return apply_schema(
            extract_text_records(parsed_df, list(headers.values())), None, path
        )
    missing = [name for name in schema.names if normalize_name(name) not in headers]
    if missing:
        raise ValueError(
            f"{path} lacks the required columns {missing}; it has {list(headers)}"
        )
    records_df = extract_typed_records(parsed_df, schema, undeclared=undeclared)
    records_df = records_df.drop("record_no", "has_bad_number")
    return expand_undeclared_columns(records_df) if undeclared else records_df
