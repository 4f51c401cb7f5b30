"""Ingest deliveries (CSV and JSON files, each with its own header) as DataFrame rows.

`read_files` and `prepare_archived_files` return one row per file, which `parse_and_materialize`
parses and validates. The other functions convert the parsed rows to records, schemas and CSV
without a shuffle.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, NumericType, StructField, StructType

from hoistway.functions.names import columns, normalize_name
from hoistway.functions.values import INFERRED_TYPES, marker_to_null, type_rank
from hoistway.operators.columns import columns_except
from hoistway.operators.ordering import add_position_in_group
from hoistway.sources.csv_tables import cast_cell
from hoistway.sources.documents import DOCUMENT_SCHEMA, FORMATS, parse_document
from hoistway.sources.listing import list_files
from hoistway.storage import arrow_file_system, checkpoint

# Array columns holding the names and values of a record's undeclared columns.
UNDECLARED = ("other_names", "other_values")

_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 4 << 20
_BYTES_TO_OPEN = 16 << 10


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """List each `file_path` and `file_name` at or under `path`, scaling partitions to total size."""
    listing = checkpoint(list_files(spark, path))
    cost_bytes = listing.agg(F.sum(col("length") + _BYTES_TO_OPEN)).first()[0] or 0
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / _BYTES_PER_TASK)
    )
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    return listing.repartition(n_tasks, "file_path").select("file_path", file_name)


def prepare_archived_files(archive: DataFrame) -> DataFrame:
    """Prepare archived deliveries for parsing by converting `file_text` to binary `content`."""
    return archive.withColumn("content", col("file_text").cast("binary")).drop(
        "file_text"
    )


def parse_archive(archive: DataFrame) -> DataFrame:
    """Lazily parse archived deliveries into the `parse_and_materialize` schema, one row per file."""
    return _parse(prepare_archived_files(archive), None, FORMATS).drop("loose_cells")


def parse_and_materialize(
    files: DataFrame, file_format: str | None = None, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Parse and checkpoint files, adding `status`, `reason`, `layout`, `n_records` and `columns`.

    The `file_name` extension selects one of the allowed `formats`, unless `file_format` is given.
    Large files produce one row per chunk, with records numbered from `first_record`.
    """
    if file_format not in (None, *FORMATS):
        raise ValueError(f"The format must be one of {FORMATS}, not {file_format!r}")
    parsed = checkpoint(_parse(files, file_format, formats))
    needs_grouping = col("loose_cells").isNotNull()
    complete = parsed.where(~needs_grouping).drop("loose_cells")
    ungrouped = parsed.where(needs_grouping)
    return (
        complete
        if ungrouped.isEmpty()
        else complete.unionByName(checkpoint(_group_by_record_label(ungrouped)))
    )


def _parse(
    files: DataFrame, file_format: str | None, formats: Sequence[str]
) -> DataFrame:
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(DOCUMENT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse files into small batches, since parsed cells use far more memory than raw text."""
        rows, batch_bytes = [], 0
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            if "content" in file:
                open_file = partial(io.BytesIO, file.pop("content"))
                chunk_chars = math.inf
            else:
                open_file = partial(_open, file["file_path"])
                chunk_chars = _BYTES_PER_BATCH
            chunks = parse_document(
                file["file_name"], open_file, file_format, formats, chunk_chars
            )
            for chunk in chunks:
                rows.append({**file, **chunk})
                batch_bytes += _estimate_chunk_size(chunk)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.mapInArrow(parse_batches, schema)


def _estimate_chunk_size(chunk: dict) -> int:
    if "loose_cells" in chunk:
        return _BYTES_PER_BATCH
    arrays = [entry["cells"] for entry in chunk.get("columns", ())]
    return 100 + sum(
        len(cells) + sum(map(len, filter(None, cells))) for cells in arrays
    )


def _group_by_record_label(ungrouped: DataFrame) -> DataFrame:
    """Regroup large column-oriented JSON into one chunk per record, numbered by first occurrence."""
    file_columns = ungrouped.drop("first_record", "n_records", "loose_cells").columns
    record_cells = collect_list(struct("position", "header", "cell", "is_string"))
    records = (
        ungrouped.select(*file_columns, inline("loose_cells"))
        .groupBy(*file_columns, "label")
        .agg(F.min("position").alias("position"), record_cells.alias("found"))
    )

    def populate_column(entry: Column) -> Column:
        last_cell = array_max(
            F.filter("found", lambda cell: cell["header"] == entry["raw_name"])
        )
        entry = entry.withField("cells", array(last_cell["cell"]))
        return entry.withField("is_string", array(last_cell["is_string"]))

    chunks = checkpoint(
        records.withColumn("columns", transform("columns", populate_column)).drop(
            "found"
        )
    )
    numbered = add_position_in_group(chunks, ["file_path"], "position", "first_record")
    return numbered.select(
        *file_columns, "first_record", lit(1).cast("bigint").alias("n_records")
    )


def is_ok() -> Column:
    return col("status") == "ok"


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the rejected files with their `status` and `reason`."""
    return parsed.where(~is_ok()).drop("layout", "first_record", "n_records", "columns")


def manifest(parsed: DataFrame) -> DataFrame:
    """Return one metadata row per file, with sorted `headers` and `n_records` if it was accepted."""
    with_headers = parsed.withColumn("headers", when(is_ok(), col("columns.name")))
    file_columns = with_headers.drop("first_record", "n_records", "columns").columns
    return with_headers.groupBy(*file_columns).agg(
        F.sum("n_records").alias("n_records")
    )


def extract_typed_records(
    parsed: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    undeclared: bool = False,
) -> DataFrame:
    """Explode accepted files into records with `keep`, `record_no`, `schema` and `has_bad_number`.

    Columns are matched by normalised name, and missing columns are null. In CSV, markers such as
    N/A become null. In JSON, numeric columns accept only numbers and string columns only strings.
    `has_bad_number` flags records with an invalid value in a numeric column. Extra columns are
    dropped unless `undeclared` is set, which returns them as strings in the `UNDECLARED` arrays.
    """
    arrays = [_record_placeholder_array()]
    for index, field in enumerate(schema):
        source_column = _find_column(field.name)
        arrays += [
            coalesce(source_column["cells"], array()).alias(f"_cell{index}"),
            coalesce(source_column["is_string"], array()).alias(f"_is_string{index}"),
        ]
    declared_names = [normalize_name(name) for name in schema.names]
    extra_columns = F.filter(
        "columns", lambda entry: ~entry["name"].isin(declared_names)
    )
    if undeclared:
        arrays.append(
            transform(_record_placeholder_array(), _extra_cells).alias("_extra")
        )
    accepted = parsed.where(is_ok()).withColumn("_extra", extra_columns)
    records = accepted.select(
        *dict.fromkeys([*keep, "layout", "first_record"]),
        col("_extra.name").alias("other_names"),
        posexplode(arrays_zip(*arrays)).alias("place", "record"),
    )
    records = records.withColumn("record_no", col("first_record") + col("place"))

    values, has_bad_number = [], lit(False)
    for index, field in enumerate(schema):
        cell = _nullify_csv_marker(col(f"record._cell{index}"))
        value = _typed_value(cell, col(f"record._is_string{index}"), field)
        values.append(value.alias(field.name))
        if isinstance(field.dataType, NumericType):
            has_bad_number |= cell.isNotNull() & value.isNull()
    if undeclared:
        cells = transform("record._extra", _nullify_csv_marker)
        values += [col("other_names"), cells.alias("other_values")]
    return records.select(
        *keep, "record_no", *values, has_bad_number.alias("has_bad_number")
    )


def expand_undeclared_columns(records: DataFrame) -> DataFrame:
    """Expand the `UNDECLARED` arrays into one column per name, null where a file lacks it."""
    distinct_names = records.select(explode("other_names")).distinct()
    names = sorted(name for (name,) in distinct_names.collect())
    values_by_name = map_from_arrays(*UNDECLARED)
    declared_columns = columns(columns_except(records, UNDECLARED))
    return records.select(
        *declared_columns, *[values_by_name[name].alias(name) for name in names]
    )


def extract_text_records(parsed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode accepted files into one row per record, with the named columns as strings."""
    arrays = [coalesce(_find_column(name)["cells"], array()) for name in names]
    records = parsed.where(is_ok()).select(
        inline(arrays_zip(*arrays, _record_placeholder_array()))
    )
    return records.toDF(*names, "_exists").drop("_exists")


def infer_column_types(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return `keep`, `column_name`, `n_filled` and `inferred_type` per accepted file and column."""
    ranks = transform("entry.cells", lambda cell: type_rank(_nullify_csv_marker(cell)))
    max_rank = coalesce(array_max("ranks"), lit(0))
    return (
        parsed.where(is_ok())
        .select(*keep, "layout", explode("columns").alias("entry"))
        .select(*keep, col("entry.name").alias("column_name"), ranks.alias("ranks"))
        .select(
            *keep,
            "column_name",
            size(array_remove("ranks", 0)).cast("bigint").alias("n_filled"),
            get(lit(list(INFERRED_TYPES)), max_rank).alias("inferred_type"),
        )
    )


def csv_header() -> Column:
    """Format a parsed file's normalised header as a CSV line."""
    return _csv_line(col("columns.name"))


def csv_body() -> Column:
    """Format a parsed file's records as CSV lines matching `csv_header`, or null if it has none."""

    def format_record(index: Column) -> Column:
        return _csv_line(transform("columns", lambda entry: get(entry["cells"], index)))

    indexes = sequence(lit(0), col("n_records").cast("int") - 1)
    return when(
        col("n_records") > 0, array_join(transform(indexes, format_record), "\n")
    )


def _csv_line(cells: Column) -> Column:
    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]|\A\s*\z'), quoted).otherwise(cell)

    # CSV readers skip empty lines, so a record with a single empty cell is written as "".
    line = array_join(transform(cells, quote_if_needed), ",", null_replacement="")
    return coalesce(nullif(line, lit("")), lit('""'))


def _open(file_path: str) -> BinaryIO:
    file_system, path = arrow_file_system(file_path)
    return file_system.open_input_stream(path, compression=None, buffer_size=1 << 18)


def _record_placeholder_array() -> Column:
    """Return one placeholder per record, so `arrays_zip` keeps records even if no columns match."""
    return array_repeat(lit(True), col("n_records").cast("int")).alias("_exists")


def _extra_cells(_: Column, record: Column) -> Column:
    return transform("_extra", lambda entry: get(entry["cells"], record))


def _find_column(name: str) -> Column:
    return get(
        F.filter("columns", lambda entry: entry["name"] == normalize_name(name)), 0
    )


def _nullify_csv_marker(cell: Column) -> Column:
    return when(col("layout") == "csv", marker_to_null(cell)).otherwise(cell)


def _typed_value(cell: Column, is_string: Column, field: StructField) -> Column:
    if field.dataType == LongType():
        # A JSON integer may use all 64 bits; the cast returns null for fractions and exponents.
        json_value = when(~is_string, cell.try_cast("bigint"))
    else:
        expects_string = not isinstance(field.dataType, NumericType)
        json_value = when(is_string == expects_string, cast_cell(cell, field.dataType))
    return when(col("layout") == "csv", cast_cell(cell, field.dataType)).otherwise(
        json_value
    )
