"""Read and write single CSV tables with Spark's built-in CSV data source.

For directories of files with different headers, see `deliveries`.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hoistway.functions.names import column, columns, quote
from hoistway.functions.values import (
    INFERRED_TYPES,
    marker_to_null,
    parse_decimal,
    parse_integer,
    type_rank,
)
from hoistway.operators.columns import require_columns
from hoistway.session import session_settings
from hoistway.storage import require_path, require_replaceable

# Escape quotes by doubling them and preserve whitespace. Spark's defaults use backslash escapes,
# trim values and drop a NUL character that precedes a quote.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV is not splittable, so each output file must be small enough for one task to read.
_MAX_RECORDS_PER_FILE = 1_000_000

# Higher compression levels are several times slower and save little space on numeric data.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Settings are session-wide, so a thread must not restore them while another still needs them.
_LEVEL_COLUMNS_LOCK = threading.RLock()


@contextmanager
def level_columns(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to build and write tables with one column per category level.

    These columns may differ only by case, like 'Passed' and 'PASSED'. With dozens of them,
    whole-stage codegen can also emit methods over 8000 bytes, which the JVM will not JIT-compile.
    """
    settings = {
        "spark.sql.caseSensitive": "true",
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    with _LEVEL_COLUMNS_LOCK, session_settings(spark, settings):
        yield


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write a directory of UTF-8 CSV files with headers, overwriting any existing table.

    Null and NaN are written as empty cells, and empty strings as "". If `df` is sorted, file name
    order preserves that sort. With `gzip`, the files are compressed and end in `.csv.gz`.
    """
    require_replaceable(df.sparkSession, path)
    writer = df.selectExpr(*map(_nan_as_null, df.schema)).write.options(
        **_GZIP if gzip else {}
    )
    writer.options(
        **_DIALECT, header=True, lineSep="\n", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    ).csv(path, mode="overwrite")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output losslessly, keeping 'N/A' and empty strings distinct from null."""
    # Spark also reads a quoted empty cell as null unless nullValue is a sentinel not in the data.
    return spark.read.options(
        **_DIALECT,
        header=True,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    ).csv(path, schema=schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or a directory of files sharing a header. Markers like N/A become null.

    Columns in `schema` are required and matched regardless of header case, spacing and order.
    Values that cannot be cast become null. Without a schema, types are inferred from all rows.
    Short records are padded; a record longer than the header fails the job. Pass
    `multiline=False` for files without quoted line breaks so Spark can split them across tasks.
    """
    return apply_schema(
        nullify_missing_markers(read_cells(spark, path, multiline=multiline)),
        schema,
        path,
    )


def read_cells(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read a source CSV file as string columns, keeping its original headers."""
    require_path(spark, path)
    reader = spark.read.options(
        **_DIALECT, header=True, multiLine=multiline, columnPruning=False
    )
    header = reader.csv(path).schema
    overflow_schema = ", ".join(
        f"cell_{index} string" for index in range(len(header) + 1)
    )
    overflow_cell = from_csv("_misfit", overflow_schema, _DIALECT)[
        f"cell_{len(header)}"
    ]
    error_message = concat(
        lit(f"{path} has a record longer than its header: "), "_misfit"
    )
    return (
        reader.options(enforceSchema=False, columnNameOfCorruptRecord="_misfit")
        .csv(path, schema=StructType(list(header)).add("_misfit", StringType()))
        .filter(
            when(overflow_cell.isNotNull(), raise_error(error_message)).otherwise(True)
        )
        .drop("_misfit")
    )


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace empty strings and missing-value markers such as N/A with null in string columns."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns({name: marker_to_null(name) for name in string_columns})


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double or string) for each string column in one scan."""
    unpivoted = df.select(
        posexplode(array(*columns(df.columns))).alias("place", "cell")
    )
    ranks = dict(unpivoted.groupBy("place").agg(F.max(type_rank("cell"))).collect())
    types = [StringType(), *map(DataType.fromDDL, INFERRED_TYPES[1:])]
    return StructType(
        [
            StructField(name, types[ranks.get(index, 0)])
            for index, name in enumerate(df.columns)
        ]
    )


def apply_schema(
    df: DataFrame, schema: StructType | None, source: str, keep_undeclared: bool = False
) -> DataFrame:
    """Select and cast the string columns named in `schema`, inferring the schema if it is None.

    With `keep_undeclared`, columns not in `schema` are appended as strings.
    """
    if schema is None:
        schema = infer_schema(df)
    else:
        df = require_columns(df, schema.names, source, keep_undeclared)
    casts = [
        cast_cell(column(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return df.select(*casts, *columns(df.columns[len(schema) :]))


def cast_cell(text: Column, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for invalid values."""
    if data_type == LongType():
        return parse_integer(text)
    if data_type == DoubleType():
        return parse_decimal(text)
    return text.try_cast(data_type)


def _nan_as_null(field: StructField) -> str:
    name = quote(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"if(isnan({name}), NULL, {name}) AS {name}"
    return name
