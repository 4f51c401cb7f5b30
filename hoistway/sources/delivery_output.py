"""Write accepted deliveries as CSV tables.

Files with the same normalised headers share a `table=<id>` partition. This compacts many small
deliveries into a few directories of large files, each readable as a single CSV table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

from hoistway.sources.deliveries import csv_body, csv_header, is_ok
from hoistway.sources.listing import list_files
from hoistway.storage import arrow_file_system, exists, require_replaceable

TABLE_FOLDER_PREFIX = "table="


def table_id(per_file: bool = False) -> Column:
    """Derive an accepted file's output table ID by hashing its header, or its path if `per_file`."""
    table_key = col("file_path") if per_file else csv_header()
    return when(is_ok(), concat(lit("t"), md5(table_key)))


def write_records(
    parsed: DataFrame, path: str, by: Sequence[str] = (), batch: int | None = None
) -> None:
    """Write the records of accepted files to `path`, partitioned by their `table` column.

    `by` lists additional partition columns that precede `table`. By default, all existing output
    is overwritten. Passing `batch` adds a partition level and preserves other batches.
    """
    spark = parsed.sparkSession
    require_replaceable(spark, path)
    partition_by = [*by, "table"] if batch is None else [*by, "batch", "table"]
    accepted = parsed.filter(is_ok() & (size("columns") > 0)).withColumn(
        "batch", lit(batch)
    )
    needs_header = col("opens_file")
    (
        accepted.withColumn(
            "opens_file", _is_first_in_task(to_json(struct(*partition_by)))
        )
        .filter(needs_header | (col("n_records") > 0))
        .select(
            *partition_by,
            needs_header,
            csv_header().alias("header"),
            csv_body().alias("body"),
        )
        .sortWithinPartitions(*partition_by, needs_header.desc())
        .select(
            *partition_by, concat_ws("\n", when(needs_header, col("header")), "body")
        )
        .write.partitionBy(*partition_by)
        .option("maxRecordsPerFile", 0)
        .option("partitionOverwriteMode", "static" if batch is None else "dynamic")
        .mode("overwrite")
        .text(path)
    )
    if exists(spark, path):
        _rename_parts_to_csv(spark, path, batch, levels=len(by) + 1)


def _is_first_in_task(key: Column) -> Column:
    """Flag the first row per key in each task. A task writes one file per partition directory."""

    @arrow_udf("boolean")
    def flag_first_occurrences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = set()
        for batch in batches:
            flags = []
            for value in batch.to_pylist():
                flags.append(value not in seen)
                seen.add(value)
            yield pa.array(flags, pa.bool_())

    return flag_first_occurrences.asNondeterministic()(key)


def _rename_parts_to_csv(
    spark: SparkSession, path: str, batch: int | None, levels: int
) -> None:
    """Rename part files from .txt to .csv.

    Only Spark's text writer can write tables with different column counts at once, and it uses
    the .txt extension.
    """

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file_system, part_path in map(
                arrow_file_system, files["file_path"].to_pylist()
            ):
                # A previous task attempt may already have renamed this file.
                with suppress(FileNotFoundError):
                    file_system.move(part_path, part_path.removesuffix("txt") + "csv")
        yield from ()

    name = substring_index("file_path", "/", -1)
    files = list_files(
        spark, path, name.startswith("batch=") & (name != f"batch={batch}"), levels
    )
    part_files = files.filter(name.like("part-%.txt"))
    part_files.mapInArrow(rename_files, "unused int").write.format("noop").mode(
        "append"
    ).save()
