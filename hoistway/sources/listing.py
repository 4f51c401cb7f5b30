"""Distributed file listing that keeps paths in a DataFrame rather than on a single node."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hoistway.operators.bounds import create_small_df
from hoistway.storage import arrow_file_system, file_length, qualify_path, require_path

_ENTRY_SCHEMA = "file_path string, length bigint"
_ENTRIES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession, path: str, skip: Column | None = None, levels: int = 2
) -> DataFrame:
    """List `file_path` and `length` for all files at or under `path`, even hidden or empty ones.

    Directories in the first `levels` levels are distributed across tasks, which list them
    recursively. `skip` is an optional predicate on `file_path` that excludes entries at those
    levels. Tasks access storage through Arrow file systems.
    """
    require_path(spark, path)
    length = file_length(spark, path)
    entries_df = create_small_df(
        spark, [(qualify_path(spark, path), length)], _ENTRY_SCHEMA
    )
    if length is not None:
        return entries_df
    for _ in range(levels):
        entries_df = entries_df.mapInArrow(
            partial(_expand_directories, recursive=False), _ENTRY_SCHEMA
        )
        if skip is not None:
            entries_df = entries_df.filter(~skip)
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, col("file_path")
        )
    return entries_df.mapInArrow(
        partial(_expand_directories, recursive=True), _ENTRY_SCHEMA
    )


def _expand_directories(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each directory (null `length`) with its entries and pass files through unchanged."""
    for batch in batches:
        yield batch.filter(batch["length"].is_valid())
        for directory in (
            batch["file_path"].filter(batch["length"].is_null()).to_pylist()
        ):
            file_system, fs_path = arrow_file_system(directory)
            file_infos = file_system.get_file_info(
                FileSelector(fs_path, recursive=recursive)
            )
            entries = [
                {
                    "file_path": directory + entry.path.removeprefix(fs_path),
                    "length": (
                        None if entry.type == FileType.Directory else entry.size or 0
                    ),
                }
                for entry in file_infos
                if not (recursive and entry.type == FileType.Directory)
            ]
            for start in range(0, len(entries), _ENTRIES_PER_BATCH):
                chunk = entries[start : start + _ENTRIES_PER_BATCH]
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)
