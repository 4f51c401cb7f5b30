"""Shared storage: checkpoints, run directories and small text files on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hoistway-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_run_dir(spark: SparkSession, job: str) -> str:
    """Create a temporary shared directory for a job with no output path.

    The directory is deleted when the application exits.
    """
    run_dir = join_path(get_shared_dir(spark), f"{job}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve(spark, run_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return run_dir


def join_path(base_dir: str, *parts: str) -> str:
    """Append `parts` to `base_dir`, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the scheme and working directory that Spark would use."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def arrow_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result, for use inside tasks."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"Input path does not exist: {path}")


def require_disjoint_paths(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if `output` could overwrite an input or later be read as one."""
    target = join_path(qualify_path(spark, output), "")
    for path in inputs:
        source = join_path(qualify_path(spark, path), "")
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"Output {output} overlaps input {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but previous Spark output, which a rerun may overwrite."""
    if not exists(spark, path):
        return
    for name in iter_dir_names(spark, path):
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise FileExistsError(
                f"Will not replace {path}: {name} was not written by Spark"
            )


def total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def iter_dir_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory. For a file, yield its own name."""
    file_system, hadoop_path = _resolve(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        yield entries.next().getPath().getName()


def file_length(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return None if status.isDirectory() else status.getLen()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory at `path` is rewritten."""
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    mtime = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{qualify_path(spark, path)} {summary.getFileCount()} {summary.getLength()} {mtime}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small string, such as a marker or a fitted model, to a single file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path via the JVM, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
