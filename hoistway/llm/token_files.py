"""Storage for a tokenized corpus in document order, with random access to every token.

A token store is a directory containing `codes`, the data files in `direct_codes` format, and
`manifest`, a Parquet table of their names, lengths and start offsets. Each task attempt writes
uniquely named files, and only the attempt that Spark accepts is recorded in the manifest, which is
written last. Executor loss and speculative execution can therefore leave orphan files, but cannot
corrupt the store. Tasks access the files through Arrow's file systems.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from hoistway.functions.names import column
from hoistway.llm.direct_codes import TOKEN_ID, DacFileReader, encode_file
from hoistway.llm.rows import pack_row, unpack_row
from hoistway.llm.tasks import map_column, cache_per_worker, iter_slices, text_or_empty
from hoistway.llm.word_encoder import WordEncoder
from hoistway.operators.ordering import add_running_total
from hoistway.storage import (
    arrow_file_system,
    checkpoint,
    join_path,
    exists,
    qualify_path,
    read_text,
    require_path,
)

_STRIDE = 1 << 20


def write_token_store(
    df: DataFrame,
    tokenizer_path: str,
    store_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending order of `key`.

    `tokenizer_path` points to a `tokenizers` JSON file. No special tokens, truncation or padding
    are applied. A file is closed once it holds at least `file_tokens` tokens, and documents are
    never split across files. A null or empty text is stored as just `end_id`. Null keys sort first;
    rows with duplicate keys are all stored, ordered by text hash. Empty input produces an empty
    store. Other columns are ignored. `store_path` must not already contain a completed store.
    """
    spark = df.sparkSession
    require_path(spark, tokenizer_path)
    if exists(spark, join_path(store_path, "manifest")):
        raise FileExistsError(f"{store_path} holds a token store already")
    get_encoder = cache_per_worker(spark, WordEncoder, read_text(spark, tokenizer_path))
    codes_path = qualify_path(spark, join_path(store_path, "codes"))
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id, token_bytes + end_bytes)
            for batch in batches
            for chunk in iter_slices(batch)
            for doc_id, token_bytes in zip(
                chunk["id"].to_pylist(), get_encoder().encode(chunk["text"])
            )
        )
        for file_documents in _batch_documents_by_file(documents, file_tokens):
            yield pa.RecordBatch.from_pylist([_write_file(codes_path, file_documents)])

    texts_df = df.select(
        column(key).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    files_df = texts_df.orderBy("id", xxhash64("text")).mapInArrow(
        write_files, "file string, n_documents bigint, n_tokens bigint"
    )
    ordered_df = checkpoint(files_df.withColumn("place", monotonically_increasing_id()))
    manifest_df = add_running_total(ordered_df, "place", "n_tokens", "end").selectExpr(
        "file", "end - n_tokens AS start", "n_tokens", "n_documents"
    )
    manifest_df.write.parquet(join_path(store_path, "manifest"))


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (global token offset), n_tokens and ids.

    `ids` is binary, four little-endian bytes per token, so a training loader can map it to an array.
    """
    open_file = _make_file_opener(spark, store_path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(entry["file"]) as file:
                reader = DacFileReader(file)
                doc_ids, offsets = reader.documents()
                token_ids = reader.tokens(0, reader.n_tokens)
            documents = {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [
                    token_ids[start:end].tobytes() for start, end in pairwise(offsets)
                ],
            }
            yield from iter_slices(pa.record_batch(documents))

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest_df = spark.read.parquet(join_path(store_path, "manifest")).repartition(
        n_partitions, "start"
    )
    return manifest_df.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def tokens_at(
    df: DataFrame, store_path: str, position: str = "position", out: str = "token_id"
) -> DataFrame:
    """Add column `out` with the token id at each row's position, decoding only those tokens.

    The result is null for a null or out-of-range position. All rows and columns are preserved,
    except that an existing `out` column is replaced.
    """
    open_file = _make_file_opener(df.sparkSession, store_path)

    def look_up_tokens(locations: pa.StructArray) -> list[int | None]:
        token_ids = []
        for file_name, group in groupby(
            locations.to_pylist(), lambda location: location["file"]
        ):
            if file_name is None:
                token_ids += [None for _ in group]
                continue
            with open_file(file_name) as file:
                reader = DacFileReader(file)
                token_ids += [
                    reader.tokens(location["at"], location["at"] + 1).item()
                    for location in group
                ]
        return token_ids

    # Bin files and positions by stride to turn the range join into an equi-join.
    strides_expr = (
        f"sequence(start div {_STRIDE}, (start + n_tokens - 1) div {_STRIDE})"
    )
    files_df = df.sparkSession.read.parquet(
        join_path(store_path, "manifest")
    ).selectExpr("file", "start", "n_tokens", f"explode({strides_expr}) AS stride")
    join_condition = f"position div {_STRIDE} = stride AND position - start BETWEEN 0 AND n_tokens - 1"
    positions_df = pack_row(df, position=column(position).cast("bigint"))
    joined_df = positions_df.join(
        files_df, expr(join_condition), "left"
    ).sortWithinPartitions("position")
    token_id_col = map_column(
        expr("struct(file, position - start AS at)"), look_up_tokens, pa.int64()
    )
    return unpack_row(joined_df, **{out: token_id_col})


def _batch_documents_by_file(
    documents: Iterable[tuple], file_tokens: int
) -> Iterator[list[tuple]]:
    batch, n_tokens = [], 0
    for doc_id, token_bytes in documents:
        batch.append((doc_id, token_bytes))
        n_tokens += len(token_bytes) // TOKEN_ID.itemsize
        if n_tokens >= file_tokens:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _write_file(codes_path: str, documents: list[tuple]) -> dict:
    doc_ids, encoded_docs = zip(*documents)
    token_ids = np.frombuffer(b"".join(encoded_docs), TOKEN_ID)
    lengths = [len(token_bytes) // TOKEN_ID.itemsize for token_bytes in encoded_docs]
    file_system, directory = arrow_file_system(codes_path)
    file_system.create_dir(directory)
    file_name = f"from-{doc_ids[0] or 0:020d}-{uuid.uuid4().hex}.dac"
    with file_system.open_output_stream(join_path(directory, file_name)) as stream:
        stream.writelines(encode_file(doc_ids, lengths, token_ids))
    return {"file": file_name, "n_documents": len(doc_ids), "n_tokens": len(token_ids)}


def _make_file_opener(
    spark: SparkSession, store_path: str
) -> Callable[[str], pa.NativeFile]:
    codes_path = qualify_path(spark, join_path(store_path, "codes"))

    def open_file(file_name: str) -> pa.NativeFile:
        file_system, directory = arrow_file_system(codes_path)
        return file_system.open_input_file(join_path(directory, file_name))

    return open_file
