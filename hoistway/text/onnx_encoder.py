"""Sentence embeddings from a saved transformer, run with ONNX Runtime inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from hoistway.arrays import from_matrix
from hoistway.functions.names import column
from hoistway.operators.skew import round_up_to_core_multiple
from hoistway.storage import join_path, require_path, total_bytes
from hoistway.text.embeddings import DIMENSIONS, MAX_TOKENS, attach_vectors

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"


@dataclass(frozen=True)
class OnnxEncoder:
    """Text encoder that mean-pools a transformer's last hidden states, excluding padding.

    `folder` contains `model.onnx` and `tokenizer.json`, as exported for BERT-style encoders. The
    model takes `input_ids`, and optionally `attention_mask` and `token_type_ids`; its first output
    is one vector per token. Both files are broadcast after a size check, so executors need the
    `onnxruntime` and `tokenizers` packages but no access to the directory.
    """

    folder: str
    dimensions: int = DIMENSIONS
    max_tokens: int = MAX_TOKENS
    batch_size: int = 32
    max_file_bytes: int = 1 << 29

    @property
    def keeps_order(self) -> bool:
        return False

    def embed(self, df: DataFrame, text_col: str) -> DataFrame:
        """Embed each distinct text once and join back; inference costs far more than a shuffle."""
        spark = df.sparkSession
        broadcast_files = spark.sparkContext.broadcast(
            (self._read(spark, MODEL_FILE), self._read(spark, TOKENIZER_FILE))
        )

        @arrow_udf("n_tokens bigint, embedding array<float>")
        def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self._load(*broadcast_files.value), batches)

        input_df = df.withColumn("_text", coalesce(column(text_col), lit("")))
        # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
        n_partitions = round_up_to_core_multiple(spark, df.rdd.getNumPartitions())
        texts_df = (
            input_df.select("_text")
            .distinct()
            .repartition(n_partitions, xxhash64("_text"))
        )
        vectors_df = texts_df.withColumn("_pooled", infer("_text")).select(
            "_text", "_pooled.*"
        )
        return attach_vectors(input_df, vectors_df, "_text").drop("_text")

    def _read(self, spark: SparkSession, name: str) -> bytes:
        path = join_path(self.folder, name)
        require_path(spark, path)
        size = total_bytes(spark, path)
        if not 0 < size <= self.max_file_bytes:
            raise ValueError(
                f"{path} has {size} bytes; expected 1 to {self.max_file_bytes}"
            )
        return bytes(spark.read.format("binaryFile").load(path).first().content)

    def _load(
        self, model: bytes, tokenizer_json: bytes
    ) -> Callable[[pa.Array], pa.Array]:
        """Load the model once per task. The runtime packages are optional, so import lazily."""
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(model, options, ["CPUExecutionProvider"])
        input_names = [entry.name for entry in session.get_inputs()]

        def embed_batch(sequences: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(ids) for ids in sequences])[:, None]
            mask = np.arange(max(lengths.max(), 1)) < lengths
            ids = np.zeros(mask.shape, dtype=np.int64)
            ids[mask] = np.concatenate(sequences)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            states = session.run(None, {name: inputs[name] for name in input_names})[0]
            if states.shape != (*ids.shape, self.dimensions):
                raise ValueError(
                    f"Expected {self.dimensions} values a token, not {states.shape}"
                )
            return np.where(mask[:, :, None], states, 0).sum(axis=1) / np.maximum(
                lengths, 1
            )

        def encode(texts: pa.Array) -> pa.Array:
            sequences = [tokenizer.encode(text).ids for text in texts.to_pylist()]
            lengths = np.array([len(ids) for ids in sequences], dtype=np.int64)
            embeddings = np.zeros((len(sequences), self.dimensions), dtype=np.float32)
            # Batch sequences of similar length together to minimise padding.
            sorted_indices = np.argsort(lengths, kind="stable")
            for start in range(0, len(sorted_indices), self.batch_size):
                batch_indices = sorted_indices[start : start + self.batch_size]
                embeddings[batch_indices] = embed_batch(
                    [sequences[i] for i in batch_indices]
                )
            return pa.StructArray.from_arrays(
                [pa.array(lengths), from_matrix(embeddings)], ["n_tokens", "embedding"]
            )

        return encode
