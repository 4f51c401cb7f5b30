"""Five-stage pipeline that turns raw documents into a source-mixed stream of token IDs.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. Every stage except
the last preserves the columns of `docs`, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from hoistway.llm.minhash import drop_near_duplicates
from hoistway.llm.mixing import capped_source_weights, mix_sources
from hoistway.llm.reports import (
    TOXIC_THRESHOLD,
    load_byte_codec,
    read_text_table,
    toxicity_model,
)
from hoistway.llm.rows import content_hash, pack_row, unpack_row
from hoistway.llm.secret_scan import redact_secrets
from hoistway.llm.tasks import text_or_empty
from hoistway.llm.toxicity import drop_toxic
from hoistway.sources.tables import write_table
from hoistway.storage import join_path, create_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents scored as toxic by a model trained on the labels in `sf_dir`.

    Null and empty texts get the lowest score. No rows are dropped unless both label classes exist.
    """
    return drop_toxic(docs, toxicity_model(docs, sf_dir), TOXIC_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping each cluster's lowest ID.

    Documents with no words or a null ID are always kept. Rows sharing an ID are reduced to one.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. Keeps all rows; those without secrets are unchanged."""
    return redact_secrets(docs, length="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample so that no single source dominates, and return the rows in stream order.

    Only the largest source can be downsampled, to about a quarter of the input but never below the
    second-largest or mean source size. Null counts as a source; duplicate rows count separately.
    """
    packed_df = pack_row(
        docs, source=col("source"), doc_id=col("doc_id"), content=content_hash(docs)
    )
    mixed_df = mix_sources(packed_df, capped_source_weights(docs))
    return unpack_row(mixed_df.filter("in_mix").orderBy("position"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, then decode it to verify that the round trip is lossless.

    Returns doc_id, source, ids, n_tokens and round_trip_ok. Null or empty text yields no tokens.
    """
    codec = load_byte_codec(spark)
    texts_df = docs.select("doc_id", "source", text_or_empty("text").alias("text"))
    return codec.round_trip(texts_df).select(
        "doc_id",
        "source",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == col("text").cast("binary")).alias("round_trip_ok"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each stage's result is written as Parquet under `output` (a new shared directory by default)
    and read back as the input to the next stage.
    """
    output_dir = output or create_run_dir(spark, "corpus-pipeline")
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), join_path(output_dir, name))
    return docs
