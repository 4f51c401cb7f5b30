"""Reports that run each corpus operator on a data directory with production settings.

A report is a function of `(spark, data_dir)`. The directory contains `documents`, `labels`, `pages`
and `embeddings` as Parquet. Tokenizer files are read from `tokenizer_dir`, which defaults to
`$TOKENIZER_DIR`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hoistway.llm.byte_bpe import ByteBpe
from hoistway.llm.grid_join import near_duplicate_vectors
from hoistway.llm.html_templates import extract_main_text
from hoistway.llm.minhash import MinHashSettings, near_duplicate_classes
from hoistway.llm.mixing import capped_source_weights, mix_sources
from hoistway.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from hoistway.llm.sharding import assign_shards
from hoistway.llm.token_files import read_token_store, write_token_store
from hoistway.llm.top_k import quantize, top_k_search
from hoistway.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hoistway.storage import checkpoint, join_path, file_length, create_run_dir

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXIC_THRESHOLD = 0.7
N_SHARDS = 24
RECORD_HEADER_BYTES = 8

_BYTES_PER_CORE = 32 << 20


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of both results."""
    codec = load_byte_codec(spark, tokenizer_dir)
    documents = read_text_table(spark, data_dir, "documents", ["doc_id", "text"])
    return codec.round_trip(documents).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, and count the matches of the three generic rules.

    The span of an assignment runs from the start of its name to the end of its value.
    """
    rules = [
        *(rule._replace(whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    scanned = find_secrets(
        read_text_table(spark, data_dir, "documents", ["doc_id", "text"]), rules=rules
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_secrets(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    quantized = vectors.withColumn("embedding", quantize("embedding", 64))
    return top_k_search(quantized.filter("vec_id % 20 = 0"), quantized, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    documents = read_text_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_toxicity(documents, toxicity_model(documents, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
        expr(
            "array_join(transform(passages, p -> concat(p.start, ':', p.end)), ',') AS spans"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(
        read_text_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents, weighting sources by row count and capping a dominant source."""
    documents = read_corpus_table(spark, data_dir, "documents", ["doc_id", "source"])
    return mix_sources(documents, capped_source_weights(documents))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards with equal row counts, stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(
        spark, data_dir, "documents", ["doc_id", "source", "text"]
    ).select(
        "doc_id",
        "source",
        (length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(checkpoint(records), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_text_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicate_classes(documents, MinHashSettings(threshold=0.85))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    vectors = read_corpus_table(
        spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]
    )
    return near_duplicate_vectors(vectors, 0.93, within="label")


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return their offsets and checksums."""
    store_dir = create_run_dir(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents", ["doc_id", "text"]),
        _tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE),
        store_dir,
        END_OF_DOCUMENT_ID,
    )
    stored_tokens = read_token_store(spark, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, cols: Sequence[str] = ("*",)
) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet")).select(*cols)


def read_text_table(
    spark: SparkSession, data_dir: str, name: str, cols: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a table with `read_corpus_table` for expensive per-text processing.

    A single small file is repartitioned to use all cores.
    """
    df = read_corpus_table(spark, data_dir, name, cols)
    n_cores = spark.sparkContext.defaultParallelism
    file_size = file_length(spark, join_path(data_dir, f"{name}.parquet"))
    return (
        df.repartition(n_cores)
        if file_size and file_size < n_cores * _BYTES_PER_CORE
        else df
    )


def load_byte_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.load(spark, _tokenizer_path(tokenizer_dir, BYTE_RANKS_FILE))


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, excluding the one-third holdout set."""
    labels = read_corpus_table(
        documents.sparkSession, data_dir, "labels", ["doc_id", "toxic"]
    )
    return fit_toxicity(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
