"""Jobs that run the corpus operators on Parquet tables and write results under an output path."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from hoistway.llm import reports
from hoistway.llm.byte_bpe import ByteBpe
from hoistway.llm.grid_join import near_duplicate_vectors
from hoistway.llm.html_templates import infer_templates, extract_main_text
from hoistway.llm.minhash import MinHashSettings, drop_near_duplicates
from hoistway.llm.mixing import capped_source_weights, mix_sources
from hoistway.llm.secret_scan import find_secrets, redact_secrets
from hoistway.llm.sharding import assign_shards, write_shards
from hoistway.llm.token_files import write_token_store
from hoistway.llm.top_k import quantize, top_k_search
from hoistway.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from hoistway.sources.tables import write_table
from hoistway.storage import join_path, require_disjoint_paths, require_path


def run_extract(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write host templates to `<output>/templates` and extracted text to `<output>/articles`."""
    df = _read(spark, pages, output)
    templates = write_table(infer_templates(df), join_path(output, "templates"))
    return write_table(
        extract_main_text(df, templates).drop("html"), join_path(output, "articles")
    )


def run_score_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = reports.TOXIC_THRESHOLD,
) -> DataFrame:
    """Train on `labels` and write all scored documents to `<output>/scored`, partitioned by `toxic`.

    The model is saved to `<output>/toxicity_model.json`.
    """
    df = _read(spark, documents, output)
    model = fit_toxicity(df, _read(spark, labels, output))
    model.save(spark, join_path(output, "toxicity_model.json"))
    return _write_scored(df, model, output, threshold)


def run_apply_toxicity(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = reports.TOXIC_THRESHOLD,
) -> DataFrame:
    """Score further documents with the `model` file of `score-toxicity`, into `<output>/scored`."""
    df = _read(spark, documents, output)
    return _write_scored(df, ToxicityModel.load(spark, model), output, threshold)


def run_dedup(
    spark: SparkSession,
    documents: str,
    output: str,
    settings: MinHashSettings = MinHashSettings(),
) -> DataFrame:
    """Write one document per near-duplicate cluster to `<output>/distinct`."""
    deduplicated = drop_near_duplicates(_read(spark, documents, output), settings)
    return write_table(deduplicated, join_path(output, "distinct"))


def run_redact(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Write redacted documents to `<output>/redacted` and secret locations to `<output>/findings`."""
    df = _read(spark, documents, output)
    write_table(
        find_secrets(df).select("doc_id", inline("secrets")),
        join_path(output, "findings"),
    )
    length_col = "n_chars" if "n_chars" in df.columns else None
    return write_table(
        redact_secrets(df, length=length_col), join_path(output, "redacted")
    )


def run_mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Write the largest possible weighted mixture of the sources, in order, to `<output>/mixed`.

    `weights` is a JSON object such as '{"web": 3, "books": 1}'. By default all sources are kept
    in full, except that a dominant source is downsampled according to `capped_source_weights`.
    """
    df = _read(spark, documents, output)
    mixed = mix_sources(
        df, json.loads(weights) if weights else capped_source_weights(df), seed=seed
    )
    return write_table(
        mixed.filter("in_mix").orderBy("position"), join_path(output, "mixed")
    )


def run_shard(
    spark: SparkSession,
    documents: str,
    output: str,
    shards: int = reports.N_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write the documents to `<output>/shards`, preserving the overall mixture in each shard."""
    sharded = assign_shards(_read(spark, documents, output), shards, seed=seed)
    return write_shards(sharded, join_path(output, "shards"))


def run_encode(
    spark: SparkSession, documents: str, ranks: str, output: str
) -> DataFrame:
    """Write the documents to `<output>/encoded`, replacing text with byte-level BPE token ids."""
    encoded = ByteBpe.load(spark, ranks).encode(_read(spark, documents, output))
    return write_table(encoded.drop("text"), join_path(output, "encoded"))


def run_token_store(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = reports.END_OF_DOCUMENT_ID,
) -> None:
    """Write the documents' token ids to a new token store in `output`."""
    write_token_store(_read(spark, documents, output), tokenizer, output, end_id)


def run_search(
    spark: SparkSession,
    queries: str,
    vectors: str,
    output: str,
    k: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """Write each query's top `k` vectors by quantized inner product to `<output>/nearest`."""
    quantized_inputs = [
        _read(spark, path, output).withColumn("embedding", quantize("embedding", scale))
        for path in (queries, vectors)
    ]
    return write_table(top_k_search(*quantized_inputs, k), join_path(output, "nearest"))


def run_dedup_vectors(
    spark: SparkSession,
    vectors: str,
    output: str,
    threshold: float = 0.93,
    within: str | None = None,
) -> DataFrame:
    """Write each vector's near-duplicate cluster, by cosine similarity, to `<output>/classes`."""
    clusters = near_duplicate_vectors(
        _read(spark, vectors, output), threshold, within=within
    )
    return write_table(clusters, join_path(output, "classes"))


def _read(spark: SparkSession, path: str, output: str) -> DataFrame:
    require_path(spark, path)
    require_disjoint_paths(spark, output, path)
    return spark.read.parquet(path)


def _write_scored(
    df: DataFrame, model: ToxicityModel, output: str, threshold: float
) -> DataFrame:
    scored = score_toxicity(df, model).withColumn("toxic", col("score") >= threshold)
    return write_table(scored, join_path(output, "scored"), partition_by=["toxic"])


JOBS = {
    "extract": run_extract,
    "score-toxicity": run_score_toxicity,
    "apply-toxicity": run_apply_toxicity,
    "dedup": run_dedup,
    "redact": run_redact,
    "mix": run_mix,
    "shard": run_shard,
    "encode": run_encode,
    "token-store": run_token_store,
    "search": run_search,
    "dedup-vectors": run_dedup_vectors,
}

_REPORTS = (
    reports.page_texts,
    reports.toxicity_scores,
    reports.near_duplicate_documents,
    reports.document_secrets,
    reports.source_schedule,
    reports.document_shards,
    reports.token_round_trip,
    reports.stored_token_digests,
    reports.nearest_vectors,
    reports.near_duplicate_embeddings,
)

REPORTS = {report.__name__: report for report in _REPORTS}
