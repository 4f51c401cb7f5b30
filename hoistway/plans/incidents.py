"""Clean and aggregate incident narratives, and compute term frequencies and collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoistway.functions.strings import upper_and_remove
from hoistway.operators.aggregates import concat_text, concat_text_parts
from hoistway.operators.bounds import create_small_df
from hoistway.operators.skew import ensure_min_parallelism
from hoistway.schemas import DEVICE, NARRATIVE
from hoistway.sources.tables import read_table
from hoistway.text.terms import (
    cloud_weights,
    collocations,
    approx_frequent_words,
    lemma_frequencies,
    term_frequencies,
)

# These words appear in nearly every report, so they carry no signal.
DOMAIN_STOP_WORDS = ("elevator", "elevators")


def cleaned_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the narratives and remove 'ELEVATOR', which appears in nearly all of them."""
    narrative = upper_and_remove(NARRATIVE, "ELEVATOR").alias("narrative")
    return read_table(spark, data_dir, "incidents").select(
        "incidentnumber", DEVICE, narrative
    )


def device_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each device's narratives into one document, ordered by incident number."""
    incidents = read_table(spark, data_dir, "incidents")
    documents = concat_text(incidents, DEVICE, NARRATIVE, ["incidentnumber"])
    return documents.toDF(DEVICE, "n_narratives", "narratives")


def device_narrative_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `device_narratives` in zero-indexed chunks of about 1 MiB to support any length."""
    incidents = read_table(spark, data_dir, "incidents")
    parts = concat_text_parts(incidents, DEVICE, NARRATIVE, ["incidentnumber"])
    return parts.toDF(DEVICE, "part", "n_narratives", "narratives")


def incident_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent terms in the narratives, weighted for a word cloud."""
    return term_frequencies(*_load_corpus(spark, data_dir))


def incident_lemma_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent lemmas in the narratives."""
    return lemma_frequencies(
        *_load_corpus(spark, data_dir), read_table(spark, data_dir, "lemma_forms")
    )


def incident_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams in the narratives whose words are significantly associated."""
    return collocations(*_load_corpus(spark, data_dir))


def incident_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 word cloud entries, deducting collocation counts from their unigrams."""
    return cloud_weights(*_load_corpus(spark, data_dir))


def approx_incident_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a frequency sketch to find words that make up about 0.4% or more of the narratives."""
    return approx_frequent_words(*_load_corpus(spark, data_dir))


def _load_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, DataFrame]:
    """Return the narratives, their column name, and the combined dataset and domain stop words."""
    narratives = ensure_min_parallelism(
        read_table(spark, data_dir, "incidents").select(NARRATIVE)
    )
    domain_stop_words = create_small_df(
        spark, [(word,) for word in DOMAIN_STOP_WORDS], "word string"
    )
    return (
        narratives,
        NARRATIVE,
        read_table(spark, data_dir, "stop_words").unionByName(domain_stop_words),
    )
