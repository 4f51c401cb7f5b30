"""Term, phrase and lemma frequency tables for word clouds.

Words are counted first; stop word removal, lemmatization and plural merging then run on the
aggregated counts. Those steps therefore scale with vocabulary size rather than corpus size.

`stop_words` is a table with a `word` column; `lemmas` maps each unique `form` to its `lemma`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    concat_ws,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    log,
    size,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from hoistway.functions.strings import lower_case
from hoistway.functions.tokens import singular, words
from hoistway.operators.joins import flag_membership_inline, lookup
from hoistway.operators.ordering import head
from hoistway.storage import checkpoint

CLOUD_SIZE = 200
PHRASE_THRESHOLD = 30.0

_MIN_PROBABILITY = 1e-10

# A frequent-items sketch of this size has a count error below 0.03% of all tokens.
_SKETCH_ITEMS = 10_000
_SKETCH_MERGE_TASKS = 256


def term_frequencies(
    df: DataFrame, text_col: str, stop_words: DataFrame, top: int = CLOUD_SIZE
) -> DataFrame:
    """Return the `top` most frequent terms as `term`, `term_rank`, `n_occurrences` and `weight`.

    `weight` is relative to the most frequent term. A plural is merged into its singular form if
    that form occurs anywhere in the corpus.
    """
    return _top_terms(
        _merge_plurals(_remove_stop_words(_word_counts(df, text_col), stop_words)), top
    )


def lemma_frequencies(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    lemmas: DataFrame,
    top: int = CLOUD_SIZE,
) -> DataFrame:
    """Return `term_frequencies` after lemmatizing each word with a single dictionary lookup."""
    lemma_counts = (
        _word_counts(df, text_col)
        .join(lemmas.select(F.col("form").alias("word"), "lemma"), "word", "left")
        .select(coalesce("lemma", "word").alias("word"), "n")
    )
    return _top_terms(_merge_plurals(_remove_stop_words(lemma_counts, stop_words)), top)


def collocations(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return bigrams whose log-likelihood ratio (Dunning, 1993) exceeds `threshold`.

    The output has `first_term`, `second_term`, `n_pairs` and `score`. Bigrams never span documents.
    """
    return _terms_and_phrases(df, text_col, stop_words, threshold)[1]


def cloud_weights(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    top: int = CLOUD_SIZE,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return `term_frequencies` including collocations, which are flagged by `is_phrase`.

    Each collocation's count is subtracted from the counts of its two words.
    """
    terms, phrases = _terms_and_phrases(df, text_col, stop_words, threshold)

    def make_count_struct(term: Column, is_phrase: bool, count: Column) -> Column:
        return struct(
            term.alias("term"), lit(is_phrase).alias("is_phrase"), count.alias("n")
        )

    first_term = F.col("first_term")
    second_term = F.col("second_term")
    n_pairs = F.col("n_pairs")
    count_adjustments = array(
        make_count_struct(concat_ws(" ", first_term, second_term), True, n_pairs),
        make_count_struct(first_term, False, -n_pairs),
        make_count_struct(second_term, False, -n_pairs),
    )
    adjusted_counts = (
        terms.withColumn("is_phrase", lit(False))
        .unionByName(phrases.select(inline(count_adjustments)))
        .groupBy("term", "is_phrase")
        .agg(F.sum("n").alias("n"))
    )
    return _top_terms(adjusted_counts.filter(F.col("n") > 0), top)


def approx_frequent_words(
    df: DataFrame, text_col: str, stop_words: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Find words that make up at least roughly `min_share` of all tokens, using fixed-size sketches.

    The output has `term`, `approx_occurrences` and the exact `n_tokens`. The corpus is scanned once
    and only sketches are shuffled. They are merged in two stages so that no single task merges them
    all. Plurals are not merged.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.001 to 1, not {min_share}")
    tokens = _remove_stop_words(
        df.select(explode(words(text_col)).alias("word")), stop_words
    )
    sketches = tokens.groupBy(
        (spark_partition_id() % _SKETCH_MERGE_TASKS).alias("lane")
    ).agg(
        expr(f"approx_top_k_accumulate(word, {_SKETCH_ITEMS})").alias("sketch"),
        F.count("*").alias("n_tokens"),
    )
    # Group by an always-true key so that an empty corpus returns no rows. A global aggregate
    # would fail on the missing sketch.
    merged = sketches.groupBy(F.col("lane") >= 0).agg(
        expr(f"approx_top_k_combine(sketch, {_SKETCH_ITEMS})").alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    candidates = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return merged.select(
        inline(candidates).alias("term", "approx_occurrences"), "n_tokens"
    ).filter(F.col("approx_occurrences") >= min_share * F.col("n_tokens"))


def _word_counts(df: DataFrame, text_col: str) -> DataFrame:
    tokens = df.select(explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("n"))


def _remove_stop_words(
    df: DataFrame, stop_words: DataFrame, col: str = "word"
) -> DataFrame:
    flagged = flag_membership_inline(
        df, stop_words.select(lower_case("word").alias(col)), col, "_stop"
    )
    return flagged.filter(~F.col("_stop")).drop("_stop")


def _merge_plurals(counts: DataFrame) -> DataFrame:
    """Sum the counts of singular and plural forms.

    Each group contains at most a singular and its plural; the shorter form becomes the term.
    """
    return (
        counts.groupBy(singular("word"))
        .agg(F.min("word").alias("term"), F.sum("n").alias("n"))
        .select("term", "n")
    )


def _top_terms(terms: DataFrame, top: int) -> DataFrame:
    sort_order = [desc("n"), F.col("term").asc_nulls_last()]
    return head(terms, top, sort_order, position="_place").select(
        *terms.drop("n").columns,
        (F.col("_place") + 1).cast("int").alias("term_rank"),
        F.col("n").alias("n_occurrences"),
        (F.col("n") / first("n").over(Window.orderBy(*sort_order))).alias("weight"),
    )


def _terms_and_phrases(
    df: DataFrame, text_col: str, stop_words: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Compute term counts and collocations from a single pass that counts bigrams."""
    tokens = F.col("tokens")
    bigrams = arrays_zip(tokens, F.slice(tokens, 2, size(tokens)))
    bigram_counts = (
        df.select(words(text_col).alias("tokens"))
        .select(inline(bigrams).alias("word", "successor"))
        .groupBy("word", "successor")
        .agg(F.count("*").alias("n"))
    )
    bigram_counts = checkpoint(_remove_stop_words(bigram_counts, stop_words))
    terms = _merge_plurals(bigram_counts.groupBy("word").agg(F.sum("n").alias("n")))
    pairs = checkpoint(
        _remove_stop_words(
            bigram_counts.filter(F.col("successor").isNotNull()),
            stop_words,
            "successor",
        )
        .groupBy(
            singular("word").alias("first_stem"),
            singular("successor").alias("second_stem"),
        )
        .agg(F.sum("n").alias("n_pairs"))
    )
    for side in ("first", "second"):
        stem_counts = terms.select(singular("term"), "term", "n")
        pairs = lookup(
            pairs,
            stem_counts.toDF(f"{side}_stem", f"{side}_term", side),
            f"{side}_stem",
        )

    n_terms = bigram_counts.agg(F.sum("n")).scalar()
    score = _log_likelihood_ratio(
        F.col("n_pairs"), F.col("first"), F.col("second"), F.col("n_terms")
    )
    scored = pairs.withColumn("n_terms", n_terms).select(
        "first_term", "second_term", "n_pairs", score.alias("score")
    )
    return terms, scored.filter(F.col("score") > threshold)


def _log_likelihood_ratio(
    n_pairs: Column, n_first: Column, n_second: Column, total: Column
) -> Column:
    """Compute the log-likelihood ratio of a bigram.

    Compares separate rates for the second term (after the first term, and elsewhere) with a
    single pooled rate.
    """

    def log_likelihood(successes: Column, trials: Column, rate: Column) -> Column:
        floor = lit(_MIN_PROBABILITY)
        failures = trials - successes
        return successes * log(greatest(rate, floor)) + failures * log(
            greatest(1 - rate, floor)
        )

    def log_likelihood_gain(successes: Column, trials: Column) -> Column:
        observed_rate = try_divide(successes, trials)
        pooled_rate = n_second / total
        return log_likelihood(successes, trials, observed_rate) - log_likelihood(
            successes, trials, pooled_rate
        )

    ratio = 2 * (
        log_likelihood_gain(n_pairs, n_first)
        + log_likelihood_gain(n_second - n_pairs, total - n_first)
    )
    return when((n_first == total) | (n_second == total), 0.0).otherwise(ratio)
