"""Tests for term and lemma frequencies, collocations and approximate frequent words."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hoistway.text import terms
from tests.support import assert_rows_equal


def test_plurals_are_normalized_only_when_singular_is_in_vocabulary(table):
    texts_df = table(
        "t string", "Doors, door's door 12 cars", "its it glass glas", None
    )
    result_df = terms.term_frequencies(texts_df, "t", table("word string", "IT"), top=4)
    single_occurrence_rows = [
        (word, rank, 1, 1 / 3)
        for rank, word in enumerate(["cars", "glas", "glass"], start=2)
    ]
    assert_rows_equal(result_df, [("door", 1, 3, 1.0), *single_occurrence_rows])


def test_lemmatization_is_not_transitive(table):
    lemmas_df = table(
        "form string, lemma string", ("laid", "lay"), ("lay", "lie"), ("was", "be")
    )
    texts_df = table("t string", "laid lay lie was")
    stop_words_df = table("word string", "be")
    result_df = terms.lemma_frequencies(texts_df, "t", stop_words_df, lemmas_df)
    assert_rows_equal(result_df, [("lie", 1, 2, 1.0), ("lay", 2, 1, 0.5)])


def test_bigrams_span_numbers_but_not_stop_words_or_documents(table):
    texts_df = table(
        "t string", *["fire, 3 crews", "crew", "pit the rope", "alone"] * 20
    )
    stop_words_df = table("word string", "the")
    assert_rows_equal(
        terms.collocations(texts_df, "t", stop_words_df).drop("score"),
        [("fire", "crew", 20)],
    )
    word_cloud_df = terms.cloud_weights(texts_df, "t", stop_words_df).select(
        "term", "n_occurrences"
    )
    assert_rows_equal(
        word_cloud_df,
        [(term, 20) for term in ("fire crew", "crew", "pit", "rope", "alone")],
    )


def test_approx_frequent_words_finds_heavy_hitters_in_large_vocabulary(table):
    rng = random.Random(3)
    tokens = [f"w{int(rng.paretovariate(0.15))}" for _ in range(300_000)]
    exact_counts = Counter(token for token in tokens if token != "w1")
    assert len(exact_counts) > 50_000
    texts_df = table(
        "t string", *[" ".join(tokens[start::100]) for start in range(100)], None
    )
    actual_rows = terms.approx_frequent_words(
        texts_df, "t", table("word string", "w1")
    ).collect()
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= 0.005 * total} <= {
        row.term for row in actual_rows
    }
    for row in actual_rows:
        assert row.n_tokens == total
        assert exact_counts[row.term] >= 0.003 * total
        assert abs(row.approx_occurrences - exact_counts[row.term]) <= 0.001 * total


def test_approx_frequent_words_is_empty_when_all_tokens_are_filtered(table):
    texts_df = table("t string", "the 12", None)
    assert (
        terms.approx_frequent_words(
            texts_df, "t", table("word string", "the")
        ).collect()
        == []
    )
