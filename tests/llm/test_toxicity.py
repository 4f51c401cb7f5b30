"""Tests for maximal scoring segments and toxic passage detection in unseen text."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.llm.jobs import run_apply_toxicity
from hoistway.llm.reports import toxicity_scores
from hoistway.llm.segments import maximal_segments
from hoistway.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    token_forms,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tests.support import assert_rows_equal

# These insults are made up for the test.
TOXIC_WORDS = ["grobnik", "snarfle", "blëtch"]
DOCUMENTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


def find_maximal_segments_brute_force(scores, start, end):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    score, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0,) * 4
    )
    if score <= 0:
        return []
    return [
        *find_maximal_segments_brute_force(scores, start, i),
        (i, j, score),
        *find_maximal_segments_brute_force(scores, j, end),
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(
        np.array(scores, float)
    ) == find_maximal_segments_brute_force(scores, 0, len(scores))


def example(seed):
    words = generate_words(seed, 80, vocabulary=300)
    rng = random.Random(seed)
    for _ in range(3 if seed % 5 == 0 else 0):
        words.insert(rng.randrange(80), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    documents = [(i, example(i)) for i in range(200)] + [
        (0, example(0)),
        (200, None),
        (None, "x"),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 0),
        (1, None),
        (200, 0),
        (None, 1),
    ]
    return fit_toxicity(
        spark.createDataFrame(documents, DOCUMENTS),
        spark.createDataFrame(labels, LABELS),
    )


def test_lexicon_marks_only_toxic_tokens_and_their_stems(model):
    assert token_forms("blëtch") == ["blët*", "blëtc*", "blëtch*", "blëtch"]
    assert set(model.lexicon.marked) == {
        form for word in TOXIC_WORDS for form in token_forms(word)
    }
    assert model.lexicon.other < 0


def test_unseen_inflections_fall_back_to_stem_scores(table, model):
    df = table(
        "text string", f"Grobniks, snarfling! {example(1)}", f"Gro snail {example(1)}"
    )
    inflected_row, unrelated_row = score_toxicity(df, model).collect()
    assert inflected_row.score > 0.7 > 0.1 > unrelated_row.score


def test_high_term_frequency_alone_does_not_mark_word_as_toxic(table):
    repeat_counts = {0: 500, 5: 500, 10: 500, 15: 500, 20: 500, 25: 500, 1: 1}
    documents = [
        (i, example(i) + " kettle" * repeat_counts.get(i, 0)) for i in range(200)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    lexicon = fit_toxicity(table(DOCUMENTS, *documents), table(LABELS, *labels)).lexicon
    assert lexicon.log_odds("kettle") < 0 < min(map(lexicon.log_odds, TOXIC_WORDS))


def test_saved_model_round_trips_and_scores_new_batch(spark, table, model, tmp_path):
    for saved_model in (ToxicityModel(), model):
        saved_model.save(spark, f"{tmp_path}/model.json")
        assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == saved_model
    table(DOCUMENTS, (1, example(1000)), (2, example(1001))).write.parquet(
        f"{tmp_path}/batch"
    )
    paths = [f"{tmp_path}/{name}" for name in ("batch", "model.json", "out")]
    scored_df = run_apply_toxicity(spark, *paths)
    assert_rows_equal(scored_df.select("doc_id", "toxic"), [(1, True), (2, False)])


def test_finds_all_toxic_passages_in_long_text(table, model):
    filler = " ".join(generate_words(1, 30_000, vocabulary=300))
    toxic_passages = ["GROBNIK, you snarfle", "Blëtch and grobnik"]
    text = f"İ🙂 {filler} {toxic_passages[0]}! {filler} {toxic_passages[1]}"
    toxic_row, clean_row = score_toxicity(
        table("text string", text, filler), model
    ).collect()
    assert [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ] == toxic_passages
    assert toxic_row.score > 0.7 > 0.1 > clean_row.score


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(table, model):
    rows = [(text, "mine", 1) for text in EDGE_CASE_TEXTS * 2]
    df = table(
        "text string, Score string, verdict int", *rows, (example(1000), "mine", 1)
    )
    scored_df = score_toxicity(df, model)
    assert scored_df.columns == ["text", "verdict", "score", "passages"]
    assert [row.score < 0.1 for row in scored_df.collect()] == [True] * len(rows) + [
        False
    ]
    assert_rows_equal(drop_toxic(df, model, 0.7), rows)
    assert score_toxicity(df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_scores_are_zero_with_empty_or_single_class_labels(table, labels):
    documents_df = table(DOCUMENTS, (1, example(5)), (2, example(10)))
    untrained_model = fit_toxicity(documents_df, table(LABELS, *labels))
    assert [
        row.score for row in score_toxicity(documents_df, untrained_model).collect()
    ] == [0, 0]


def test_predicts_held_out_labels_without_leakage(spark, table, sample_dir, tmp_path):
    scores = {row.doc_id: row for row in toxicity_scores(spark, sample_dir).collect()}
    labels = (
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in scores.items()
    )
    outcomes = [
        (toxic, scores[i].predicted) for i, toxic in labels if scores[i].held_out
    ]
    assert outcomes.count((0, 1)) <= 1
    assert outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0))

    flipped_labels = [(i, toxic ^ scores[i].held_out) for i, toxic in labels]
    table(LABELS, *flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(toxicity_scores(spark, str(tmp_path)), scores.values())
