"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import generate_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS_SCHEMA = "score string, row int, position int, kept int"
LABELS_SCHEMA = "doc_id bigint, toxic int"

# The toxic words and the password are dummy test values.
TOXIC_TEXT = " grobnik snarfle grobnik"
SECRET_TEXT = " password = madeup123"


def prose(seed, length=80):
    return " ".join(generate_words(seed, length, vocabulary=300))


def test_pipeline_applies_all_stages(spark, table, tmp_path):
    texts = {i: prose(i) + TOXIC_TEXT * (i % 6 == 0) for i in range(150)}
    texts |= {
        200: texts[1],
        201: texts[2] + " more",
        202: prose(202) + SECRET_TEXT,
        203: None,
        204: "",
    }
    texts |= {205: prose(205, 50_000), None: prose(206)}
    sources = {i: ["hot", "hot", "hot", "a", "b"][i % 5] for i in range(150)}
    rows = [
        (i, text, None, sources.get(i), len(text or "")) for i, text in texts.items()
    ]
    rows = [(*row, "s", 1, 2, 3) for row in rows]
    documents = table(
        f"{DOCUMENTS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}", *rows, rows[3]
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(LABELS_SCHEMA, *[(i, int(i % 6 == 0)) for i in range(120)])
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    token_rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.column_names == documents.columns for output in stage_outputs)
    non_toxic, deduplicated, redacted, mixed = (
        Counter(output["doc_id"].to_pylist()) for output in stage_outputs
    )
    assert non_toxic == Counter(row[0] for row in [*rows, rows[3]]) - Counter(
        range(0, 150, 6)
    )
    assert deduplicated == redacted == non_toxic - Counter([3, 200, 201])

    changed_rows = [
        row
        for row in stage_outputs[2].to_pylist()
        if row["text"] != texts[row["doc_id"]]
    ]
    redacted_text = prose(202) + " password = [REDACTED]"
    assert [(row["text"], row["n_chars"]) for row in changed_rows] == [
        (redacted_text, len(redacted_text))
    ]

    assert {sources[i] for i in redacted - mixed} == {"hot"}
    assert sum(sources.get(i) == "hot" for i in mixed) <= redacted.total() / 4 + 2
    assert Counter(row.doc_id for row in token_rows) == mixed
    assert all(row.round_trip_ok and row.n_tokens == len(row.ids) for row in token_rows)


@pytest.mark.parametrize(
    "sizes, kept",
    [([500, 500], [500, 500]), ([800, 200, 200, 220], [401, 200, 200, 220])],
)
def test_small_sources_do_not_shrink_mixture(spark, table, sizes, kept):
    """A capped source gets a quarter of the input, plus one slot before another source runs out."""
    tail_sizes = [1] * 180
    sources = [str(i) for i, size in enumerate(sizes + tail_sizes) for _ in range(size)]
    documents = table("doc_id bigint, source string", *enumerate(sources))
    mixed = corpus_pipeline.mix_to_weights(spark, documents, "").collect()
    assert Counter(int(row.source) for row in mixed) == dict(
        enumerate(kept + tail_sizes)
    )


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    table(DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
