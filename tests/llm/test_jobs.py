"""End-to-end tests that chain the corpus jobs through the CLI."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hoistway.cli import main
from hoistway.llm.jobs import JOBS, REPORTS
from hoistway.llm.reports import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from hoistway.llm.token_files import read_token_store
from tests.llm.support import generate_words


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job and returns its output directory, named after the job."""

    def run_job(job, *inputs, options=()):
        arguments = [job, *map(str, inputs), str(tmp_path / job), *options]
        assert main(arguments, spark, JOBS, REPORTS) == 0
        return tmp_path / job

    return run_job


def test_chained_jobs_convert_pages_to_token_files(
    spark, table, run, tmp_path, tokenizer_dir
):
    # The password is a dummy test value.
    texts = [
        " ".join(generate_words(n % 10, 30)) + " password=madeup1" for n in range(12)
    ]
    rows = [
        (n, "ab"[n % 2], None, f"<nav>Menu</nav><p>{text}")
        for n, text in enumerate(texts)
    ]
    pages = table("doc_id bigint, source string, url string, html string", *rows)
    pages.write.parquet(f"{tmp_path}/pages")
    table("doc_id bigint, toxic int", (0, 0)).write.parquet(f"{tmp_path}/labels")

    articles_dir = run("extract", tmp_path / "pages") / "articles"
    non_toxic_dir = (
        run("score-toxicity", articles_dir, tmp_path / "labels")
        / "scored"
        / "toxic=false"
    )
    redaction_dir = run(
        "redact", run("dedup", non_toxic_dir, options=["--threshold=0.9"]) / "distinct"
    )
    assert (
        pq.read_table(redaction_dir / "findings")["kind"].to_pylist() == ["assign"] * 10
    )
    mixed_dir = (
        run(
            "mix", redaction_dir / "redacted", options=["--weights", '{"a": 5, "b": 1}']
        )
        / "mixed"
    )
    shard_rows = pq.read_table(
        run("shard", mixed_dir, options=["--shards=2"]) / "shards"
    ).to_pylist()
    assert sorted(row["source"] for row in shard_rows) == list("aaaaab")
    assert all(
        row["text"] == texts[row["doc_id"]][:-7] + "[REDACTED]" for row in shard_rows
    )

    encoded_dir = run("encode", mixed_dir, tokenizer_dir / BYTE_RANKS_FILE) / "encoded"
    assert all(pq.read_table(encoded_dir)["ids"].to_pylist())
    store_dir = run("token-store", mixed_dir, tokenizer_dir / WORD_TOKENIZER_FILE)
    assert read_token_store(spark, str(store_dir)).count() == 6


def test_vector_jobs(table, run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.0, 1.0])]
    vectors_dir = tmp_path / "vectors"
    table("vec_id bigint, embedding array<float>", *rows).write.parquet(
        str(vectors_dir)
    )
    nearest = pq.read_table(
        run("search", vectors_dir, vectors_dir, options=["--k=1"]) / "nearest"
    )
    assert nearest.sort_by("query_id")["vec_id"].to_pylist() == [2, 1, 2]
    clusters = pq.read_table(run("dedup-vectors", vectors_dir) / "classes")
    assert clusters.sort_by("vec_id")["component_id"].to_pylist() == [1, 1, 3]
