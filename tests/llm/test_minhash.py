"""Tests that MinHash near-duplicate clusters match a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from hoistway.llm.components import connected_components
from hoistway.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from hoistway.llm.reports import near_duplicate_documents
from hoistway.llm.reports_sql import NEAR_DUPLICATE_DOCUMENTS_SQL
from hoistway.llm.shingles import CirculantMinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    generate_words,
    find_connected_components,
)
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def deduplicate_brute_force(rows):
    shingle_sets = [(i, get_shingles(text)) for i, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and None not in (i, j) and 5 * len(a & b) >= 4 * len(a | b)
    ]
    roots = find_connected_components([i for i, _ in rows], edges)
    return [(i, len(shingles), roots[i], roots[i] == i) for i, shingles in shingle_sets]


def apply_random_edits(words, seed, n_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(words))] = f"edit{rng.randrange(2)}"
    return " ".join(edited_words)


def test_signatures_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(1 << 63, size=1500, dtype=np.uint64)
    minhash = CirculantMinHash(seed=0, bands=200, band_rows=5)
    matches = minhash.signature(elements[:1200]) == minhash.signature(elements[300:])
    assert matches.mean() == pytest.approx(0.6, abs=0.06)


def test_handles_edge_case_rows_ties_and_conflicting_columns(table):
    words = generate_words(0, 104)
    boundary_texts = [" ".join(part) for part in (words, words[:84], words[21:])]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *boundary_texts,
        "Two  WORDS\v",
        "two words",
        "É",
        "é",
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "two words"),
        (None, "é"),
        (None, "é"),
    ]
    df = table(f"{DOCUMENTS_SCHEMA}, id int, kept int", *[(*row, 1, 2) for row in rows])
    expected = deduplicate_brute_force(rows)
    assert_rows_equal(near_duplicate_classes(df), expected)
    retained_ids = [*{i for i, _, _, is_retained in expected if is_retained}, None]
    assert_rows_equal(
        drop_near_duplicates(df).drop("text"), [(i, 1, 2) for i in retained_ids]
    )


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_classes(table(DOCUMENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize("block_documents", [4, 1000])
def test_dense_and_chained_clusters_match_brute_force(
    table, large_table_paths, block_documents
):
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    texts = [apply_random_edits(base_words, seed, 2 + seed % 4) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(base_words[:70] + generate_words(i // 2, 15 + i % 2))
        for i in range(6, 66)
    ]
    texts += [texts[0]] * 100
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    settings = MinHashSettings(block_documents=block_documents)
    assert_rows_equal(
        near_duplicate_classes(table(DOCUMENTS_SCHEMA, *rows), settings),
        deduplicate_brute_force(rows),
    )


def test_connected_components_across_multiple_tasks(table, few_links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(-50, 100), 150)
    edges = [*pairwise(path), *[(399, leaf) for leaf in range(300, 400)], (500, 500)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(130)]
    rng.shuffle(edges)
    roots = find_connected_components(range(-50, 501), edges)
    actual = connected_components(
        table("a bigint, b bigint", *edges, edges[0], (None, 1))
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, "documents", NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert not all(is_retained for *_, is_retained in expected)
    assert_rows_equal(near_duplicate_documents(spark, sample_dir), expected)
