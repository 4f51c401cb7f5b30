"""Tests for secret scanning. Trigram prefiltering must give the same results as a full scan."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoistway.llm.reports import document_secrets
from hoistway.llm.secret_scan import (
    DEFAULT_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from hoistway.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

# All credentials in this file are fake.
HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY_ID = "AKIA" + "X7" * 8
PRIVATE_KEY_BLOCK = (
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
)
SECRET_CASES = {
    "assign": ('🙂 API_Key" : "{}" end', "not.a-real/one"),
    "access": ("id {}.", AWS_ACCESS_KEY_ID),
    "hex": ("sum {}", HEX_SECRET),
    "private_key": ("key:\n{}\nrest", PRIVATE_KEY_BLOCK),
    "web_token": ("jwt {} ", "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + "." + "z" * 9),
    "bearer": ("Authorization: Bearer {}\n", "made-up-made-up"),
    "url_password": ("https://user:{}@example.com/", "madeup"),
    "github": ("({})", "ghp_" + "Z" * 36),
    "slack": ("{}", "xoxb-" + "made-up" * 2),
    "stripe": ("{}", "sk_test_" + "Z" * 16),
    "google": ("{}", "AIza" + "Z" * 35),
}

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "é", ".", "[ab]", "[^a]", r"\w", r"\b", "(?=a)", ""]
    ),
    lambda subpattern: st.one_of(
        st.builds("{}{}".format, subpattern, subpattern),
        st.builds("(?:{}|{})".format, subpattern, subpattern),
        st.builds("(?i:{})".format, subpattern),
        st.builds(
            "({}){}".format,
            subpattern,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"]),
        ),
    ),
    max_leaves=8,
)


def candidates(pattern, texts):
    query = trigram_query(pattern)
    index = TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
    return index.candidates(query).tolist()


@settings(deadline=None, max_examples=400)
@given(
    REGEX_STRATEGY,
    st.lists(st.lists(st.sampled_from("a B b abc cab é".split()), max_size=5)),
)
def test_trigram_query_has_no_false_negatives(pattern, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_candidates_must_contain_required_trigrams():
    texts = ["a TOKEN", "tok", "en", "secret", "tok oke", ""]
    assert candidates(r"(token|secret)\s*=", texts) == [0, 3]
    assert trigram_query("[0-9a-f]{24,}") == trigram_query("token|x") == MATCH_ALL


@pytest.mark.parametrize("kind", [rule.kind for rule in DEFAULT_RULES])
def test_each_default_rule_detects_its_secret(kind):
    template, secret = SECRET_CASES[kind]
    start = template.index("{}")
    findings = SecretScanner(DEFAULT_RULES).scan(
        pa.array(["plain words", template.format(secret)])
    )
    assert findings == [[], [(kind, start, start + len(secret))]]


def test_secrets_report_matches_full_scan(spark, table, tmp_path):
    assignment_pattern = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"é token = '{HEX_SECRET}' passwd={AWS_ACCESS_KEY_ID} {HEX_SECRET[:23]} AKIA123 secret: short",
        "token=token = consumed, toKen=kelvin1",
        "filler " * 200_000 + AWS_ACCESS_KEY_ID,
    ]
    rows = [
        *enumerate(texts),
        (len(EDGE_CASE_TEXTS), texts[len(EDGE_CASE_TEXTS)]),
        (None, HEX_SECRET),
    ]
    table("doc_id bigint, text string", *rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        spans_text = ",".join(span[2] for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(spans_text.encode()).hexdigest(),
                spans_text,
            )
        )
    assert_rows_equal(document_secrets(spark, str(tmp_path)), expected)


def test_reported_assignment_span_starts_at_key_name(spark, table, tmp_path):
    rows = [(1, f"🙂 token = '{HEX_SECRET}'"), (2, "password=short")]
    table("doc_id bigint, text string", *rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = document_secrets(spark, str(tmp_path)).select(
        "doc_id", "n_assign", "spans"
    )
    assert_rows_equal(actual_df, [(1, 1, "assign:2:43,hex:11:43"), (2, 0, "")])


def test_redaction_merges_overlapping_spans_and_preserves_other_data(table):
    df = table(
        "text string, n bigint, changed int",
        (f"🙂 token={HEX_SECRET}XY and {AWS_ACCESS_KEY_ID}", 0, 1),
        ("clean", 99, 2),
        (None, None, 3),
    )
    redacted_df = redact_secrets(df, length="n", mask="#")
    assert_rows_equal(
        redacted_df, [("🙂 token=# and #", 15, 1), ("clean", 99, 2), (None, None, 3)]
    )
    assert redacted_df.dtypes == df.dtypes
    assert_rows_equal(
        find_secrets(redact_secrets(df), out="changed").select("changed"), [([],)] * 3
    )
    assert (
        redact_secrets(df.limit(0)).collect()
        == find_secrets(df.limit(0)).collect()
        == []
    )
