"""Detect and redact credentials using a trigram index.

The index is partitioned by document: each task indexes a few megabytes of its texts at a time,
evaluates every rule's trigram query against the postings, and runs the rule's regex only on the
resulting candidates. A rule without required trigrams runs on every text. Postings stay local to
their task, so there is no shuffle and a common trigram cannot become a hot key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hoistway.functions.names import quote
from hoistway.llm.rows import pack_row, unpack_row
from hoistway.llm.tasks import map_column, text_or_empty
from hoistway.llm.trigrams import TrigramIndex, trigram_query

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretRule(NamedTuple):
    """A rule that reports capture `group` of each leftmost match, if at least `min_length` long.

    Patterns use Python regex syntax with `re.ASCII`. With `whole_match`, the span covers the
    entire match, such as a name and its value, while `min_length` still applies to `group`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Credential assignments, access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s+[\w+/=]{16,})+)",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)\bauthorization:\x20*(?:bearer|basic)\x20+([\w.~+/=-]{12,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]{3,})@", group=1),
    SecretRule("github", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    df: DataFrame,
    text: str = "text",
    out: str = "secrets",
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add an `out` column with the (kind, start, end) span of every secret in each text.

    Texts are scanned in full, without truncation. Offsets are in code points and the end is
    exclusive. Spans are sorted by start, then by the order of `rules`; spans from different rules
    may overlap. A null or empty text has no spans. All rows, including duplicates, and all other
    columns are preserved; an existing `out` column is replaced.
    """
    return df.withColumn(
        out, map_column(text_or_empty(text), SecretScanner(rules).scan, _SPANS_TYPE)
    )


def redact_secrets(
    df: DataFrame,
    text: str = "text",
    length: str | None = None,
    mask: str = "[REDACTED]",
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Replace each span that `find_secrets` detects with `mask`, merging overlapping spans.

    `length` optionally names a text length column to update. All rows and columns are preserved,
    and rows without secrets, including those with a null text, are unchanged.
    """
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> list[str | None]:
        scanned = zip(texts, scanner.scan(texts))
        return [
            _mask_spans(value.as_py(), spans, mask) if spans else None
            for value, spans in scanned
        ]

    packed = pack_row(
        df, changed=map_column(text_or_empty(text), redact_batch, pa.string())
    )
    updates = {text: col("changed")} | ({length: F.length("changed")} if length else {})
    row = col("row")
    for name, value in updates.items():
        row = row.withField(quote(name), coalesce(value, col("row")[name]))
    return unpack_row(packed.withColumn("row", row))


class SecretScanner:
    """Scans texts for secrets using each rule's trigram query and compiled regex."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._searches = [
            (rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern))
            for rule in rules
        ]
        self._trigrams = set().union(
            *(query.trigrams() for _, _, query in self._searches)
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        spans_by_text = [[] for _ in strings]
        for rule, regex, query in self._searches:
            for text_idx in index.candidates(query):
                for match in regex.finditer(strings[text_idx]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        span = match.span() if rule.whole_match else (start, end)
                        spans_by_text[text_idx].append(Span(rule.kind, *span))
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            unmasked_parts.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*unmasked_parts, text[cursor:]])
