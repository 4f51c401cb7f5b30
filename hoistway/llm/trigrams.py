"""A byte-trigram inverted index and a regex-to-trigram Boolean query compiler.

Both are ASCII case-insensitive. A query is a prefilter: it never excludes a matching text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoistway.llm.tasks import lengths_to_offsets

# Subpatterns that can match more strings than this are not enumerated.
_MAX_EXACT_STRINGS = 64


class Query(NamedTuple):
    """An AND or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        per_term = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*per_term)


MATCH_ALL = Query(True, frozenset())

# Result of analysing a subpattern: the exact set of strings it can match, or a necessary condition.
MatchInfo = set[bytes] | Query


def trigram_query(pattern: str) -> Query:
    """Build a prefilter for `pattern` under `re.ASCII`, or `MATCH_ALL` if none can be derived."""
    parsed = syntax.parse(pattern, re.ASCII)
    return _as_query(_analyze_concatenation(_analyze_pattern(parsed)))


class TrigramIndex:
    """Maps each indexed trigram to a sorted posting list of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        self._n_texts = len(texts)
        lowercased = b"".join(texts.cast(pa.large_binary()).to_pylist()).lower()
        end_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[1:]
        data = np.frombuffer(lowercased, np.uint8).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        offsets = np.flatnonzero(is_indexed[codes])
        text_ids = np.searchsorted(end_offsets, offsets, "right")
        valid = offsets + 3 <= end_offsets[text_ids]
        self._entries = np.unique(
            codes[offsets[valid]].astype(np.int64) << 32 | text_ids[valid]
        )

    def postings(self, trigram: bytes) -> np.ndarray:
        prefix = int.from_bytes(trigram) << 32
        start, end = np.searchsorted(self._entries, [prefix, prefix + (1 << 32)])
        return self._entries[start:end] - prefix

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of texts satisfying `query`, by intersection and union of postings."""
        if not query.terms:
            return np.arange(self._n_texts)
        postings = [
            self.postings(term) if isinstance(term, bytes) else self.candidates(term)
            for term in query.terms
        ]
        return reduce(
            np.intersect1d if query.needs_all else np.union1d, sorted(postings, key=len)
        )


def _analyze_pattern(pattern: syntax.SubPattern) -> Iterator[MatchInfo]:
    for opcode, value in pattern:
        if opcode is syntax.LITERAL:
            yield {chr(value).encode().lower()}
        elif opcode is syntax.IN:
            yield _analyze_character_class(value)
        elif opcode is syntax.BRANCH:
            yield _analyze_alternation(
                [
                    _analyze_concatenation(_analyze_pattern(branch))
                    for branch in value[1]
                ]
            )
        elif opcode is syntax.SUBPATTERN:
            _, added_flags, _, body = value
            yield from (
                [MATCH_ALL] if added_flags & re.UNICODE else _analyze_pattern(body)
            )
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            yield from _analyze_repetition(*value)
        elif opcode not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            yield MATCH_ALL


def _analyze_repetition(
    min_count: int, max_count: int, body: syntax.SubPattern
) -> list[MatchInfo]:
    body_info = _analyze_concatenation(_analyze_pattern(body))
    if (min_count, max_count) == (0, 1):
        return [_analyze_alternation([body_info, {b""}])]
    # A fourth copy adds no new trigram.
    n_copies = min(min_count, 3)
    return [body_info] * n_copies + [MATCH_ALL] * (max_count > n_copies)


def _analyze_character_class(members: list) -> MatchInfo:
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    is_enumerable = all(
        opcode in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members
    )
    if (
        not is_enumerable
        or sum(last - first + 1 for first, last in ranges) > _MAX_EXACT_STRINGS
    ):
        return MATCH_ALL
    return {
        chr(code).encode().lower()
        for first, last in ranges
        for code in range(first, last + 1)
    }


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    exact_strings, conditions = {b""}, []
    for part in parts:
        if isinstance(part, Query):
            conditions += [_as_query(exact_strings), part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            conditions.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    if not conditions:
        return exact_strings
    return Query(True, frozenset([*conditions, _as_query(exact_strings)]) - {MATCH_ALL})


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(
            True, frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in known
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)
