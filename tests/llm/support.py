"""Edge-case texts, synthetic text and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "It's 12,345.6 km -- they'll say   so.\n\n  Indented\ttab ",
    "Ünïcödé ß İstanbul ΟΔΟΣ é ́x 漢字かな 🙂👩‍👩‍👧  no break\x1c\x00 a ^ b",
    "<|endoftext|> and <|ENDOFTEXT|>",
    "a" * 30_000,
    "long words, again and again. " * 20_000,
]


def generate_words(seed: int, count: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def query_corpus(data_dir: str | Path, table: str, sql: str) -> list[tuple]:
    path = Path(data_dir) / f"{table}.parquet"
    files = path / "*.parquet" if path.is_dir() else path
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.execute(sql).fetchall()
