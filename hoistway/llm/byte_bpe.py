"""Linear-time byte-level BPE that produces the same token IDs as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that its concatenated bytes encode to the same two tokens. The encoder therefore greedily
takes the longest match at each position and backtracks to shorter ones on an incompatible pair.
Bytes are stored as Latin-1 strings, one character per byte, because the Aho-Corasick automaton
operates on strings.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoistway.arrays import row_offsets
from hoistway.functions.names import column
from hoistway.llm.rows import pack_row, unpack_row
from hoistway.llm.tasks import (
    MemoCache,
    lengths_to_offsets,
    join_pieces,
    map_column,
    cache_per_worker,
    text_or_empty,
)
from hoistway.storage import read_text, require_path

# Pre-tokenization regex used by the public 50k vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16. The `regex` package recognizes them,
# but the tokenizers used for model training do not, and split them as symbols.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_UNICODE_CODE_POINTS) + "]"
)
_UNASSIGNED = "\U0010ffff"

_MAX_CACHED_PAIRS = 1 << 19
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 140


class ByteBpe:
    """Encodes and decodes columns using a BPE rank table. Neither operation needs a shuffle."""

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._vocabulary = cache_per_worker(
            spark, partial(CachedBpeEncoder, pattern=pattern), ranks
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Load a rank file containing one base64-encoded token and its rank per line."""
        require_path(spark, path)
        return cls(spark, parse_ranks(read_text(spark, path)), pattern)

    def encode(
        self, df: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add `output_col` with each text's token IDs, without truncation or special tokens.

        Null or empty text yields no tokens. All rows, including duplicates, and all other columns
        are preserved. An existing `output_col` is overwritten.
        """
        get_encoder = self._vocabulary
        ids = map_column(
            text_or_empty(text_col),
            lambda texts: get_encoder().encode(texts),
            pa.list_(pa.int32()),
        )
        return df.withColumn(output_col, ids)

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add `output_col` with the decoded bytes; null if the IDs are null or any is unknown."""
        get_encoder = self._vocabulary
        decoded = map_column(
            column(ids_col),
            lambda id_lists: get_encoder().decode(id_lists),
            pa.binary(),
        )
        return df.withColumn(output_col, decoded)

    def round_trip(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode to `ids` and decode back to `decoded`, using one Python worker instead of two."""
        get_encoder = self._vocabulary
        result_type = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.binary()})

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = get_encoder().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_encoder().decode(ids)], fields=list(result_type)
            )

        packed_df = pack_row(
            df,
            coded=map_column(text_or_empty(text_col), encode_and_decode, result_type),
        )
        return unpack_row(packed_df, ids=col("coded.ids"), decoded=col("coded.decoded"))


def parse_ranks(content: str) -> dict[bytes, int]:
    entries = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class CachedBpeEncoder(dict):
    """Per-worker BPE encoder. The dict caches the packed token IDs of recent text pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self._remembered_bytes = 0
        self._pattern = regex.compile(pattern)
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._compatible = MemoCache(
            partial(_is_valid_token_pair, self._ranks), _MAX_CACHED_PAIRS
        )
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._longest_token = max(map(len, self._ranks))
        # Map every token prefix to the tokens that the prefix starts with, longest first.
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            matches = ()
            for prefix in accumulate(token):
                matches = (prefix, *matches) if prefix in self._ranks else matches
                self._automaton.add_word(prefix, matches)
        self._automaton.make_automaton()

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text with the pattern, using Unicode 16 letter and digit classes."""
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_UNICODE_PATTERN, _UNASSIGNED
        )
        for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if text == masked_text:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked_text)
                ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        rows = [b"".join(map(self.__getitem__, pieces)) for pieces in self.split(texts)]
        ids = np.frombuffer(b"".join(rows), np.int32)
        offsets = lengths_to_offsets([len(row) // ids.itemsize for row in rows])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        indexes = pc.index_in(id_lists.flatten(), self._ids)
        decoded = join_pieces(self._tokens, indexes, row_offsets(id_lists))
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def __missing__(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._backtrack(latin1_piece)
        )
        ids = array("i", map(self._ranks.__getitem__, tokens)).tobytes()
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._remembered_bytes = 0
        self._remembered_bytes += _BYTES_PER_ENTRY + len(latin1_piece) + len(ids)
        self[piece] = ids
        return ids

    def _backtrack(self, piece: str) -> list[str]:
        """Tokenize a piece by greedy longest match with backtracking.

        Only one compatible sequence can end at a given position, so no position is visited twice.
        """
        search = self._automaton.iter_long
        compatible = self._compatible
        max_token_len = self._longest_token
        tokens, candidate_stack = [], []
        start = 0
        candidates = iter(next(search(piece[:max_token_len]))[1])
        while True:
            for token in candidates:
                if not tokens or compatible[tokens[-1], token]:
                    tokens.append(token)
                    start += len(token)
                    if start == len(piece):
                        return tokens
                    candidate_stack.append(candidates)
                    candidates = iter(
                        next(search(piece[start : start + max_token_len]))[1]
                    )
                    break
            else:
                start -= len(tokens.pop())
                candidates = candidate_stack.pop()


def _is_valid_token_pair(rank_of: dict[str, int], pair: tuple[str, str]) -> bool:
    parts = list("".join(pair))
    ranks = [rank_of.get(left + right, math.inf) for left, right in pairwise(parts)]
    while ranks and (min_rank := min(ranks)) < math.inf:
        merge_index = ranks.index(min_rank)
        parts[merge_index] += parts.pop(merge_index + 1)
        del ranks[merge_index]
        for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(ranks))):
            ranks[i] = rank_of.get(parts[i] + parts[i + 1], math.inf)
    return tuple(parts) == pair
