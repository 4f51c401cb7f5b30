"""Per-word caching for the `tokenizers` library, used only when it preserves the output."""

from __future__ import annotations

import json
import os
import re
import struct

import pyarrow as pa
from tokenizers import Tokenizer

from hoistway.llm.tasks import join_pieces, split_words

_MAX_CACHE_BYTES = 112 << 20
_BYTES_PER_ENTRY = 140

# End of the Latin, Greek and Cyrillic blocks, whose letters never combine with adjacent letters.
_PLAIN_LETTERS_END = 0x530
_TRAILING_PUNCTUATION = ".,;:!?"

# Tokenizer pipeline steps that process whitespace-delimited words independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class WordEncoder(dict):
    """Per-worker tokenizer and dict cache from recent words to little-endian 32-bit token IDs.

    Words are cached only if the definition shows that they are tokenized independently, which
    gives identical IDs many times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        # Spark allocates one core per task, which the library's thread pool would oversubscribe.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered_bytes = 0
        self.is_wordwise = _is_wordwise(json.loads(definition))
        if self.is_wordwise:
            self._spellings = _build_letter_map(self._tokenizer)
            letters = "".join(map(chr, self._spellings))
            self._plain_word = re.compile(
                f"([{letters}]+)([{_TRAILING_PUNCTUATION}]*)"
            ).fullmatch

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.is_wordwise:
            return list(map(self._encode_whole, texts.to_pylist()))
        distinct_words, indices, offsets = split_words(texts)
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded_words = pa.array(list(map(self.__getitem__, words)), pa.binary())
        return join_pieces(encoded_words, indices, offsets).to_pylist()

    def __missing__(self, word: str) -> bytes:
        """Encode and cache `word`. Plain letters form one pre-token, so go directly to the model."""
        plain_match = self._plain_word(word)
        if not plain_match:
            ids = self._encode_whole(word)
        elif plain_match[2]:
            ids = self[plain_match[1]] + self[plain_match[2]]
        else:
            tokens = self._model.tokenize(word.translate(self._spellings))
            ids = _pack_ids([token.id for token in tokens])
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._remembered_bytes = 0
        self._remembered_bytes += _BYTES_PER_ENTRY + len(word) + len(ids)
        self[word] = ids
        return ids

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_wordwise(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first in _WORD_SPLITTERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and all(re.fullmatch(r"[<\[]\S+", token) for token in added_tokens)
        and not definition["model"].get("dropout")
    )


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter to its normalized, pre-tokenized form by probing it mid-word."""
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(_PLAIN_LETTERS_END))):
        probe = f"a{letter}a"
        if tokenizer.normalizer:
            probe = tokenizer.normalizer.normalize_str(probe)
        (pre_token, _), *rest = tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        if not rest:
            letter_map[ord(letter)] = pre_token[1:-1]
    return letter_map
