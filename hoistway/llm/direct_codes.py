"""File format that stores token IDs as directly addressable codes (DACs).

Each ID is encoded as its index in the file's alphabet, sorted by descending frequency, and each
code is split into 8-bit chunks. Level 0 stores the least significant chunk of every token, level 1
the next chunk of the tokens that have one, and so on. Every level except the last has a
continuation bitmap and a rank directory that counts the set bits before each 512-bit block. A
token's rank in the bitmap is its index in the next level, so random access to a token takes a few
small reads and decodes no other tokens.

All numbers are little-endian, and every section is 8-byte aligned:

    header     magic, document count, leading null-ID count, alphabet size, 4 level lengths
    doc_ids    int64 per document
    bounds     uint64 start offset per document, followed by the final end offset
    alphabet   uint32 per distinct token ID
    per level  uint8 chunks, then the bitmap (LSB first), then the uint64 rank directory
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from hoistway.llm.tasks import lengths_to_offsets

TOKEN_ID = np.dtype("<u4")

_MAGIC = b"TOKDAC01"
_HEADER = "<8s7Q"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAX_LEVELS = 4
_RANK_BITS = 512
_RANK_BYTES = _RANK_BITS // 8


def encode_file(
    doc_ids: Sequence[int | None], lengths: Sequence[int], token_ids: np.ndarray
) -> Iterator[bytes]:
    """Yield the file sections for consecutive documents. Those with a null ID must come first."""
    counts = np.bincount(token_ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.uint32)
    id_to_code[alphabet] = np.arange(len(alphabet))
    sections = [
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        lengths_to_offsets(lengths).astype("<u8"),
        alphabet.astype(TOKEN_ID),
    ]
    codes, level_lengths = id_to_code[token_ids], []
    for _ in range(_MAX_LEVELS):
        level_lengths.append(len(codes))
        sections.append(codes.astype(np.uint8))
        has_next_chunk = codes > 0xFF
        codes = codes[has_next_chunk] >> 8
        if len(codes):
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % _RANK_BYTES))
            popcounts = np.bitwise_count(bitmap).reshape(-1, _RANK_BYTES).sum(axis=1)
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype("<u8")]
    n_null_ids = sum(doc_id is None for doc_id in doc_ids)
    yield struct.pack(
        _HEADER, _MAGIC, len(doc_ids), n_null_ids, len(alphabet), *level_lengths
    )
    for section in sections:
        yield section.tobytes() + bytes(-section.nbytes % 8)


class DacFileReader:
    """Random-access reader for the tokens in an open DAC file. Reads only the required bytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        header = file.read_at(_HEADER_BYTES, 0)
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("This is not a file of directly addressable token codes")
        _, self._n_documents, self._unnamed, n_symbols, *lengths = struct.unpack(
            _HEADER, header
        )
        self.n_tokens = lengths[0]
        self._n_levels = np.count_nonzero(lengths)
        sizes = [8 * self._n_documents, 8 * (self._n_documents + 1), 4 * n_symbols]
        for length, next_length in zip(lengths, [*lengths[1:], 0]):
            n_blocks = -(-length // _RANK_BITS) if next_length else 0
            sizes += [length, _RANK_BYTES * n_blocks, 8 * n_blocks]
        *offsets, end = (
            _HEADER_BYTES + lengths_to_offsets([size + -size % 8 for size in sizes])
        ).tolist()
        if end != file.size():
            raise ValueError(f"The token file has {file.size()} bytes instead of {end}")
        self._doc_ids, self._bounds, self._alphabet = offsets[:3]
        self._chunks = offsets[3::3]
        self._bitmaps = offsets[4::3]
        self._ranks = offsets[5::3]

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document IDs and the token offsets of the document boundaries."""
        doc_ids = self._read(self._doc_ids, "<i8", 0, self._n_documents)
        offsets = self._read(self._bounds, "<u8", 0, self._n_documents + 1).astype(
            np.int64
        )
        return pa.array(doc_ids, mask=np.arange(len(doc_ids)) < self._unnamed), offsets

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs at positions `[start, end)`."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"The file has {self.n_tokens} tokens, not {start} to {end}"
            )
        if start == end:
            return np.empty(0, TOKEN_ID)
        codes = self._codes(0, start, end)
        min_code = int(codes.min())
        return self._read(self._alphabet, TOKEN_ID, min_code, int(codes.max()) + 1)[
            codes - min_code
        ]

    def _codes(self, level: int, start: int, end: int) -> np.ndarray:
        codes = self._read(self._chunks[level], np.uint8, start, end).astype(np.uint32)
        if level + 1 == self._n_levels:
            return codes
        block, bit_offset = divmod(start, _RANK_BITS)
        bitmap = self._read(
            self._bitmaps[level], np.uint8, block * _RANK_BYTES, -(-end // 8)
        )
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        continuation_indexes = np.flatnonzero(
            bits[bit_offset : bit_offset + len(codes)]
        )
        if len(continuation_indexes):
            block_rank = self._read(self._ranks[level], "<u8", block, block + 1)[0]
            rank = int(block_rank) + int(np.count_nonzero(bits[:bit_offset]))
            codes[continuation_indexes] |= (
                self._codes(level + 1, rank, rank + len(continuation_indexes)) << 8
            )
        return codes

    def _read(
        self, section_offset: int, dtype: np.dtype | type | str, start: int, end: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        data = self._file.read_at(
            (end - start) * itemsize, section_offset + start * itemsize
        )
        return np.frombuffer(data, dtype)
