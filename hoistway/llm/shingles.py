"""Word shingling, circulant MinHash signatures, and clustering by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hoistway.llm.tasks import lengths_to_offsets, split_words

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size`
    words produces a single shingle, and a text with no words produces none.
    """
    vocabulary, indices, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        indices
    ]
    shingles = _shingle_hashes(word_hashes, shingle_size)
    for start, end in pairwise(offsets.tolist()):
        if end - start < shingle_size:
            yield _shingle_hashes(word_hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which computes a full signature from two permutations.

    The first permutation shuffles the set's elements. Coordinate k is the minimum, over those
    elements, of the second permutation circularly shifted by k. An element's values for all
    coordinates are therefore contiguous in memory.
    """

    def __init__(self, seed: int, bands: int, band_rows: int) -> None:
        rng = np.random.default_rng(seed)
        self._scatter, permutation = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        n_hashes = bands * band_rows
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            np.resize(permutation, _UNIVERSE_SIZE + n_hashes - 1), n_hashes
        )
        self._bands = bands

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self._scatter[shingles % _UNIVERSE_SIZE]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            hashes = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one 64-bit LSH key per set and band. Each band uses widely spaced coordinates."""
        signatures = np.stack([self.signature(shingles) for shingles in sets])
        keys = _mix_hashes(np.arange(self._bands, dtype=np.uint64))
        for row in signatures.reshape(len(sets), -1, self._bands).swapaxes(0, 1):
            keys = _mix_hashes(keys + row)
        return keys.view(np.int64)


def merge_similar_roots(
    sets: Sequence[np.ndarray],
    masks: np.ndarray,
    roots: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Link sets with Jaccard similarity >= `threshold`; return each one's smallest connected root.

    Sets with the same root are already connected, and only sets whose `masks` share a bit are
    compared. The graph traversal compares against unvisited sets only, so a large cluster of
    near-duplicates takes a few passes instead of one comparison per pair.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    n_shared = np.diff(lengths_to_offsets(counts[shingle_ids] > 1)[offsets])
    can_link = n_shared * threshold.denominator >= np.maximum(
        sizes * threshold.numerator, 1
    )
    in_set = np.zeros(len(counts), bool)

    def find_matches(node: int, candidates: np.ndarray) -> np.ndarray:
        candidates = candidates[
            can_link[candidates] & (masks[candidates] & masks[node] != 0)
        ]
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[node], n_shared[candidates]), node, candidates
            )
        ]
        if not len(candidates):
            return candidates
        candidate_offsets = lengths_to_offsets(sizes[candidates])
        indices = np.arange(candidate_offsets[-1]) + np.repeat(
            offsets[candidates] - candidate_offsets[:-1], sizes[candidates]
        )
        node_shingles = shingle_ids[offsets[node] : offsets[node + 1]]
        in_set[node_shingles] = True
        intersection = np.add.reduceat(
            in_set[shingle_ids[indices]], candidate_offsets[:-1], dtype=np.int64
        )
        in_set[node_shingles] = False
        return candidates[meets_threshold(intersection, node, candidates)]

    def meets_threshold(
        intersection: np.ndarray, node: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[node] + sizes[candidates] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    merged_roots = roots.copy()
    unvisited = np.argsort(roots)
    while len(unvisited):
        root = roots[unvisited[0]]
        matches = unvisited[:1]
        frontier = []
        while len(unvisited):
            if len(matches):
                is_connected = np.isin(roots[unvisited], roots[matches])
                connected = unvisited[is_connected]
                unvisited = unvisited[~is_connected]
                merged_roots[connected] = root
                frontier += connected[can_link[connected]].tolist()
            if not frontier:
                break
            matches = find_matches(frontier.pop(), unvisited)
    return merged_roots


def _shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = _mix_hashes(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> 31
    return values
