"""Find all maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range [start, end) of items and the sum of their scores."""

    start: int
    end: int
    score: float


class ExtremeValueLaw(NamedTuple):
    """Karlin-Altschul null model, under which the maximum segment score is Gumbel distributed.

    Among n background items, about n * exp(log_rate - decay * s) segments score at least s.
    """

    decay: float = 1.0
    log_rate: float = 0.0

    def surprise(self, score: float, n_items: int) -> float:
        """Return -log of the E-value, the expected number of segments scoring at least `score`."""
        return self.decay * score - self.log_rate - math.log(n_items)


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest to its left and right.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry: start, end, the prefix sums at both, and the last entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, start_sum, end_sum = i, prefix_sums.item(i), prefix_sums.item(i + 1)
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            start, _, start_sum, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((start, i + 1, start_sum, end_sum, lower_idx))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]
