"""A learned index from the rank of a boundary to its byte offset.

Offsets of characters, words or lines grow almost in a straight line with their rank.
Greedy segments follow them within a fixed error, and one signed byte for each boundary
holds what the line misses, so a lookup is a multiplication and an exact correction.
"""

from __future__ import annotations

import numpy as np

ERROR = 64
FIRST_STEP = 256
LONGEST_STEP = 1 << 16


class RankIndex:
    """Offsets by rank, from 0; `add` the offsets in ascending order, then `lookup` ranks."""

    def __init__(self, error: int = ERROR):
        if not 0 < error < 127:
            raise ValueError("the error has to fit into a signed byte after rounding")
        self.error, self.size = error, 0
        self.segments: list[tuple[int, int, float]] = []  # first rank, its offset, bytes for each rank
        self.residuals: list[np.ndarray] = []

    def add(self, offsets: np.ndarray) -> None:
        at = 0
        while at < len(offsets):
            end, slope = longest_segment(offsets, at, self.error)
            line = offsets[at] + np.rint(slope * np.arange(end - at)).astype(np.int64)
            self.segments.append((self.size + at, int(offsets[at]), slope))
            self.residuals.append((offsets[at:end] - line).astype(np.int8))
            at = end
        self.size += len(offsets)

    def lookup(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of every rank."""
        if len(self.residuals) > 1:
            self.residuals = [np.concatenate(self.residuals)]
        first, base, slope = (np.array(c) for c in zip(*self.segments, strict=True))
        own = np.searchsorted(first, ranks, side="right") - 1
        predicted = base[own] + np.rint(slope[own] * (ranks - first[own])).astype(np.int64)
        return predicted + self.residuals[0][ranks]


def longest_segment(offsets: np.ndarray, start: int, error: int) -> tuple[int, float]:
    """The end of the longest segment from `start` within `error`, and its slope.

    Every point narrows the slopes that a line through the first point may have; the
    segment ends before the point that leaves none.
    """
    low, high, at, step = -np.inf, np.inf, start + 1, FIRST_STEP
    while at < len(offsets):
        rise = offsets[at : at + step] - offsets[start]
        run = np.arange(at - start, at - start + len(rise))
        lows = np.maximum.accumulate(np.maximum((rise - error) / run, low))
        highs = np.minimum.accumulate(np.minimum((rise + error) / run, high))
        fitting = int(np.searchsorted(lows > highs, True))  # once no slope is left, none comes back
        if fitting:
            low, high = lows[fitting - 1], highs[fitting - 1]
        at += fitting
        if fitting < len(rise):
            break
        step = min(2 * step, LONGEST_STEP)
    return at, 0.0 if at == start + 1 else float((low + high) / 2)
