"""Bounded heaps that track the top-k candidates within each score window."""

import heapq
from collections.abc import Iterator

import numpy as np

# Sentinel score for candidates that must not be selected. It falls outside every window.
EXCLUDED = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max


class WindowHeaps:
    """Tracks the `size` highest-scoring candidates in each score window `[low, high]`.

    Ties are broken by the smaller id. This gives a total order, so heaps are mergeable: merging
    per-partition heaps yields the global top-k, however the candidates are partitioned.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray, size: int) -> None:
        self._size = size
        self._highs = highs
        # Minimum qualifying score: the window's lower bound, or the heap's minimum once it is full.
        self._floors = lows.copy()
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in lows]

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the heaps with a batch of candidates.

        `ids` must be ascending and `windows` distinct. `scores` has one row per window.
        """
        # Viewed as unsigned, the gap to the upper bound is smallest for the best in-window score.
        gaps = (self._highs[windows, None] - scores).view(np.uint64)
        rows = np.arange(len(windows))
        for _ in range(min(self._size, len(ids))):
            best_indices = gaps.argmin(axis=1)
            thresholds = self._floors[windows]
            highs = self._highs[windows]
            best_scores = highs - gaps[rows, best_indices].view(np.int64)
            in_range = (thresholds <= best_scores) & (best_scores <= highs)
            if not in_range.any():
                return
            entries = np.column_stack([windows, best_scores, ids[best_indices]])[
                in_range
            ]
            for entry in entries.tolist():
                self.push(*entry)
            gaps[rows, best_indices] = np.iinfo(np.uint64).max

    def push(self, window: int, score: int, candidate_id: int) -> None:
        """Add one candidate whose score lies in the window, such as an entry from another heap."""
        heap = self._heaps[window]
        push_fn = heapq.heappush if len(heap) < self._size else heapq.heappushpop
        push_fn(heap, (score, -candidate_id))
        if len(heap) == self._size:
            self._floors[window] = heap[0][0]

    def entries(self) -> Iterator[tuple[int, int, int]]:
        """Yield `(window, score, id)` for every retained candidate, in no particular order."""
        for window, heap in enumerate(self._heaps):
            for score, negated_id in heap:
                yield window, score, -negated_id
