"""T-occurrence search: find the sets that contain at least T elements of a query.

Implements DivideSkip from Li, Lu and Lu, "Efficient merging and filtering algorithms for
approximate string searches" (ICDE 2008). The query's L longest posting lists are handled
separately. A set with an overlap of at least T must appear in at least T - L of the short lists.
A heap merge finds these candidates, and only they are looked up in the long lists.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from roadtally.llm.arrays import find_equal_runs

# The paper's mu in L = T / (mu * log(longest list) + 1). Probes are vectorised and heap
# operations are not, so probes are relatively cheaper here than in the paper.
_PROBE_COST = 0.002

# Batch size for probing long lists. Candidates that cannot reach T are pruned between batches.
_LISTS_PER_PROBE = 64


def merge_skip(
    posting_lists: Sequence[Sequence[int]], least: int
) -> Iterator[tuple[int, int]]:
    """Yield `(id, list count)` for each id that appears in at least `least` of the sorted lists."""
    heap = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(posting_lists) if ids]
    heapify(heap)
    while len(heap) >= least:
        min_id = heap[0][0]
        popped = []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= least:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            # Skip ids below the head of the `least`-th list: they cannot appear in enough lists.
            while len(popped) < least - 1:
                popped.append(heappop(heap))
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(posting_lists[list_idx], target, position)
            if position < len(posting_lists[list_idx]):
                heappush(heap, (posting_lists[list_idx][position], list_idx, position))


class InvertedLists:
    """Inverted index mapping each element to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        self._n_sets = len(sets)
        self._holders = np.repeat(
            np.arange(len(sets)), [len(values) for values in sets]
        )[order]
        self._starts, self._lengths = find_equal_runs(elements[order])
        self._elements = elements[order[self._starts]]
        # Encode all lists as one sorted array so a single binary search call can probe many lists.
        self._entries = (
            np.repeat(self._starts, self._lengths) * len(sets) + self._holders
        )

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and overlap counts of sets with at least `least` elements of `query`.

        The elements of `query` must be distinct.
        """
        positions = np.searchsorted(self._elements, query)
        list_ids = positions[self._elements.take(positions, mode="clip") == query]
        if len(list_ids) < least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        starts = self._starts[list_ids]
        lengths = self._lengths[list_ids]
        n_long = min(int(least / (_PROBE_COST * math.log2(lengths[-1]) + 1)), least - 1)
        n_short = len(list_ids) - n_long

        postings = memoryview(self._holders)
        bounds = zip(starts[:n_short].tolist(), lengths[:n_short].tolist())
        candidates = merge_skip(
            [postings[start : start + length] for start, length in bounds],
            least - n_long,
        )
        set_ids, overlaps = np.array(list(candidates), np.int64).reshape(-1, 2).T

        unprobed = starts[n_short:]
        while len(set_ids) and len(unprobed):
            probed = unprobed[:_LISTS_PER_PROBE]
            unprobed = unprobed[_LISTS_PER_PROBE:]
            entries = probed[:, None] * self._n_sets + set_ids
            nearest = self._entries.take(
                np.searchsorted(self._entries, entries), mode="clip"
            )
            overlaps = overlaps + (nearest == entries).sum(axis=0)
            is_candidate = overlaps + len(unprobed) >= least
            set_ids = set_ids[is_candidate]
            overlaps = overlaps[is_candidate]
        return set_ids, overlaps
