"""Find similar pairs among a bounded number of shingle sets using T-occurrence search."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadtally.llm.divide_skip import InvertedLists

# Set sizes within a band differ by less than this factor.
_BAND_WIDTH = 1.02


class Link(NamedTuple):
    """An edge between two components, with their Jaccard similarity if they match directly."""

    a: int
    b: int
    jaccard: float | None = None


class _SizeBandIndex(NamedTuple):
    """Inverted index of similarly sized sets, which require about the same overlap with a query."""

    members: np.ndarray
    lists: InvertedLists
    smallest: int


class Tile:
    """Searchable rows of `node`, `component`, `size`, `typicality` and shared `shingles`.

    Sets are numbered by descending typicality. Searches only return *open* (still active) sets.
    """

    def __init__(self, members: pa.Table, threshold: Fraction):
        order = np.lexsort(
            [members["node"].to_numpy(), -members["typicality"].to_numpy()]
        )
        shingles = members["shingles"]
        self._shingles = [shingles[row].values.to_numpy() for row in order]
        self._sizes = members["size"].to_numpy()[order]
        self._components = members["component"].to_numpy()[order].tolist()
        self._ratio = threshold
        self._is_open = np.ones(len(order), bool)
        self._whole_index = self._index_of_open_sets()

    def all_links(self) -> Iterator[Link]:
        """Yield an edge for every matching pair, with the smaller component id first."""
        for member in range(len(self._components) - 1, 0, -1):
            self._is_open[member] = False
            for neighbour, jaccard in self._partners(member, self._whole_index):
                yield Link(
                    *sorted([self._components[member], self._components[neighbour]]),
                    jaccard,
                )

    def spanning_links(self) -> Iterator[Link]:
        """Yield an edge from each component to the component of its most typical connected set.

        At each step, the smallest group queries the others and merges with those returned by its
        first successful query. This avoids querying from large groups and favours outliers, whose
        rare shingles have short posting lists.
        """
        groups: dict[int, list[int]] = {}
        for member, component in enumerate(self._components):
            groups.setdefault(component, []).append(member)
        member_to_group = list(self._components)
        heap = sorted(
            (len(members), members[0], group_id) for group_id, members in groups.items()
        )
        n_open = len(groups)
        while n_open > 1:
            size, _, group_id = heappop(heap)
            if len(groups.get(group_id, ())) != size:
                continue
            matched_groups = {
                member_to_group[neighbour]
                for neighbour in self._first_partners(groups[group_id])
            }
            n_open -= len(matched_groups) or 1
            if matched_groups:
                *smaller, largest = sorted(
                    [group_id, *matched_groups], key=lambda gid: len(groups[gid])
                )
                for member in chain.from_iterable(map(groups.pop, smaller)):
                    member_to_group[member] = largest
                    groups[largest].append(member)
                heappush(heap, (len(groups[largest]), 0, largest))
        for members in groups.values():
            root = self._components[min(members)]
            for component in {self._components[member] for member in members} - {root}:
                yield Link(component, root)

    def _first_partners(self, group: list[int]) -> list[int]:
        """Return the matches outside `group` for the first member that has any.

        If no member has a match, the group is closed and excluded from later searches.
        """
        self._is_open[group] = False
        # Rebuilding the index without a large group is cheaper than repeatedly matching within it.
        is_large = len(group) ** 2 > len(self._components)
        index = self._index_of_open_sets() if is_large else self._whole_index
        for member in sorted(group):
            if neighbours := [
                neighbour for neighbour, _ in self._partners(member, index)
            ]:
                self._is_open[group] = True
                return neighbours
        return []

    def _index_of_open_sets(self) -> list[_SizeBandIndex]:
        members, index = np.flatnonzero(self._is_open), []
        bands = np.log(self._sizes[members]) // np.log(_BAND_WIDTH)
        for band in np.unique(bands):
            band_members = members[bands == band]
            posting_lists = InvertedLists(
                [self._shingles[member] for member in band_members]
            )
            index.append(
                _SizeBandIndex(
                    band_members, posting_lists, int(self._sizes[band_members].min())
                )
            )
        return index

    def _partners(
        self, member: int, index: list[_SizeBandIndex]
    ) -> Iterator[tuple[int, float]]:
        """Yield each open set that matches `member`, with its Jaccard similarity."""
        size, (numerator, denominator) = (
            int(self._sizes[member]),
            self._ratio.as_integer_ratio(),
        )
        for members, posting_lists, min_size in index:
            # J >= t implies overlap >= t * size, and overlap >= t / (1 + t) * (size + other size).
            min_overlap = -min(
                -numerator * size // denominator,
                -numerator * (size + min_size) // (numerator + denominator),
            )
            candidate_idx, overlaps = posting_lists.search(
                self._shingles[member], min_overlap
            )
            for candidate, overlap in zip(
                members[candidate_idx].tolist(), overlaps.tolist()
            ):
                union_size = size + int(self._sizes[candidate]) - overlap
                if (
                    self._is_open[candidate]
                    and denominator * overlap >= numerator * union_size
                ):
                    yield candidate, overlap / union_size
