"""T-occurrence search over one block of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set shares T shingles with a query if it appears in T of the query's posting lists. Excluding the
L longest lists, it must still appear in T - L of the short ones. The short lists are merged with a
heap to generate candidates, and the long lists are only probed for those, by binary search.
"""

import heapq
import math
from bisect import bisect_left
from itertools import pairwise

import numpy as np

from starloom.llm.words import (
    Lists,
    sizes_to_offsets,
    changes,
    contains,
    mix64,
    concat_ranges,
)

# The paper's cost coefficient. Probes are vectorized in NumPy and the heap merge is not, so a low
# value is used to treat many lists as long.
PROBE_COST = 0.001


class InvertedLists:
    """Inverted index from each shingle to the sorted ids of the sets that contain it.

    Near-duplicates produce many identical posting lists. Each distinct list is stored once,
    weighted by the number of shingles that share it.
    """

    def __init__(self, sets: Lists):
        order = np.argsort(sets.values, kind="stable")
        set_ids = sets.rows[order]
        starts = np.flatnonzero(changes(sets.values[order]))
        digests = np.add.reduceat(mix64(np.arange(len(sets)))[set_ids], starts)
        _, unique_idx, self._weights = np.unique(
            digests, return_index=True, return_counts=True
        )
        self._lengths = np.diff(starts, append=len(set_ids))[unique_idx]
        lists = Lists(
            set_ids[concat_ranges(starts[unique_idx], self._lengths)],
            sizes_to_offsets(self._lengths),
        )

        self._set_count = len(sets)
        self._entries = lists.rows * len(sets) + lists.values
        flat_ids = lists.values.tolist()
        self._lists = [
            flat_ids[start:end] for start, end in pairwise(lists.bounds.tolist())
        ]
        longest_first = np.lexsort((-self._lengths[lists.rows], lists.values))
        sizes = np.bincount(lists.values, minlength=len(sets))
        self._lists_of_set = Lists(lists.rows[longest_first], sizes_to_offsets(sizes))

    def search(
        self, query: int, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in ``id_range`` that share at least ``min_overlap`` shingles with ``query``.

        Returns the matching set ids and their overlap counts.
        """
        list_ids = self._lists_of_set[query]
        max_long_weight = min_overlap / (
            PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        split = (
            self._weights[list_ids]
            .cumsum()
            .searchsorted(min(max_long_weight, min_overlap - 1), "right")
        )
        long_ids = list_ids[:split]
        short_ids = list_ids[split:]
        candidates = merge_skip(
            [self._lists[list_id] for list_id in short_ids.tolist()],
            self._weights[short_ids].tolist(),
            min_overlap - int(self._weights[long_ids].sum()),
            id_range,
        )
        set_ids, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T
        probe_hits = contains(
            self._entries, long_ids[:, None] * self._set_count + set_ids
        )
        overlaps = overlaps + self._weights[long_ids] @ probe_hits
        return set_ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    lists: list[list[int]], weights: list[int], min_weight: int, id_range: range
) -> list[tuple[int, int]]:
    """Return (id, total list weight) for each id in ``id_range`` that reaches ``min_weight``."""
    heap, matches = [], []
    popped, target = range(len(lists)), id_range.start
    while target < id_range.stop:
        for list_id in popped:
            values = lists[list_id]
            if values[-1] >= target:
                heapq.heappush(heap, (values[bisect_left(values, target)], list_id))
        if not heap or heap[0][0] >= id_range.stop:
            break
        min_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= min_weight:
            matches.append((min_id, weight))
            target = min_id + 1
            continue
        # Lists whose combined weight is below the threshold can skip to the smallest remaining head.
        while heap and weight + weights[heap[0][1]] < min_weight:
            popped.append(heapq.heappop(heap)[1])
            weight += weights[popped[-1]]
        target = heap[0][0] if heap else id_range.stop
    return matches
