"""T-occurrence search over the sets of one tile using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math

import numpy as np

from reelkin.llm.arrays import (
    flag_run_starts,
    distinct,
    get_parent_indices,
    concat_ranges,
    hash_uint64,
)

# The paper's coefficient for the cost of a binary search probe relative to a heap operation.
_PROBE_COST = 0.0085
# Number of consecutive ids processed per heap step, so that one NumPy call can count them all.
_STRIDE = 128
# Number of long lists probed per batch. Candidates that cannot qualify are pruned between batches.
_LISTS_PER_PROBE = 48


class InvertedIndex:
    """Map each element to a sorted posting list of the zero-based ids of the sets containing it.

    Shingles of a shared passage have identical posting lists. These are deduplicated and weighted
    by their number of shingles. ``list_ids`` maps each of the ``elements`` to its posting list.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        set_ids = get_parent_indices(sizes)
        order = np.argsort(elements)
        is_run_start = flag_run_starts(elements[order])
        set_hashes = hash_uint64(
            hash_uint64(np.arange(1, len(sizes) + 1, dtype=np.uint64))
        )
        signatures = np.add.reduceat(
            set_hashes[set_ids[order]], np.flatnonzero(is_run_start)
        )
        _, run_to_list, self._weights = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        self.list_ids = np.empty(len(elements), np.int64)
        self.list_ids[order] = run_to_list[np.cumsum(is_run_start) - 1]
        # Concatenate all posting lists, packed as list_id << 32 | set_id, and append a sentinel.
        self._entries = np.append(
            distinct(self.list_ids << 32 | set_ids), np.iinfo(np.int64).max
        )

    def search(self, list_ids: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Find the sets whose weighted overlap with ``list_ids`` is at least ``thresholds[set_id]``.

        Only set ids below ``len(thresholds)`` are considered.
        """
        starts = self._entries.searchsorted(list_ids << 32)
        lengths = self._entries.searchsorted(list_ids << 32 | len(thresholds)) - starts
        list_ids = list_ids[np.argsort(-lengths)[: np.count_nonzero(lengths)]]
        cum_weights = np.cumsum(self._weights[list_ids])
        min_overlap = thresholds.min()
        if not len(list_ids) or cum_weights[-1] < min_overlap:
            return list_ids[:0]

        max_long_weight = min(
            min_overlap - 1, min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)
        )
        n_long = cum_weights.searchsorted(max_long_weight, "right")
        remaining_weight = cum_weights[n_long - 1] if n_long else 0
        candidates, overlap = self._merge_skip(
            list_ids[n_long:], min_overlap - remaining_weight, len(thresholds)
        )
        while True:
            can_qualify = overlap + remaining_weight >= thresholds[candidates]
            candidates = candidates[can_qualify]
            overlap = overlap[can_qualify]
            if not n_long or not len(candidates):
                return candidates
            probed = list_ids[max(0, n_long - _LISTS_PER_PROBE) : n_long]
            overlap += self._weights[probed] @ self.probe(probed, candidates)
            n_long = n_long - len(probed)
            remaining_weight = remaining_weight - self._weights[probed].sum()

    def probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return a membership matrix of ``list_ids`` (rows) by ``set_ids``, using binary search."""
        keys = list_ids[:, None] << 32 | set_ids
        return self._entries[self._entries.searchsorted(keys)] == keys

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set ids below ``end`` that reach ``min_overlap``, and their weighted overlaps.

        A heap holds each list's next id. Lists are popped until their total weight reaches
        ``min_overlap``. No id below the last one popped can qualify, so all popped lists skip to it.
        """
        heads = self._entries[self._entries.searchsorted(list_ids << 32)] - (
            list_ids << 32
        )
        heap = list(
            zip(heads.tolist(), list_ids.tolist(), self._weights[list_ids].tolist())
        )
        heapq.heapify(heap)
        matches, overlaps = [list_ids[:0]], [list_ids[:0]]
        while heap:
            popped, total_weight = [], 0
            while heap and total_weight < min_overlap:
                low, list_id, weight = heapq.heappop(heap)
                popped.append(list_id)
                total_weight += weight
            if total_weight < min_overlap:
                break
            high = min(low + _STRIDE, end)
            while heap and heap[0][0] < high:
                popped.append(heapq.heappop(heap)[1])

            bases, weights = np.array(popped) << 32, self._weights[popped]
            starts, stops = (
                self._entries.searchsorted(bases | bound) for bound in (low, high)
            )
            set_ids = self._entries[concat_ranges(starts, stops - starts)] & 0xFFFFFFFF
            overlap = np.bincount(
                set_ids - low, np.repeat(weights, stops - starts)
            ).astype(np.int64)
            match_offsets = np.flatnonzero(overlap >= min_overlap)
            matches.append(match_offsets + low)
            overlaps.append(overlap[match_offsets])
            for entry in zip(
                (self._entries[stops] - bases).tolist(), popped, weights.tolist()
            ):
                if entry[0] < end:
                    heapq.heappush(heap, entry)
        return np.concatenate(matches), np.concatenate(overlaps)
