"""Index and probe key generation for the segment-partition similarity join on lines.

An edit changes at most one segment. So among any ``max_edits + 1`` segments of a line, at least one
appears unchanged at a nearby position in a similar line, regardless of the total segment count.
"""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    flag_run_starts,
    flatten_strings,
    slice_by_size,
    hash_uint64,
)

_INVERSE_HASH_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
# Hash lines in batches small enough for their prefix sums to fit in the CPU cache.
_CHARS_PER_BATCH = 1 << 16


class SegmentEntries(NamedTuple):
    """Distinct ``keys`` and (``key``, ``line``) pairs, each either ``indexed`` or probe-only."""

    keys: np.ndarray
    key: np.ndarray
    line: np.ndarray
    indexed: np.ndarray


class Segmenter:
    """Splits lines evenly into ``m * (max_edits + 1)`` segments for each ``m`` in ``multiples``.

    A line probes for candidates that are no longer than itself and have at least ``min_chars``
    characters. Each row of ``probes`` holds the candidate's segment count, the length difference,
    a segment index and that segment's position shift.
    """

    def __init__(
        self, max_edits: int, min_chars: int, multiples: tuple[int, ...] = (1,)
    ):
        self.max_edits = max_edits
        self._min_chars = min_chars
        self.cuts = [multiple * (max_edits + 1) for multiple in multiples]
        self.probes = np.array(
            [
                (n_segments, length_diff, segment_idx, shift)
                for n_segments in self.cuts
                for length_diff in range(max_edits + 1)
                for segment_idx in range(n_segments)
                for shift in range(-max_edits, max_edits + 1)
                if self._is_needed(
                    n_segments, segment_idx, abs(shift), abs(length_diff - shift)
                )
            ]
        )
        self._is_own = (self.probes[:, 1] == 0) & (self.probes[:, 3] == 0)

    def own_segments(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct keys and counts of the lines' own segments across all segmentations."""
        return np.unique(
            self._hashes(lines, self.probes[self._is_own])[0], return_counts=True
        )

    def entries(
        self, lines: pa.Array, frequencies: np.ndarray | None = None
    ) -> SegmentEntries:
        """Build index and probe entries, indexing only the rarest segments if given ``frequencies``."""
        hashes, line_idx, probe_idx = self._hashes(lines, self.probes)
        indexed = self._is_own[probe_idx]
        if frequencies is not None:
            own_idx = np.flatnonzero(indexed)
            segment_freqs = frequencies[
                np.unique(hashes[own_idx], return_inverse=True)[1]
            ]
            indexed[own_idx] = self._rarest(
                segment_freqs.reshape(len(lines), -1)
            ).ravel()
        keys, key_idx = np.unique(hashes, return_inverse=True)
        pairs = np.sort(key_idx << 32 | line_idx << 1 | ~indexed)
        pairs = pairs[flag_run_starts(pairs >> 1)]
        return SegmentEntries(
            keys, pairs >> 32, (pairs & 0xFFFFFFFF) >> 1, pairs & 1 == 0
        )

    def _is_needed(
        self, n_segments: int, segment_idx: int, edits_before: int, edits_after: int
    ) -> bool:
        if n_segments > self.max_edits + 1:
            return edits_before + edits_after <= self.max_edits
        # With all segments indexed, some unchanged segment has no more edits than segments on each side.
        return (
            edits_before <= segment_idx and edits_after <= self.max_edits - segment_idx
        )

    def _rarest(self, segment_freqs: np.ndarray) -> np.ndarray:
        """Flag each line's ``max_edits + 1`` rarest segments, in the segmentation minimizing their total."""
        sort_orders = (
            start
            + np.argsort(segment_freqs[:, start : start + n_segments], kind="stable")
            for start, n_segments in zip(sizes_to_offsets(self.cuts), self.cuts)
        )
        candidates = np.stack([order[:, : self.max_edits + 1] for order in sort_orders])
        line_idx = np.arange(len(segment_freqs))
        mask = np.zeros(segment_freqs.shape, bool)
        best_idx = (
            segment_freqs[line_idx[:, None], candidates].sum(axis=2).argmin(axis=0)
        )
        mask[line_idx[:, None], candidates[best_idx, line_idx]] = True
        return mask

    def _hashes(self, lines: pa.Array, probes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the key, line index and probe index for every probe that fits within a line."""
        line_lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        unique_lengths, length_idx = np.unique(line_lengths, return_inverse=True)
        n_segments, length_diff, segment_idx, shift = probes.T
        target_length = unique_lengths[:, None] - length_diff
        start, end = (
            shift + target_length * boundary // n_segments
            for boundary in (segment_idx, segment_idx + 1)
        )
        is_valid = (
            (target_length >= self._min_chars)
            & (start >= 0)
            & (end <= unique_lengths[:, None])
        )
        start, end = start * is_valid, end * is_valid

        keys = hash_uint64(
            (target_length << 32 | n_segments << 16 | segment_idx).view(np.uint64)
        )[length_idx]
        for batch in slice_by_size(line_lengths, _CHARS_PER_BATCH):
            offsets = sizes_to_offsets(line_lengths[batch])[:-1, None]
            batch_length_idx = length_idx[batch]
            code_points = _decode_code_points(lines[batch])
            keys[batch] += _hash_substrings(
                code_points,
                offsets + start[batch_length_idx],
                offsets + end[batch_length_idx],
            )
        return hash_uint64(keys[is_valid[length_idx]]), *np.nonzero(
            is_valid[length_idx]
        )


def to_code_points(lines: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines and the line offsets."""
    return _decode_code_points(lines), sizes_to_offsets(
        pc.utf8_length(lines).to_numpy()
    )


def _decode_code_points(lines: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        flatten_strings(lines)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def _hash_substrings(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute the polynomial hash of each substring from the difference of two prefix sums."""
    powers, inverse_powers = _get_hash_powers(
        max(len(code_points) + 1, 2 * _CHARS_PER_BATCH)
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.multiply(code_points, powers[: len(code_points)], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return (prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]


@lru_cache(maxsize=1)
def _get_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base))
        for base in (HASH_MULTIPLIER, _INVERSE_HASH_MULTIPLIER)
    )
