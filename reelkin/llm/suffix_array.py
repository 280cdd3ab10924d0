"""Build per-shard suffix and LCP arrays, and merge suffix array slices using binary search."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.llm.arrays import flag_run_starts, get_run_offsets

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = (1 << 21) - 1
_INITIAL_COMPARE_BYTES = 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order (Larsson and Sadakane, TCS 2007).

    Uses prefix doubling. Suffixes are first grouped by as many leading bytes as fit in a sort key.
    Each pass sorts the tied groups by the rank of the suffix ``prefix_len`` bytes ahead, which
    doubles the length of the sorted prefix.
    """
    n = len(data)
    position_bits = len(data).bit_length()
    if n > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes, not {n}.")
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = int(byte_to_symbol[-1]) + 2
    prefix_len = int((63 - position_bits) / math.log2(base))
    symbols = np.append(
        byte_to_symbol.astype(np.int16)[data], np.zeros(prefix_len, np.int16)
    )
    sort_keys = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        sort_keys *= base
        sort_keys += symbols[offset : offset + n]

    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int32)
    unsorted_idx = suffixes = np.arange(n)
    while len(unsorted_idx):
        sort_keys <<= position_bits
        sort_keys |= suffixes
        sort_keys.sort()
        suffix_array[unsorted_idx] = suffixes = sort_keys & (1 << position_bits) - 1
        is_group_start = flag_run_starts(sort_keys >> position_bits)
        rank[suffixes] = group_rank = (
            np.maximum.accumulate(unsorted_idx * is_group_start) + 1
        )
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted_idx = unsorted_idx[tied_idx]
        suffixes = suffixes[tied_idx]
        sort_keys = group_rank[tied_idx] << position_bits | rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in ``suffix_array``.

    Suffixes are processed in text order (Kasai et al., CPM 2001). When a suffix's predecessor also
    advances by one byte, its LCP is one less than the previous one. Only the remaining (irreducible)
    values need byte comparisons, which are vectorized.
    """
    n = len(data)
    predecessors = np.full(n, n)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.append(data, np.zeros(n + _INITIAL_COMPARE_BYTES, np.uint8))
    is_irreducible = np.ones(n, bool)
    is_irreducible[1:] = (np.diff(predecessors) != 1) | (
        padded[predecessors[:-1]] != data[:-1]
    )

    run_offsets = get_run_offsets(is_irreducible)
    starts = run_offsets[:-1]
    prev_starts = predecessors[run_offsets[:-1]]
    max_lcp = n - np.maximum(starts, prev_starts)
    lcp = np.zeros(len(starts), np.int64)
    active, width = np.arange(len(starts)), _INITIAL_COMPARE_BYTES
    while len(active):
        windows, offset = (
            _sliding_window_view(padded, width),
            width - _INITIAL_COMPARE_BYTES,
        )
        suffix_bytes, prev_bytes = (
            windows[pos[active] + offset].view(np.uint8)
            for pos in (starts, prev_starts)
        )
        mismatches = (suffix_bytes != prev_bytes).reshape(-1, width)
        match_len = mismatches.argmax(axis=1)
        match_len[(match_len == 0) & ~mismatches[:, 0]] = width
        lcp[active] = offset + match_len
        active = active[(match_len == width) & (offset + width < max_lcp[active])]
        width *= 2
    match_ends = np.repeat(starts + np.minimum(lcp, max_lcp), np.diff(run_offsets))
    return match_ends[suffix_array] - suffix_array


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag positions in ``data`` whose ``width``-byte substring occurs in multiple runs of a group.

    ``starts`` lists the suffix positions of each group's runs, which are numbered from 0. A run is a
    suffix array slice with no duplicate substrings. Each pass merges runs pairwise by binary search.
    """
    windows = _sliding_window_view(data, width)
    is_duplicate = np.zeros(len(data), bool)
    key_dtype = np.dtype([("pair", ">u4"), ("string", windows.dtype)])
    while run_ids.any():
        group_offsets = get_run_offsets(flag_run_starts(group_ids))
        needs_merge = np.repeat(
            run_ids[group_offsets[1:] - 1] > 0, np.diff(group_offsets)
        )
        starts = starts[needs_merge]
        group_ids = group_ids[needs_merge]
        run_ids = run_ids[needs_merge]
        pair_ids = np.cumsum(flag_run_starts(group_ids) | flag_run_starts(run_ids >> 1))
        sides = []
        for parity in (0, 1):
            indices = np.flatnonzero(run_ids & 1 == parity)
            keys = np.empty(len(indices), key_dtype)
            keys["pair"], keys["string"] = pair_ids[indices], windows[starts[indices]]
            sides.append((indices, keys.view(f"S{key_dtype.itemsize}")))
        (left, left_keys), (right, right_keys) = sides
        insert_idx = left_keys.searchsorted(right_keys)
        is_match = left_keys.take(insert_idx, mode="clip") == right_keys
        is_duplicate[starts[right[is_match]]] = is_duplicate[
            starts[left[insert_idx[is_match]]]
        ] = True
        merged = np.insert(left, insert_idx[~is_match], right[~is_match])
        starts = starts[merged]
        group_ids = group_ids[merged]
        run_ids = run_ids[merged] >> 1
    return is_duplicate


def _sliding_window_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view in which each element holds the ``width`` bytes starting at that position."""
    return sliding_window_view(data, width).view(f"V{width}")[:, 0]
