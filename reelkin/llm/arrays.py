"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

Segments are described by their ``sizes`` or by ``offsets``: the start of each segment, followed by
the end of the last one.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def get_run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. Spans that are only adjacent are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[flag_run_starts(values)]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Return balanced slices whose ``sizes`` sum to at most ``max_size`` plus one element."""
    offsets = sizes_to_offsets(sizes)
    total = max(int(offsets[-1]), 1)
    slice_ids = offsets[:-1] * -(-total // max_size) // total
    return (
        slice(*bounds)
        for bounds in pairwise(get_run_offsets(flag_run_starts(slice_ids)).tolist())
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = values * HASH_MULTIPLIER
    values ^= values >> 29
    values *= HASH_MULTIPLIER
    return values


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``."""
    offsets_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of non-negative integers as a byte string of LEB128 varints."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = sizes_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        pending = np.flatnonzero(values > 127)
        data[positions] = values & 127
        data[positions[pending]] |= 128
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` back into values and offsets."""
    data, byte_offsets = flatten_strings(encoded)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    pending = np.flatnonzero(widths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[widths[pending] > bytes_read]
    return values, np.searchsorted(end_positions, byte_offsets)
