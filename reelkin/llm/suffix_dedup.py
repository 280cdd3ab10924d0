"""Exact substring deduplication of a corpus using suffix arrays.

The text is split into shards. Each shard's suffix array and LCP array identify the *windows*
(substrings of the minimum match length) that are duplicated within it. Duplicates across shards
are found by merging suffix array slices with binary search.

An all-pairs merge of shards would not scale, so slices are partitioned by content. A window's
*minimizer* (``anchor`` in the code) is the minimum hash of its short substrings. Equal windows
share a minimizer, as do most adjacent windows, which are therefore shuffled together as one
excerpt. Only windows whose minimizer also occurs in another shard are shuffled.

A minimizer that is too frequent for one task is *skewed*. Its runs are split, and each window is
partitioned by its own hash. If that hash is also too frequent, the window is treated as boilerplate
and marked as a duplicate based on its count alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from reelkin import settings
from reelkin.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    sizes_to_offsets,
    flag_run_starts,
    find_true_runs,
    flatten_strings,
    merge_spans,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    hash_uint64,
    segment_sums,
)
from reelkin.llm.blocks import Block, BlockTable, rebatch_by_key
from reelkin.llm.columns import select_text_bytes
from reelkin.llm.suffix_array import (
    MAX_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from reelkin.operators.skew import lookup_join, repartition_if_needed
from reelkin.sources.workspace import materialize, release

SHARD_BYTES = 500_000
# A window's offset within its excerpt must fit in one byte.
_WINDOWS_PER_RUN = 256
_RUNS_PER_BATCH = 2000

# A run is ``size`` consecutive windows from ``start`` in a block, with their ``excerpt`` and suffix
# ``order``. Skewed runs have a null order; confirmed duplicates also have a null excerpt.
_MATCHES_SCHEMA = "block long, start long, size long, excerpt binary"
_RUNS_SCHEMA = f"route long, {_MATCHES_SCHEMA}, order binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long,"
    " spans array<struct<start: long, end: long>>, kept binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences
    are removed, including the first, even if they overlap or are in the same document. For each
    row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (maximal half-open
    ranges ``[start, end)``) and the ``kept`` bytes, which may contain partial UTF-8 characters.

    Null texts are treated as empty. Repeated rows count as duplicates of each other, and IDs may be
    null. Long texts are split across multiple shards.
    """
    if not 8 <= min_bytes <= MAX_BYTES - shard_bytes or shard_bytes < 1:
        raise ValueError(
            f"min_bytes must be 8 or more, and with shard_bytes at most {MAX_BYTES}."
        )
    # Each minimizer covers about min_bytes / 3 consecutive windows.
    skew_threshold = max(2, 3 * settings.max_group_rows(docs.sparkSession) // min_bytes)
    processor = _ShardProcessor(min_bytes, shard_bytes, skew_threshold)
    blocks = BlockTable.store(
        select_text_bytes(docs), processor.anchor, n=lambda block: len(block["anchors"])
    )
    minimizer_counts = blocks.count(_count_anchors, blocks.figures["n"])
    merged = _merge_all_runs(
        blocks.map(processor.runs, _RUNS_SCHEMA, [minimizer_counts]), min_bytes
    )
    release(minimizer_counts.table)

    duplicates = merged.filter(col("excerpt").isNull())
    if minimizer_counts.largest > skew_threshold:
        duplicates = duplicates.unionByName(
            _split_skewed_runs(merged.dropna(subset="excerpt"), processor)
        )
    return blocks.meet(
        duplicates.drop("excerpt"), partial(_cut, min_bytes), _RESULT_SCHEMA
    )


def _split_skewed_runs(runs: DataFrame, processor: _ShardProcessor) -> DataFrame:
    """Return the duplicate windows in skewed runs, splitting each distinct excerpt only once."""
    first_run = F.min(struct("block", "start", "size")).alias("run")
    unique_runs = materialize(
        runs.groupBy("excerpt").agg(first_run, count("*").alias("copies"))
    )
    skewed_blocks = BlockTable.store(
        repartition_if_needed(
            unique_runs.select("run.*", col("excerpt").alias("text"))
        ),
        n=lambda block: block["size"].to_numpy().sum(),
    )
    window_counts = skewed_blocks.count(
        processor.tally_windows, skewed_blocks.figures["n"]
    )
    matches = _merge_all_runs(
        skewed_blocks.map(processor.split, _RUNS_SCHEMA, [window_counts]),
        processor.width,
    )
    release(skewed_blocks.table, window_counts.table)
    duplicate_excerpts = unique_runs.filter(col("copies") > 1)
    return matches.unionByName(
        lookup_join(runs, duplicate_excerpts, ["excerpt"], "left_semi")
    )


def _merge_all_runs(runs: DataFrame, width: int) -> DataFrame:
    """Materialize the duplicate windows, along with the skewed runs, which keep their excerpt."""
    n_partitions = settings.task_count(runs.sparkSession)
    partitioned = runs.repartition(n_partitions, "route").sortWithinPartitions("route")
    return materialize(
        partitioned.mapInArrow(partial(_merge_runs_by_route, width), _MATCHES_SCHEMA)
    )


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-block processing. A *segment* is a range of consecutive windows with one minimizer."""

    width: int
    shard_bytes: int
    crowd: int

    def anchor(self, batch: pa.RecordBatch) -> dict:
        """Return the texts with their segments' ``anchors``, ``sizes`` and preceding ``gaps``."""
        data, bounds = flatten_strings(batch["text"])
        minimizers = [np.empty(0, np.uint64)]
        starts = [bounds[:0]]
        sizes = [bounds[:0]]
        for offset, shard, valid_mask in self._cut(data, bounds):
            shard_minimizers = _compute_minimizers(shard, self.width)
            segment_bounds = get_run_offsets(
                flag_run_starts(shard_minimizers) | flag_run_starts(valid_mask)
            )
            is_valid = valid_mask[segment_bounds[:-1]]
            minimizers.append(shard_minimizers[segment_bounds[:-1][is_valid]])
            starts.append(segment_bounds[:-1][is_valid] + offset)
            sizes.append(np.diff(segment_bounds)[is_valid])
        minimizers, starts, sizes = map(np.concatenate, (minimizers, starts, sizes))
        return {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "anchors": hash_uint64(minimizers),
            "gaps": np.diff(starts - sizes_to_offsets(sizes)[:-1], prepend=0),
            "sizes": sizes,
        }

    def runs(self, block_id: int, block: Block, global_counts: np.ndarray) -> pa.Table:
        """Return within-shard duplicates and the suffix array slices to compare across shards."""
        data, bounds = flatten_strings(block["text"])
        minimizers, gaps, sizes = (
            block[name].to_numpy() for name in ("anchors", "gaps", "sizes")
        )
        starts = np.cumsum(gaps) + sizes_to_offsets(sizes)[:-1]
        counts = global_counts[np.unique(minimizers, return_inverse=True)[1]]
        shard_keys = minimizers + (starts // self.shard_bytes).astype(np.uint64)
        _, key_indices, local_counts = np.unique(
            shard_keys, return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(counts > local_counts[key_indices])
        segment_ids = np.full(len(data), -1, np.int32)
        is_duplicate = np.zeros(len(data), bool)
        segment_ids[concat_ranges(starts[shared], sizes[shared])] = np.repeat(
            shared, sizes[shared]
        )

        tables = []
        for offset, shard, valid_mask in self._cut(data, bounds):
            suffix_array = build_suffix_array(shard)
            matches_prev = build_lcp_array(shard, suffix_array) >= self.width
            duplicates, later_copies = _find_shard_duplicates(
                matches_prev, suffix_array, valid_mask
            )
            is_duplicate[duplicates + offset] = True
            shard_segment_ids = segment_ids[offset : offset + len(valid_mask)]
            shard_segment_ids[later_copies] = -1
            start, size, excerpts, offsets = _build_runs(
                shard, suffix_array, shard_segment_ids, self.width
            )
            offsets = pc.if_else(
                counts[shard_segment_ids[start]] > self.crowd, None, offsets
            )
            run_columns = excerpts, offsets, minimizers[shard_segment_ids[start]]
            tables.append(
                _build_run_table(block_id, start + offset, size, *run_columns)
            )
        start, end = find_true_runs(is_duplicate)
        return pa.concat_tables(
            [*tables, _build_run_table(block_id, start, end - start)]
        )

    def tally_windows(self, skewed_runs: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct window hashes in skewed runs and their counts."""
        return np.unique(_hash_windows(skewed_runs, self.width), return_counts=True)

    def split(self, _: int, skewed_runs: Block, global_counts: np.ndarray) -> pa.Table:
        """Split skewed runs into boilerplate and one run per other window with a repeated hash."""
        data, bounds = flatten_strings(skewed_runs["text"])
        block_ids, run_starts, sizes = (
            skewed_runs[name].to_numpy() for name in ("block", "start", "size")
        )
        windows = concat_ranges(bounds[:-1], sizes)
        hashes = _hash_windows(skewed_runs, self.width)
        counts = global_counts[np.unique(hashes, return_inverse=True)[1]]

        def to_source_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            run_ids = np.searchsorted(bounds, positions, "right") - 1
            return block_ids[run_ids], run_starts[run_ids] + positions - bounds[run_ids]

        is_boilerplate = np.zeros(len(data), bool)
        is_boilerplate[windows[counts > self.crowd]] = True
        start, end = find_true_runs(is_boilerplate)
        is_candidate = (counts > 1) & (counts <= self.crowd)
        windows = windows[is_candidate]
        ones = np.ones(is_candidate.sum(), np.int64)
        excerpts = _extract_excerpts(data, windows, ones, self.width)
        order = pa.repeat(b"\0", len(ones))
        candidate_runs = _build_run_table(
            *to_source_positions(windows), ones, excerpts, order, hashes[is_candidate]
        )
        return pa.concat_tables(
            [_build_run_table(*to_source_positions(start), end - start), candidate_runs]
        )

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield each shard's offset, its bytes and a mask of the windows within a single text.

        Shards overlap so that every window belongs to exactly one shard.
        """
        n_windows = np.maximum(np.diff(bounds) - self.width + 1, 0)
        sizes = np.column_stack([n_windows, np.diff(bounds) - n_windows]).ravel()
        valid_mask = np.repeat(np.tile([True, False], len(n_windows)), sizes)
        for offset in range(0, len(data) - self.width + 1, self.shard_bytes):
            shard = data[offset : offset + self.shard_bytes + self.width - 1]
            yield offset, shard, valid_mask[
                offset : offset + len(shard) - self.width + 1
            ]


def _build_run_table(
    block: np.ndarray | int,
    start: np.ndarray,
    size: np.ndarray,
    excerpt: pa.Array | None = None,
    order: pa.Array | None = None,
    route: np.ndarray | int = 0,
) -> pa.Table:
    """Build a table of runs. Runs with no suffix order to merge get an arbitrary partition key."""
    block = np.full(len(start), block)
    nulls = pa.nulls(len(start), pa.binary())
    excerpt, order = (
        nulls if column is None else column for column in (excerpt, order)
    )
    route = np.where(
        order.is_valid(), route, hash_uint64((start + block).astype(np.uint64))
    )
    columns = [route.view(np.int64), block, start, size, excerpt, order]
    return pa.table(columns, ["route", "block", "start", "size", "excerpt", "order"])


def _count_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(block["anchors"].to_numpy(), return_counts=True)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each position as a little-endian uint64."""
    return sliding_window_view(data, 8).view("<u8")[:, 0]


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about ``width / 4`` bytes."""
    hashes = hash_uint64(_sliding_uint64_view(data))
    length = 8
    while 6 * length <= width:
        hashes = (hashes[:-length] ^ hashes[:-length] >> 29) * HASH_MULTIPLIER + hashes[
            length:
        ]
        length *= 2
    covered, n_substrings = 1, width - length + 1
    while step := min(covered, n_substrings - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _hash_windows(runs: Block, width: int) -> np.ndarray:
    data, bounds = flatten_strings(runs["text"])
    windows = concat_ranges(bounds[:-1], runs["size"].to_numpy())
    words = _sliding_uint64_view(data)
    hashes = np.zeros(len(windows), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = hash_uint64(hashes + words[windows + offset])
        hashes ^= hashes >> 32
    return hashes


def _find_shard_duplicates(
    matches_prev: np.ndarray, suffix_array: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's duplicate windows, both with and without their first occurrences."""
    ranks = np.flatnonzero(matches_prev | np.roll(matches_prev, -1))
    group_ids = np.cumsum(~matches_prev[ranks])
    windows = suffix_array[ranks]
    group_ids = group_ids[valid_mask[windows]]
    windows = windows[valid_mask[windows]]
    bounds = get_run_offsets(flag_run_starts(group_ids))
    group_sizes = np.diff(bounds)
    first_occurrences = np.repeat(
        np.minimum.reduceat(windows, bounds[:-1]), group_sizes
    )
    return (
        windows[np.repeat(group_sizes > 1, group_sizes)],
        windows[windows != first_occurrences],
    )


def _build_runs(
    shard: np.ndarray, suffix_array: np.ndarray, segment_ids: np.ndarray, width: int
) -> tuple:
    """Group windows with a segment ID into runs, returning start, size, excerpt and suffix order."""
    windows = np.flatnonzero(segment_ids >= 0)
    indices = np.arange(len(windows))
    is_start = flag_run_starts(segment_ids[windows]) | flag_run_starts(
        windows - indices
    )
    offset = (indices - np.maximum.accumulate(indices * is_start)) % _WINDOWS_PER_RUN
    bounds = get_run_offsets(offset == 0)
    start = windows[bounds[:-1]]
    size = np.diff(bounds)

    rank = np.empty(len(suffix_array), np.int32)
    rank[suffix_array] = np.arange(len(suffix_array))
    suffix_order = np.sort(
        get_parent_indices(size) << 32 | rank[windows] << 8 | offset
    ).astype(np.uint8)
    return (
        start,
        size,
        _extract_excerpts(shard, start, size, width),
        to_binary_array(suffix_order, bounds),
    )


def _extract_excerpts(
    data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int
) -> pa.Array:
    text = data.tobytes()
    ends = (start + size + width - 1).tolist()
    return pa.array(
        [text[begin:end] for begin, end in zip(start.tolist(), ends)], pa.binary()
    )


def _merge_runs_by_route(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each ``route`` key and yield the windows found in more than one run."""
    for runs in rebatch_by_key(batches, "route", _RUNS_PER_BATCH):
        is_passthrough = runs["order"].is_null().to_numpy()
        yield from runs.filter(is_passthrough).drop_columns(
            ["route", "order"]
        ).to_batches()
        if is_passthrough.all():
            continue
        runs = runs.filter(~is_passthrough)
        # Identical excerpts are merged as a single run, and all of its windows are duplicates.
        excerpt_ids = (
            runs["excerpt"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        _, first_indices, counts = np.unique(
            excerpt_ids, return_index=True, return_counts=True
        )
        unique_runs = runs.take(first_indices)
        (data, bounds), (offsets, _) = flatten_strings(
            unique_runs["excerpt"]
        ), flatten_strings(unique_runs["order"])
        sizes = unique_runs["size"].to_numpy()
        indices = np.arange(len(unique_runs))
        group_starts = np.maximum.accumulate(
            indices * flag_run_starts(unique_runs["route"].to_numpy())
        )
        parents = get_parent_indices(sizes)
        is_duplicate = merge_runs(
            data,
            bounds[parents] + offsets,
            group_starts[parents],
            (indices - group_starts)[parents],
            width,
        )
        is_duplicate[concat_ranges(bounds[:-1][counts > 1], sizes[counts > 1])] = True

        starts, ends = find_true_runs(is_duplicate)
        match_bounds = np.searchsorted(starts, bounds)
        n_matches = np.diff(match_bounds)[excerpt_ids]
        run_ids = get_parent_indices(n_matches)
        match_ids = concat_ranges(match_bounds[excerpt_ids], n_matches)
        start = (
            runs["start"].to_numpy()[run_ids]
            + starts[match_ids]
            - bounds[excerpt_ids[run_ids]]
        )
        size = (ends - starts)[match_ids]
        nulls = pa.nulls(len(run_ids), pa.binary())
        columns = [runs["block"].to_numpy()[run_ids], start, size, nulls]
        yield pa.record_batch(columns, ["block", "start", "size", "excerpt"])


def _cut(width: int, _: int, block: Block, repeats: pa.Table) -> pa.Table:
    data, bounds = flatten_strings(block["text"])
    run_starts = repeats["start"].to_numpy()
    size = repeats["size"].to_numpy()
    # Shift texts one byte apart so that adjacent spans merge only within the same text.
    shifted_starts = run_starts + np.searchsorted(bounds, run_starts, "right") - 1
    starts, ends = merge_spans(shifted_starts, shifted_starts + size + width)
    lengths = ends - 1 - starts
    shifted_bounds = bounds + np.arange(len(bounds))
    span_bounds = np.searchsorted(starts, shifted_bounds)
    doc_indices = get_parent_indices(np.diff(span_bounds))
    starts = starts - shifted_bounds[doc_indices]

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(bounds[doc_indices] + starts, lengths)] = False
    n_removed = segment_sums(lengths, span_bounds)
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(bounds),
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": to_binary_array(
                data[keep_mask], bounds - sizes_to_offsets(n_removed)
            ),
        }
    )
