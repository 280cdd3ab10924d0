"""Per-block task of ``matching.compute_matches``: a row-wise sparse matrix product."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.functions.measures import MatchConfig
from reelkin.operators.parcels import PackedColumn

Chunks = pa.ChunkedArray | PackedColumn

# Sources are matched in batches of about this many pairs, which fit in the CPU cache.
_PAIRS_PER_BATCH = 20_000
# Number of batches whose matches are emitted as one record batch.
_BATCHES_PER_CHUNK = 16
# Lists are deserialized and encoded in batches of this many entries.
_ENTRIES_PER_BATCH = 500_000
# Columns with at most this many distinct values, such as star ratings, use one byte per entry.
LOW_CARDINALITY_LIMIT = 256

_LIST_SORT_KEYS = [("via", "ascending"), ("target", "ascending")]


def group_into_lists(entries: pa.Table) -> pa.Table:
    """Group ``via, target, y`` rows into one row per via, with arrays of its targets and values.

    Targets are sorted in ascending order, which improves compression.
    """
    return _group_sorted_into_lists(entries.sort_by(_LIST_SORT_KEYS))


def iter_list_tails_by_block(entries: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield each block with the entries that follow its smallest target in every list.

    ``entries`` must also have the ``block`` in which each target is a source. In one-way matching,
    those sources are never paired with any other entries.
    """
    entries = entries.sort_by(_LIST_SORT_KEYS).combine_chunks()
    bounds = _find_runs(entries["via"])[1]
    blocks = entries["block"].to_numpy()
    ends = np.repeat(bounds[1:], np.diff(bounds))
    order = blocks.argsort(kind="stable")
    for block_idx in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        first_idx = block_idx[
            (np.diff(ends[block_idx], prepend=0) > 0)
            & (block_idx + 1 < ends[block_idx])
        ]
        if len(first_idx):
            tails = entries.take(
                _concat_ranges(first_idx + 1, ends[first_idx] - first_idx - 1)
            )
            yield blocks[block_idx[0]], _group_sorted_into_lists(tails)


def _group_sorted_into_lists(entries: pa.Table) -> pa.Table:
    vias, bounds = _find_runs(entries["via"])
    flat_columns = (entries[name].combine_chunks() for name in ("target", "y"))
    arrays = [pa.ListArray.from_arrays(bounds, values) for values in flat_columns]
    return pa.table([vias, *arrays], ["via", "target", "y"])


class _ListIndex:
    """In-memory index of a task's lists. ``vias`` and the ``targets`` dictionary are sorted."""

    def __init__(self, read_column: Callable[[str], Chunks]):
        vias, segment_bounds = _find_runs(read_column("via"))
        via_order = pc.sort_indices(vias).to_numpy()
        self.vias = vias.take(via_order)
        self.targets, self.codes, entry_bounds = _encode_list_entries(
            read_column("target")
        )
        bounds = entry_bounds[segment_bounds]
        self.starts = bounds[via_order]
        self.lengths = np.diff(bounds)[via_order]
        self.y_at = _make_value_reader(read_column("y"), len(self.codes))
        pa.default_memory_pool().release_unused()


def match_block(
    links: pa.Table | Iterable[pa.Table],
    lists: Callable[[str], Chunks],
    how: MatchConfig,
    long_from: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for the sources in ``links``, in batches of sources.

    ``links`` may be split into parts, each containing all links of its sources. ``lists`` reads one
    column of the required lists; the segments of a list must be contiguous.
    """
    list_index = _ListIndex(lists)
    for part in [links] if isinstance(links, pa.Table) else links:
        yield from _match_block_part(part.combine_chunks(), list_index, how, long_from)


def _match_block_part(
    links: pa.Table, lists: _ListIndex, how: MatchConfig, long_from: int
) -> Iterator[pa.RecordBatch]:
    vias = lists.vias
    targets = lists.targets
    codes = lists.codes
    y_at = lists.y_at
    links = links.append_column("list", pc.index_in(links["via"], vias)).drop_null()
    if not len(links):
        return
    sources, source_codes = _dictionary_encode(links["source"].iterchunks, len(links))
    order = _order(source_codes.astype(np.intp) * len(vias) + links["list"].to_numpy())
    x, via_codes = (links[name].to_numpy()[order] for name in ("x", "list"))
    source_codes = source_codes[order].astype(np.intp)
    link_bounds = np.append(0, np.bincount(source_codes).cumsum())
    self_codes = (
        pc.index_in(sources, targets).fill_null(-1).to_numpy() if how.peers else None
    )
    starts = lists.starts[via_codes]
    lengths = lists.lengths[via_codes]
    length_rank = (
        np.lexsort((-lengths, source_codes)).argsort() - link_bounds[source_codes]
    )
    is_probed = (length_rank < how.probed_lists) & (lengths > long_from)
    scan_lengths = np.where(is_probed, 0, lengths)

    @lru_cache(maxsize=8)
    def build_probe_index(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a long list's entry indices, best first, and each target's rank (-1 if absent)."""
        ranked_idx = start + np.lexsort((-codes[start:end], -y_at(slice(start, end))))
        rank_by_code = np.full(len(targets), -1, np.int32)
        rank_by_code[codes[ranked_idx]] = np.arange(end - start)
        return ranked_idx, rank_by_code

    def generate_pairs(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand a batch of links into aligned link and list entry indices, one per pair."""
        link_idx = np.repeat(batch, scan_lengths[batch])
        entry_idx = _concat_ranges(starts[batch], scan_lengths[batch])
        scan_sources = source_codes[link_idx]
        probes = batch[is_probed[batch]]
        for start, length in set(zip(starts[probes], lengths[probes])):
            ranked_idx, rank_by_code = build_probe_index(start, start + length)
            list_probes = probes[starts[probes] == start]
            lo, hi = (
                scan_sources.searchsorted(source_codes[list_probes] + step)
                for step in (0, 1)
            )
            ranks = rank_by_code[codes[entry_idx[_concat_ranges(lo, hi - lo)]]]
            hits = (np.repeat(list_probes, hi - lo) << 32 | ranks)[ranks >= 0]
            if how.min_common == 1:
                head_lengths = np.minimum(how.keep + hi - lo, length)
                hits = np.append(hits, _concat_ranges(list_probes << 32, head_lengths))
            hits = np.sort(hits)
            hits = hits[np.diff(hits, prepend=-1) > 0]
            link_idx = np.append(link_idx, hits >> 32)
            entry_idx = np.append(entry_idx, ranked_idx[hits % 2**32])
        return link_idx, entry_idx

    def match_batch(batch: np.ndarray) -> tuple:
        link_idx, entry_idx = generate_pairs(batch)
        if how.peers:
            compare = np.greater if how.one_way else np.not_equal
            eligible = np.flatnonzero(
                compare(codes[entry_idx], self_codes[source_codes[link_idx]])
            )
            link_idx = link_idx[eligible]
            entry_idx = entry_idx[eligible]
        pair_keys, group_ids = _factorize_pairs(
            source_codes[link_idx], codes[entry_idx], len(targets)
        )
        terms = {"n": None, **how.measure.terms(x[link_idx], y_at(entry_idx))}
        sums = {name: np.bincount(group_ids, term) for name, term in terms.items()}
        selected, scores = _select_top_matches(pair_keys, sums, how)
        matches = pair_keys[selected], scores, sums["n"][selected]
        if not how.explained:
            return matches
        top_links = _find_top_contributors(
            group_ids, terms["xy"], link_idx, len(pair_keys)
        )[selected]
        return *matches, top_links, x[top_links] / sums["x"][selected]

    batch_ids = (
        np.cumsum(scan_lengths + is_probed * (how.keep or 0))[link_bounds[:-1]]
        // _PAIRS_PER_BATCH
    )
    batches = np.split(
        np.arange(len(links)), link_bounds[np.flatnonzero(np.diff(batch_ids)) + 1]
    )
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        # The measures handle zero norms and overflow themselves.
        with np.errstate(all="ignore"):
            pair_keys, scores, counts, *contributors = map(
                np.concatenate, zip(*map(match_batch, chunk))
            )
        source_starts = np.flatnonzero(np.diff(pair_keys >> 32, prepend=-1))
        offsets = np.append(source_starts, len(pair_keys))
        flat_columns = {
            "targets": targets.take(pair_keys % 2**32),
            "scores": scores.astype(float),
            "counts": counts,
        }
        if how.explained:
            flat_columns |= {
                "leads": vias.take(via_codes[contributors[0]]),
                "shares": contributors[1],
            }
        arrays = {
            name: pa.ListArray.from_arrays(offsets, flat_columns[name])
            for name in flat_columns
        }
        yield pa.record_batch(
            {"source": sources.take(pair_keys[source_starts] >> 32), **arrays}
        )


def compute_block_dot_products(
    links: pa.Table, lists: Callable[[str], Chunks]
) -> pa.Table:
    """Append the dot ``product`` of each row's ``source`` and ``via`` lists. Both must exist."""
    vias, segment_bounds = _find_runs(lists("via"))
    targets, codes, entry_bounds = _encode_list_entries(lists("target"))
    starts = entry_bounds[segment_bounds]
    lengths = np.diff(entry_bounds[segment_bounds])
    y_at = _make_value_reader(lists("y"), len(codes))

    left, right = (
        pc.index_in(links[name], vias).to_numpy() for name in ("source", "via")
    )
    shorter, longer = np.where(
        lengths[left] <= lengths[right], [left, right], [right, left]
    )
    split_points = (
        np.flatnonzero(np.diff(lengths[longer].cumsum() // _PAIRS_PER_BATCH)) + 1
    )

    def get_sorted_entries(list_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (list, target) keys of the given lists and their entry indices."""
        entry_idx = _concat_ranges(starts[list_idx], lengths[list_idx])
        keys = (
            np.repeat(np.arange(len(list_idx)) * len(targets), lengths[list_idx])
            + codes[entry_idx]
        )
        order = _order(keys)
        return keys[order], entry_idx[order]

    # Accumulate in extended precision so summation order cannot break ties between equal products.
    products = np.zeros(len(links), np.longdouble)
    for batch in np.split(np.arange(len(links)), split_points):
        (short_keys, short_idx), (long_keys, long_idx) = get_sorted_entries(
            shorter[batch]
        ), get_sorted_entries(longer[batch])
        positions = np.minimum(long_keys.searchsorted(short_keys), len(long_keys) - 1)
        link_idx = batch[short_keys // len(targets)]
        is_shared = long_keys[positions] == short_keys
        terms = y_at(short_idx[is_shared]) * y_at(long_idx[positions[is_shared]])
        np.add.at(products, link_idx[is_shared], terms.astype(np.longdouble))
    return links.append_column("product", pa.array(products.astype(float)))


def _entries(lists: Chunks) -> Iterator[pa.Array]:
    """Yield the flattened entries of all lists in order, in batches of bounded size."""
    buffer, size = [], 0
    for chunk in lists.iterchunks():
        values = chunk.flatten()
        for start in range(0, len(values), _ENTRIES_PER_BATCH):
            buffer.append(values.slice(start, _ENTRIES_PER_BATCH))
            if (size := size + len(buffer[-1])) >= _ENTRIES_PER_BATCH:
                yield pa.concat_arrays(buffer)
                buffer, size = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _make_value_reader(
    lists: Chunks, size: int
) -> Callable[[np.ndarray | slice], np.ndarray]:
    """Return a function that looks up the lists' ``size`` flattened entries by index."""
    codes, end, dictionary = np.empty(size, np.uint8), 0, None
    for batch in _entries(lists):
        dictionary = pc.unique(
            batch
            if dictionary is None
            else pa.concat_arrays([dictionary, pc.unique(batch)])
        )
        if len(dictionary) > LOW_CARDINALITY_LIMIT:
            break
        codes[end : (end := end + len(batch))] = pc.index_in(
            batch, dictionary
        ).to_numpy()
    dictionary = dictionary.to_numpy(zero_copy_only=False)
    if end == size:
        return lambda indices: dictionary[codes[indices]]
    values = np.empty(size, np.result_type(dictionary, np.float32))
    end = 0
    for batch in _entries(lists):
        values[end : (end := end + len(batch))] = batch.to_numpy(zero_copy_only=False)
    return lambda indices: values[indices]


def _encode_list_entries(lists: Chunks) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the lists' entries, returning the dictionary, codes and list offsets."""
    lengths = [chunk.value_lengths().to_numpy() for chunk in lists.iterchunks()]
    bounds = np.append(0, np.concatenate(lengths).cumsum())
    return *_dictionary_encode(lambda: _entries(lists), bounds[-1]), bounds


def _dictionary_encode(
    iter_ids: Callable[[], Iterator[pa.Array]], size: int
) -> tuple[pa.Array, np.ndarray]:
    """Encode ``size`` ids, read in batches, as a sorted dictionary and each id's index in it."""
    codes = np.empty(size, np.int32)
    end = 0
    dictionary = next(iter_ids())[:0]
    if pa.types.is_integer(dictionary.type):
        extremes = [
            value
            for batch in iter_ids()
            for value in pc.min_max(batch).as_py().values()
        ]
        min_id, max_id = min(extremes), max(extremes)
        # For a dense integer range, a lookup array is smaller and faster than a hash table.
        if max_id - min_id < 4 * size:
            seen = np.zeros(max_id - min_id + 1, bool)
            for batch in iter_ids():
                seen[batch.to_numpy() - np.int64(min_id)] = True
            ranks = seen.astype(np.int32)
            ranks.cumsum(dtype=np.int32, out=ranks)
            for batch in iter_ids():
                offsets = batch.to_numpy() - np.int64(min_id)
                codes[end : (end := end + len(batch))] = ranks[offsets] - 1
            return pa.array(np.flatnonzero(seen) + min_id, dictionary.type), codes
    for first in (batches := iter_ids()):
        # Look up the known ids in the batch's dictionary, so no hash table has to hold them all.
        # Batches grow with the number of known ids, which keeps the cost at two lookups per id.
        batch = pa.concat_arrays(
            [first, *islice(batches, len(dictionary) // (2 * _ENTRIES_PER_BATCH))]
        )
        encoded = pc.dictionary_encode(batch)
        local_codes = (
            pc.index_in(dictionary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        global_codes = np.full(len(encoded.dictionary), -1, np.int32)
        global_codes[local_codes[local_codes >= 0]] = np.flatnonzero(local_codes >= 0)
        new_idx = np.flatnonzero(global_codes < 0)
        global_codes[new_idx] = len(dictionary) + np.arange(len(new_idx))
        dictionary = pa.concat_arrays([dictionary, encoded.dictionary.take(new_idx)])
        codes[end : (end := end + len(batch))] = global_codes[
            encoded.indices.to_numpy()
        ]
        # Free these buffers: the next batch needs larger ones, so the pool cannot reuse them.
        del batch, encoded, local_codes, global_codes, new_idx
        pa.default_memory_pool().release_unused()
    order = pc.sort_indices(dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    for batch in np.split(codes, range(_ENTRIES_PER_BATCH, size, _ENTRIES_PER_BATCH)):
        batch[:] = ranks[batch]
    return dictionary.take(order), codes


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - lengths.cumsum(), lengths
    )


def _find_runs(column: Chunks) -> tuple[pa.Array, np.ndarray]:
    """Return a sorted column's distinct values and the row offsets of their runs."""
    runs = pc.run_end_encode(pa.concat_arrays(list(column.iterchunks())))
    return runs.values, np.append(0, runs.run_ends.to_numpy())


def _order(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative keys, packing their indices into the low bits for speed."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return keys.argsort(kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _factorize_pairs(
    source: np.ndarray, target: np.ndarray, n_targets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``source << 32 | target`` keys and each pair's index in them."""
    order = _order(source * n_targets + target)
    pair_keys = (source << 32 | target)[order]
    is_first = np.diff(pair_keys, prepend=-1) > 0
    group_ids = np.empty_like(order)
    group_ids[order] = is_first.cumsum() - 1
    return pair_keys[np.flatnonzero(is_first)], group_ids


def _find_top_contributors(
    group_ids: np.ndarray, products: np.ndarray, link_idx: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the link with the largest product in each group. Ties go to the lowest link index."""
    max_products = np.full(n_groups, -np.inf)
    top_links = np.full(n_groups, np.iinfo(np.intp).max)
    np.maximum.at(max_products, group_ids, products)
    is_max = products == max_products[group_ids]
    np.minimum.at(top_links, group_ids[is_max], link_idx[is_max])
    return top_links


def _select_top_matches(
    pair_keys: np.ndarray, sums: dict, how: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the selected matches, in output order.

    ``pair_keys`` are ``source << 32 | target`` values in ascending order.
    """
    selected = np.flatnonzero((sums["n"] >= how.min_common) & ~np.isnan(sums["xy"]))
    scores = how.measure.formula(np, **sums)
    n_common = sums["n"]
    if how.keep is not None:
        selected = (
            selected[_order(n_common.max(initial=0) - n_common[selected])]
            if how.peers
            else selected[::-1]
        )
        source = (pair_keys[selected] >> 32) - (pair_keys[:1] >> 32)
        score_rank = np.unique(-scores[selected], return_inverse=True)[1]
        ranked_idx = selected[_order(source * len(selected) + score_rank)]
        counts = np.bincount(source)
        selected = ranked_idx[
            _concat_ranges(counts.cumsum() - counts, np.minimum(counts, how.keep))
        ]
    return selected, scores[selected]
