"""Detect benchmark passages in a corpus using a positional inverted index.

The index is sharded by document: each shard stores every term's word positions within a few
megabytes of text, so posting lists fit in a task even for very frequent terms. A phrase query
shifts each term's positions by the term's offset in the phrase and intersects them, starting with
the rarest term in the shard.

Benchmark windows are stored in blocks of bounded size. The index is scanned once for the terms of
all blocks, and the blocks are then cross-joined with the shards.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from reelkin.llm.arrays import (
    sizes_to_offsets,
    decode_varints,
    distinct,
    encode_varints,
    merge_spans,
    get_parent_indices,
    slice_by_size,
    concat_ranges,
)
from reelkin.llm.blocks import Block, BlockTable, split_batches_by_bytes
from reelkin.llm.columns import document_key, select_text_bytes, text_key, text_or_empty
from reelkin.llm.words import PUNCTUATION_SPLIT_TABLE, split_words
from reelkin.operators.skew import materialize_distinct_keys, semi_join
from reelkin.sources.location import FolderPath
from reelkin.sources.workspace import (
    materialize,
    materialize_with_aggregates,
    scratch_scope,
)

# Bytes of benchmark text to match against a shard at a time.
ITEM_BYTES_PER_SEARCH = 1 << 20
_CANDIDATES_PER_BATCH = 500_000
_POSITION_MASK = 0xFFFFFFFF

# Each row is either a term with its posting list or a document with its word count.
_INDEX_SCHEMA = "shard long, term binary, positions binary, row long, doc_id long, text_key long, n_words long"
_MATCHES_SCHEMA = (
    "row long, doc_id long, item_id string, exact boolean, start long, end long"
)


@dataclass(frozen=True)
class PositionalIndex:
    """Positional inverted index of a corpus, reusable across benchmarks.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    Null and empty texts have no words. Every row is indexed, including those with a null or
    duplicate id, and long texts are not truncated.
    """

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: FolderPath | None = None
    ) -> PositionalIndex:
        """Index ``docs``. Pass a new ``folder`` to persist the index beyond this application."""
        texts = select_text_bytes(docs, text_key()).withColumn(
            "row", monotonically_increasing_id()
        )
        entries = texts.mapInArrow(_build_index_shards, _INDEX_SCHEMA)
        if folder is None:
            return cls(materialize(entries))
        entries.write.parquet(os.fspath(folder))
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: FolderPath) -> PositionalIndex:
        """Load an index that ``build`` wrote to ``folder``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(os.fspath(folder)))

    def matches(
        self,
        benchmark: DataFrame,
        window: int = 10,
        slop: int = 2,
        item_bytes: int = ITEM_BYTES_PER_SEARCH,
    ) -> DataFrame:
        """Find passages that contain a window of a ``benchmark`` item (``item_id``, ``text``).

        A window is ``window`` consecutive words, or the whole item if it is shorter. It matches as
        an ``exact`` phrase, or in order with up to ``slop`` intervening words. Overlapping matches
        of the same type and item are merged into one passage with word range [``start``, ``end``).
        A large benchmark is searched in blocks of about ``item_bytes``.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "The window must be positive, and the slop must not be negative."
            )
        text = text_or_empty().cast("binary").alias("text")
        items = benchmark.select(col("item_id").cast("string"), text).distinct()
        with scratch_scope(self.table.sparkSession) as keep:
            items, stats = materialize_with_aggregates(
                items, n_bytes=F.sum(length("text"))
            )
            partitioned = items.repartition(
                math.ceil((stats["n_bytes"] or 1) / item_bytes)
            )
            phrases = BlockTable.store(
                partitioned,
                partial(_build_phrase_block, window),
                item_bytes,
                n_windows=lambda block: len(block["item"]),
            )
            search = partial(_search_shard, window, slop)
            return keep(self._shards(phrases).cross(phrases, search, _MATCHES_SCHEMA))

    def contamination(
        self, benchmark: DataFrame, window: int = 10, slop: int = 2
    ) -> DataFrame:
        """Measure each indexed row's overlap with the ``benchmark``.

        ``n_hit`` counts how many of the row's ``n_words`` are covered by exact matches; any hit
        marks it as ``contaminated``. ``item_ids`` lists the distinct exactly matched items, sorted
        as strings, and ``near_item_ids`` those that match with intervening words. Items with a
        null id count toward ``n_hit`` but are not listed.
        """
        preceding_rows = (
            Window.partitionBy("row")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_exact = col("exact")
        item_id = col("item_id")
        uncovered_start = greatest(
            "start", F.max(when(is_exact, col("end"))).over(preceding_rows)
        )
        hits = (
            self.matches(benchmark, window, slop)
            .withColumn(
                "fresh", when(is_exact, greatest(col("end") - uncovered_start, lit(0)))
            )
            .groupBy("row")
            .agg(
                F.sum("fresh").alias("n_hit"),
                sort_array(collect_set(when(is_exact, item_id))).alias("item_ids"),
                sort_array(collect_set(when(~is_exact, item_id))).alias(
                    "near_item_ids"
                ),
            )
        )
        n_hit = coalesce("n_hit", lit(0))
        empty_array = array().cast("array<string>")
        return self._documents.join(hits, "row", "left").select(
            "doc_id",
            "text_key",
            "n_words",
            n_hit.alias("n_hit"),
            (n_hit > 0).alias("contaminated"),
            *(
                coalesce(name, empty_array).alias(name)
                for name in ("item_ids", "near_item_ids")
            ),
        )

    @property
    def _documents(self) -> DataFrame:
        return self.table.filter(col("row").isNotNull()).drop("term", "positions")

    def _shards(self, phrases: BlockTable) -> BlockTable:
        """Return each shard's documents and its posting lists for the terms in ``phrases``."""
        terms = phrases.map(
            lambda _, block: pa.table({"term": block["vocabulary"]}), "term binary"
        )
        postings = semi_join(
            self.table.select("shard", "term", "positions"),
            materialize_distinct_keys(terms, "term"),
        )
        entries = postings.unionByName(
            self._documents.drop("text_key"), allowMissingColumns=True
        )
        return BlockTable.gather(entries, "shard")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Run ``PositionalIndex.contamination`` on a temporary index of ``docs``."""
    with scratch_scope(docs.sparkSession) as keep:
        return keep(PositionalIndex.build(docs).contamination(benchmark, window, slop))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain an exact benchmark window, leaving all columns unchanged."""
    report = contamination(docs, benchmark, window, slop=0).filter("contaminated")
    contaminated_keys = materialize(
        report.select(struct("doc_id", "text_key").alias("key")).distinct()
    )
    keyed = docs.select(document_key(), struct("*")).toDF("key", "document")
    return keyed.join(contaminated_keys, "key", "left_anti").select("document.*")


def _build_index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        vocabulary, term_ids, doc_offsets = split_words(
            batch["text"], PUNCTUATION_SPLIT_TABLE
        )
        positions = (
            np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
            & _POSITION_MASK
        )
        list_offsets = sizes_to_offsets(np.bincount(term_ids))
        gaps = np.diff(positions, prepend=0)
        gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]
        postings = pa.table(
            {"term": vocabulary, "positions": encode_varints(gaps, list_offsets)}
        )
        documents = {name: batch[name] for name in ("row", "doc_id", "text_key")}
        entries = pa.concat_tables(
            [postings, pa.table(documents | {"n_words": np.diff(doc_offsets)})],
            promote_options="default",
        )
        shard_id = pa.repeat(batch["row"][0], len(entries))
        yield from entries.add_column(0, "shard", shard_id).to_batches()


def _build_phrase_block(window: int, items: pa.RecordBatch) -> dict:
    """Build sliding windows: each one's ``item`` index and flattened ``terms``, padded with -1."""
    vocabulary, term_ids, item_offsets = split_words(
        items["text"], PUNCTUATION_SPLIT_TABLE
    )
    sizes = np.diff(item_offsets)
    n_windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item_idx = get_parent_indices(n_windows)
    offsets = np.arange(window)
    positions = concat_ranges(item_offsets[:-1], n_windows)[:, None] + offsets
    terms = np.append(term_ids, np.int32(-1))[
        np.where(offsets < sizes[item_idx, None], positions, -1)
    ].ravel()
    return {
        "vocabulary": vocabulary,
        "terms": terms,
        "item": item_idx,
        "item_ids": items["item_id"],
    }


def _search_shard(window: int, slop: int, stored: Block, phrases: Block) -> pa.Table:
    windows = phrases["terms"].to_numpy().reshape(-1, window)
    item_idx = phrases["item"].to_numpy()
    term_id = pc.index_in(stored["term"], phrases["vocabulary"]).cast(pa.int64())
    shard = pa.table(stored | {"term_id": term_id})
    documents = shard.filter(pc.is_valid(shard["row"])).sort_by("row")
    doc_offsets = sizes_to_offsets(documents["n_words"].to_numpy())
    postings = shard.filter(pc.is_valid(shard["term_id"])).sort_by("term_id")
    term_ids, (gaps, list_offsets) = postings["term_id"].to_numpy(), decode_varints(
        postings["positions"]
    )
    # Concatenate all posting lists, packed as term << 32 | position, and append a sentinel.
    prefix_sums = sizes_to_offsets(gaps)
    entries = prefix_sums[1:] + np.repeat(
        (term_ids << 32) - prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
    )
    entries = np.append(entries, 1 << 62)
    # Give the padding term (-1) the highest frequency so that it always sorts last.
    frequency = np.zeros(windows.max(initial=0) + 2, np.int32)
    frequency[term_ids], frequency[-1] = np.diff(list_offsets), len(entries)

    min_frequency = frequency[windows].min(axis=1)
    candidates = np.flatnonzero(min_frequency)
    starts = ends = np.empty(0, np.int64)
    for chunk in slice_by_size(
        min_frequency[candidates] * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        terms = windows[candidates[chunk]].astype(np.int64)
        phrase_idx, start = _intersect_postings(entries, terms, frequency[terms], slop)
        phrase_idx, start, end, is_exact = _align_phrases(
            entries, terms, phrase_idx, start, slop
        )
        within_doc = end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        match_key = (2 * item_idx[candidates[chunk]][phrase_idx] + is_exact) << 32
        starts, ends = merge_spans(
            np.append(starts, (match_key | start)[within_doc]),
            np.append(ends, (match_key | end)[within_doc]),
        )

    match_key = starts >> 32
    starts = starts & _POSITION_MASK
    ends = ends & _POSITION_MASK
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.table(
        {
            "row": documents["row"].take(doc_idx),
            "doc_id": documents["doc_id"].take(doc_idx),
            "item_id": phrases["item_ids"].take(match_key // 2),
            "exact": match_key % 2 == 1,
            "start": starts - doc_offsets[doc_idx],
            "end": ends - doc_offsets[doc_idx],
        }
    )


def _find_next_position(
    entries: np.ndarray, term: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return each term's first position at or after ``position``, or one beyond range if none."""
    return entries[entries.searchsorted(term << 32 | np.maximum(position, 0))] - (
        term << 32
    )


def _intersect_postings(
    entries: np.ndarray, terms: np.ndarray, frequency: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase indices and starts where every term is within ``slop`` of its offset."""
    rarest_first = np.argsort(frequency, axis=1)
    sizes = frequency.min(axis=1)
    pivot = rarest_first[:, 0]
    phrase_idx = get_parent_indices(sizes)
    list_starts = entries.searchsorted(terms[np.arange(len(terms)), pivot] << 32)
    start = (entries[concat_ranges(list_starts, sizes)] & _POSITION_MASK) - pivot[
        phrase_idx
    ]
    for offsets in rarest_first.T[1:]:
        offset = offsets[phrase_idx]
        term = terms[phrase_idx, offset]
        min_position = start + offset - slop * (offset < pivot[phrase_idx])
        within_slop = (term < 0) | (
            _find_next_position(entries, term, min_position) <= min_position + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    # Intervening words before the rarest term move the start earlier by up to ``slop``.
    starts = start[:, None] - np.arange(slop + 1)
    candidates = distinct((phrase_idx[:, None] << 32 | starts)[starts >= 0])
    return candidates >> 32, candidates & _POSITION_MASK


def _align_phrases(
    entries: np.ndarray,
    terms: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Verify candidates term by term. Return each match's phrase index, start, end and exact flag."""
    end = start
    n_skipped = np.zeros(len(start), np.int64)
    for offset, column in enumerate(terms.T):
        term = column[phrase_idx]
        gap = np.where(term < 0, 0, _find_next_position(entries, term, end) - end)
        end = end + gap + (term >= 0)
        n_skipped = n_skipped + gap
        within_slop = n_skipped <= (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        end = end[within_slop]
        n_skipped = n_skipped[within_slop]
    return phrase_idx, start, end, n_skipped == 0
