"""Corpus-wide removal of exact and near-duplicate lines, by edit distance.

Exact duplicates are merged first. The distinct lines are then self-joined by segment partitioning
(Pass-Join; Li, Deng, Wang and Feng, VLDB 2011): a line is split into ``max_edits + 1`` segments, so
any similar line contains one of them unchanged at nearly the same position. Segments are indexed by
line length and segment number, and each line probes the indexes for its own and slightly shorter
lengths.

Join keys are counted up front, so the join only shuffles lines that share a key with another line.
Large keys are split into tiles. Candidates are verified within their tile, which emits only the
earliest match for each line.

Lines generated from a template all share the segments of its fixed part, which creates hot keys.
The lines of hot keys are joined in a separate pass: they are split more finely and indexed under
their rarest segments, which cover the variable part. Both passes find every match.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin import settings
from reelkin.llm.arrays import (
    flag_run_starts,
    distinct,
    get_parent_indices,
    slice_by_size,
    concat_ranges,
)
from reelkin.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockTable,
    GlobalCounts,
    rebatch_by_key,
)
from reelkin.llm.columns import (
    TILE_COLUMNS,
    WORD_PATTERN,
    replicate_to_band_tiles,
    bind,
    columns_except,
    document_key,
    text_or_empty,
)
from reelkin.llm.edit_distance import bounded_levenshtein
from reelkin.llm.line_segments import Segmenter, to_code_points
from reelkin.operators.skew import lookup_join, repartition_if_needed
from reelkin.sources.workspace import (
    materialize,
    materialize_with_count,
    release,
    scratch_scope,
)

# Beyond this many bands, replicating a key's lines to tiles costs more than re-segmenting them.
_CROWDED_BANDS = 8
# Segment counts available to hot-key lines, as multiples of the minimum number of segments.
_FINER_CUTS = (1, 2, 4, 8)
_CHARACTER_CLASSES = 32
_LINES_AT_ONCE = 4000
_PAIRS_AT_ONCE = 500_000

_PLACE = "struct<document: struct<doc_id: long, text_key: long>, line_no: int>"
_LINES = f"text string, digest binary, place {_PLACE}"
_POSTINGS = f"{_LINES}, key long, indexed boolean, n_lines long, n_indexed long"
_MATCHES = f"digest binary, original {_PLACE}, distance int"


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 20
) -> DataFrame:
    """Find the lines that are within ``max_edits`` character edits of an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first), then by zero-based
    ``line_no``. Lines shorter than ``min_chars`` only match exactly, since a few edits could change
    them entirely; blank ones among them are paragraph separators and never match. Returns
    ``doc_id``, ``text_key`` and ``line_no``, plus the ``original_doc_id``, ``original_line_no`` and
    ``distance`` of the earliest similar line.

    Rows with the same id and text count as one document. Different texts with the same id are
    ordered by ``text_key``. A null text has no lines, and long lines are not truncated.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars.")
    exploded_lines = posexplode(split(make_valid_utf8("text"), "\n")).alias(
        "line_no", "text"
    )
    is_long_enough = F.length("text") >= min_chars
    lines = (
        repartition_if_needed(
            docs.select(document_key().alias("document"), text_or_empty().alias("text"))
        )
        .select("document", exploded_lines)
        .where(is_long_enough | col("text").rlike(WORD_PATTERN))
        .select("text", struct("document", "line_no").alias("place"))
    )
    digest = unhex(md5("text")).alias("digest")
    with scratch_scope(docs.sparkSession) as keep:
        first_occurrences = (
            lines.where(is_long_enough)
            .groupBy("text")
            .agg(F.min("place").alias("place"))
        )
        near_matches = _find_earliest_matches(
            first_occurrences.select("text", digest, "place"), max_edits, min_chars
        )
        occurrences = materialize(lines.select(digest, "place"))
        exact_matches = (
            occurrences.groupBy("digest")
            .agg(F.min("place").alias("original"), count("*").alias("n"))
            .where(col("n") > 1)
            .select("digest", "original", lit(0).alias("distance"))
        )
        earliest_match = F.min(struct("original", "distance")).alias("match")
        originals = (
            near_matches.union(exact_matches).groupBy("digest").agg(earliest_match)
        )
        return keep(
            lookup_join(occurrences, originals, ["digest"])
            .where(col("place") != col("match.original"))
            .select(
                "place.document.*",
                "place.line_no",
                col("match.original.document.doc_id").alias("original_doc_id"),
                col("match.original.line_no").alias("original_line_no"),
                "match.distance",
            )
        )


def dedup_lines(docs: DataFrame, max_edits: int = 3, min_chars: int = 20) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` without the lines from ``find_duplicate_lines``.

    Null texts stay null. Also returns the original line count ``n_lines``, the number removed
    ``n_removed``, and ``n_near``, how many of those were near rather than exact duplicates.
    """
    return _rewrite_documents(docs, max_edits, min_chars).select(
        "key.doc_id", "text", "n_lines", "n_removed", "n_near"
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove the lines from ``find_duplicate_lines``, dropping rows that lose all their words.

    ``n_chars``, if present, is recomputed for modified texts. Other columns are unchanged.
    """
    is_modified = col("n_removed") > 0
    rows = _rewrite_documents(docs, max_edits, min_chars).where(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )

    def build_output_column(name: str) -> Column:
        if name.lower() == "text":
            return col("text")
        original = col("others")[name]
        if name.lower() == "n_chars":
            length = F.length("text").cast(docs.schema[name].dataType)
            return when(is_modified, length).otherwise(original)
        return original

    return rows.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


def _rewrite_documents(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    removals = (
        find_duplicate_lines(docs, max_edits, min_chars)
        .groupBy(struct("doc_id", "text_key").alias("key"))
        .agg(
            collect_set("line_no").alias("removed"),
            size(collect_set(when(col("distance") > 0, col("line_no")))).alias(
                "n_near"
            ),
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    other_columns = struct(*columns_except(docs, ["text"]))
    keyed = docs.select(document_key(), col("text").cast("string"), other_columns)
    all_lines = split("text", "\n")
    is_unchanged = col("removed").isNull()
    counts = {"n_lines": array_size(all_lines), "n_removed": array_size("removed")}
    counts["n_near"] = col("n_near")
    return (
        keyed.toDF("key", "text", "others")
        .join(removals, "key", "left")
        .select(
            "key",
            "others",
            when(is_unchanged, col("text"))
            .otherwise(bind(all_lines, join_remaining_lines))
            .alias("text"),
            *(
                coalesce(n, lit(0)).cast("long").alias(name)
                for name, n in counts.items()
            ),
        )
    )


def _find_earliest_matches(
    lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Find the earliest similar line, per tile, for each of the distinct ``lines``."""
    coarse = Segmenter(max_edits, min_chars)
    fine = Segmenter(max_edits, min_chars, _FINER_CUTS)
    hot_key_threshold = _CROWDED_BANDS * settings.tile_side_length(lines.sparkSession)
    matches, hot_lines = _join_on_segments(
        _store_line_blocks(lines, BLOCK_BYTES), coarse, hot_key_threshold
    )
    if hot_lines is None:
        return matches
    blocks = _store_line_blocks(
        repartition_if_needed(hot_lines),
        BLOCK_BYTES * len(coarse.probes) // len(fine.probes),
    )
    n_segments = blocks.figures["n_lines"] * sum(fine.cuts)
    frequencies = blocks.count(
        lambda block: fine.own_segments(block["text"]), n_segments
    )
    return matches.union(_join_on_segments(blocks, fine, math.inf, frequencies)[0])


def _store_line_blocks(lines: DataFrame, block_bytes: int) -> BlockTable:
    schema = to_arrow_schema(StructType.fromDDL(_LINES))
    return BlockTable.store(
        lines,
        lambda rows: dict(zip(schema.names, rows.cast(schema).columns)),
        block_bytes,
        n_lines=lambda block: len(block["text"]),
    )


def _join_on_segments(
    blocks: BlockTable,
    segmenter: Segmenter,
    hot_key_threshold: float,
    *segment_counts: GlobalCounts,
) -> tuple[DataFrame, DataFrame | None]:
    """Self-join lines on segment keys, returning the matches and the lines of any hot keys.

    A key that indexes more than ``hot_key_threshold`` lines is hot and is left out of the join. If
    ``segment_counts`` are provided, only each line's rarest segments are indexed.
    """

    def count_keys(
        block: Block, *frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, key_idx, _, is_indexed = segmenter.entries(block["text"], *frequencies)
        n_indexed = np.bincount(key_idx[is_indexed], minlength=len(keys))
        return keys, np.column_stack([np.bincount(key_idx), n_indexed])

    def build_postings(
        _: int, block: Block, totals: np.ndarray, *frequencies: np.ndarray
    ) -> pa.Table:
        keys, key_idx, line_idx, is_indexed = segmenter.entries(
            block["text"], *frequencies
        )
        n_lines, n_indexed = totals.reshape(-1, 2)[key_idx].T
        is_joinable = (n_lines > 1) & (n_indexed > 0) & (n_indexed <= hot_key_threshold)
        key_columns = {"key": keys.view(np.int64)[key_idx], "indexed": is_indexed}
        key_columns |= {"n_lines": n_lines, "n_indexed": n_indexed}
        line_columns = {
            name: values.take(line_idx[is_joinable]) for name, values in block.items()
        }
        return pa.table(
            line_columns
            | {name: values[is_joinable] for name, values in key_columns.items()}
        )

    def select_hot_lines(_: int, block: Block, totals: np.ndarray) -> pa.Table:
        entries = segmenter.entries(block["text"])
        n_indexed = totals.reshape(-1, 2)[entries.key, 1]
        return pa.table(block).take(
            distinct(entries.line[n_indexed > hot_key_threshold])
        )

    key_counts = blocks.count(
        count_keys, blocks.figures["n_lines"] * len(segmenter.probes), segment_counts
    )
    tiles = _tiles(blocks.map(build_postings, _POSTINGS, [key_counts, *segment_counts]))
    matches = materialize(
        tiles.mapInArrow(partial(_verify_candidates, segmenter.max_edits), _MATCHES)
    )
    hot_lines, n_hot_lines = None, 0
    if key_counts.largest > hot_key_threshold:
        hot_lines, n_hot_lines = materialize_with_count(
            blocks.map(select_hot_lines, _LINES, [key_counts])
        )
    release(
        blocks.table, key_counts.table, *(totals.table for totals in segment_counts)
    )
    return matches, hot_lines if n_hot_lines else None


def _tiles(postings: DataFrame) -> DataFrame:
    """Partition each key's lines into sorted tiles that pair every indexed line with all others.

    If a key spans more than one tile, its probe-only lines get separate bands, which do not need to
    be compared with each other.
    """
    spark = postings.sparkSession
    side_length = settings.tile_side_length(spark)
    line_hash = xxhash64("digest")
    fits_one_tile = col("n_lines") <= side_length
    pairs_with_all = fits_one_tile | col("indexed")
    n_indexed_bands = ceil(col("n_indexed") / side_length)
    n_probe_bands = when(fits_one_tile, 0).otherwise(
        ceil((col("n_lines") - col("n_indexed")) / side_length)
    )
    probe_band = n_indexed_bands + pmod(line_hash, n_probe_bands)
    band = when(pairs_with_all, pmod(line_hash, n_indexed_bands)).otherwise(probe_band)
    return (
        replicate_to_band_tiles(
            postings,
            band,
            n_indexed_bands + when(pairs_with_all, n_probe_bands).otherwise(0),
        )
        .withColumn("tile", xxhash64("key", *TILE_COLUMNS))
        .withColumn("one_band", col(TILE_COLUMNS[0]) == col(TILE_COLUMNS[1]))
        .drop("key", "n_lines", "n_indexed", *TILE_COLUMNS)
        .repartition(settings.task_count(spark), "tile")
        .sortWithinPartitions("tile", "place")
    )


def _verify_candidates(
    max_edits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", _LINES_AT_ONCE):
        code_points, offsets = to_code_points(tiles["text"])
        lines = np.split(code_points, offsets[1:-1])
        matches = {}
        for later, earlier in _generate_candidate_pairs(
            tiles, code_points, np.diff(offsets), max_edits
        ):
            if later not in matches:
                distance = bounded_levenshtein(lines[earlier], lines[later], max_edits)
                if distance is not None:
                    matches[later] = (later, earlier, distance)
        later, earlier, distance = (
            np.array([*matches.values()], np.int32).reshape(-1, 3).T
        )
        columns = [tiles["digest"].take(later), tiles["place"].take(earlier), distance]
        yield from pa.table(columns, ["digest", "original", "distance"]).to_batches()


def _generate_candidate_pairs(
    tiles: pa.Table, code_points: np.ndarray, lengths: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield, in order, the (later, earlier) row pairs in a tile with similar character counts."""
    tile_ids, is_indexed, bands, is_single_band = (
        tiles[name].to_numpy() for name in ("tile", "indexed", "band", "one_band")
    )
    bins = (
        get_parent_indices(lengths) * _CHARACTER_CLASSES
        + code_points % _CHARACTER_CLASSES
    )
    char_counts = np.bincount(bins, minlength=len(tile_ids) * _CHARACTER_CLASSES)
    char_counts = char_counts.astype(np.int8).reshape(len(tile_ids), -1)

    row_idx = np.arange(len(tile_ids))
    tile_start = np.maximum.accumulate(row_idx * flag_run_starts(tile_ids))
    for chunk in slice_by_size(row_idx - tile_start, _PAIRS_AT_ONCE):
        n_earlier = (row_idx - tile_start)[chunk]
        later = np.repeat(row_idx[chunk], n_earlier)
        earlier = concat_ranges(tile_start[chunk], n_earlier)
        should_compare = is_indexed[later] | is_indexed[earlier]
        should_compare &= is_single_band[later] | (bands[later] != bands[earlier])
        later = later[should_compare]
        earlier = earlier[should_compare]
        # An edit changes at most two counts. int8 overflow is safe: it only shrinks a difference.
        l1_distances = (
            np.abs(char_counts[later] - char_counts[earlier]).view(np.uint8).sum(axis=1)
        )
        is_candidate = l1_distances <= 2 * max_edits - np.abs(
            lengths[later] - lengths[earlier]
        )
        yield from zip(later[is_candidate].tolist(), earlier[is_candidate].tolist())
