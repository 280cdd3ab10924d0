"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute each shingle's document frequency. A document with too many unique shingles cannot match
   any other, which prunes most of a corpus. Documents with the same size and the same shared
   shingles, such as copies or instances of one template, have the same links and are collapsed
   into a single set.
2. Apply prefix filtering: two linked sets must share one of their few rarest shingles, their
   *prefixes*. A shingle's *leader* is the lowest-id set with that shingle in its prefix, and each
   set is sent to the group of every leader of its prefix.
3. Within each leader's group, T-occurrence search finds the sets that reach the required overlap.
   Large groups are split into tiles. A link is counted only at the leader of the rarest shingle
   the two sets share, and each tile emits only link counts and a spanning forest.

Shingles are identified by 64-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from reelkin import settings
from reelkin.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    distinct,
    get_parent_indices,
    concat_ranges,
    hash_uint64,
)
from reelkin.llm.blocks import Block, BlockTable
from reelkin.llm.columns import (
    TILE_COLUMNS,
    columns_except,
    document_key,
    replicate_to_pair_tiles,
    select_text_bytes,
    text_key,
)
from reelkin.llm.divide_skip import InvertedIndex
from reelkin.llm.words import word_block
from reelkin.operators.components import label_components
from reelkin.operators.ordering import top_n_per_group
from reelkin.operators.skew import lookup_join
from reelkin.sources.workspace import materialize, release, scratch_scope

_SHINGLE_SETS_SCHEMA = (
    "row long, doc_id long, text_key long, n_shingles long,"
    " set_key binary, n_shared long, shared array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets reach the Jaccard ``similarity``.

    A shingle is ``width`` consecutive ASCII-lowercased words; a shorter text is a single shingle.
    For each row, returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the smallest
    id in its connected component), ``n_links``, and whether it is its cluster's ``representative``.

    Null and empty texts have no shingles and no links. Duplicate rows count as copies of each
    other, and only one of them can be the representative. Null ids sort last. Long texts are not
    truncated.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "The width must be positive, and the similarity above 0 and at most 1."
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    with scratch_scope(docs.sparkSession) as keep:
        shingle_sets = _build_shingle_sets(docs, width, threshold)
        is_candidate = col("set_key").isNotNull()
        sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "row")
        nodes = materialize(
            shingle_sets.filter(is_candidate)
            .groupBy("set_key", "n_shingles", "n_shared")
            .agg(
                F.min("row").alias("node"),
                count("*").alias("copies"),
                F.min(sort_key).alias("senior"),
            )
        )
        shingles = shingle_sets.filter(is_candidate).select(
            col("row").alias("node"), "shared"
        )
        distinct_sets = materialize(
            nodes.drop("set_key", "senior").join(shingles, "node")
        )
        links = materialize(_find_similar_sets(distinct_sets, threshold))

        doc_columns = ["doc_id", "text_key", "n_shingles"]
        representative = when(col("n_links") > 0, col("senior")).otherwise(sort_key)
        clusters = _assign_clusters(nodes, links, threshold)
        clustered = lookup_join(
            shingle_sets.filter(is_candidate), clusters, ["set_key"]
        ).select(
            *doc_columns,
            representative["doc_id"].alias("component_id"),
            "n_links",
            (representative["row"] == col("row")).alias("representative"),
        )
        singletons = shingle_sets.filter(~is_candidate).select(
            *doc_columns, "doc_id", lit(0), lit(True)
        )
        return keep(clustered.union(singletons))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep each cluster's representative from ``cluster_near_duplicates``, with columns unchanged.

    Rows with the same id and text, including empty texts, are deduplicated by keeping the one that
    sorts first on its other columns.
    """
    representatives = cluster_near_duplicates(docs, width, similarity).filter(
        "representative"
    )
    tiebreaker = to_json(struct(*columns_except(docs, ["text"])))
    keyed = docs.select(document_key(), struct("*"), tiebreaker).toDF(
        "key", "document", "details"
    )
    deduplicated = top_n_per_group(keyed, ["key"], ["details"], 1)
    keys = representatives.select(struct("doc_id", "text_key").alias("key"))
    return deduplicated.join(keys, "key", "left_semi").select("document.*")


def _build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document. Match candidates list their ``shared`` shingles rarest first."""
    rows = select_text_bytes(docs, text_key())
    blocks = BlockTable.store(rows, word_block, n_words=lambda block: len(block["ids"]))

    def count_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys, _, shingle_idx = _hash_shingles(block, width)
        return keys, np.bincount(shingle_idx)

    frequencies = blocks.count(count_shingles, blocks.figures["n_words"])
    shingle_sets = materialize(
        blocks.map(
            partial(_build_shingle_set_table, width, threshold),
            _SHINGLE_SETS_SCHEMA,
            [frequencies],
        )
    )
    release(blocks.table, frequencies.table)
    return shingle_sets


def _find_similar_sets(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node, other, n_links`` per tile and linked set; ``other`` is its spanning tree root."""
    spark = shingle_sets.sparkSession
    min_overlap = ceil(col("n_shingles") * threshold.numerator / threshold.denominator)
    prefix = F.slice("shared", 1, (col("n_shared") - min_overlap + 1).cast("int"))
    prefixes = shingle_sets.select(
        "node", "n_shingles", posexplode(prefix).alias("place", "shingle")
    )
    leaders = (
        prefixes.groupBy("shingle")
        .agg(F.min("node").alias("leader"), count("*").alias("n_sets"))
        .filter(col("n_sets") > 1)
    )
    assignments = materialize(
        lookup_join(prefixes, leaders, ["shingle"])
        .groupBy("leader", "node", "n_shingles")
        .agg(collect_list("place").alias("led"))
    )
    bands_by_sets = ceil(count("*") / settings.tile_side_length(spark))
    bands_by_shingles = ceil(F.sum("n_shingles") / settings.max_group_rows(spark))
    n_bands = least(greatest(bands_by_sets, bands_by_shingles), count("*"))
    large_groups = (
        assignments.groupBy("leader")
        .agg(n_bands.alias("bands"))
        .filter(col("bands") > 1)
    )
    members = lookup_join(
        assignments.drop("n_shingles"), large_groups, ["leader"], "left"
    ).join(shingle_sets, "node")
    return (
        replicate_to_pair_tiles(members, "node", coalesce("bands", lit(1)))
        .repartition(settings.task_count(spark), "leader", *TILE_COLUMNS)
        .groupBy("leader", *TILE_COLUMNS)
        .applyInArrow(
            lambda tile: _link_sets_in_tile(tile, threshold),
            "node long, other long, n_links long",
        )
    )


def _assign_clusters(
    nodes: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Map each ``set_key`` to its cluster representative (``senior``) and ``n_links`` per copy."""
    overlap = col("n_shared")
    union = 2 * col("n_shingles") - col("n_shared")
    copies_are_linked = overlap * threshold.denominator >= union * threshold.numerator
    n_copy_links = when(copies_are_linked, col("copies") - 1).otherwise(0)
    components = label_components(links.select("node", "other"))
    representatives = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("senior").alias("head"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    linked_nodes = lookup_join(components, representatives, ["component"]).join(
        degrees, "node"
    )
    return nodes.join(linked_nodes, "node", "left").select(
        "set_key",
        coalesce("head", "senior").alias("senior"),
        (coalesce("n_others", lit(0)) + n_copy_links).alias("n_links"),
    )


def _hash_shingles(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingle hashes and distinct (document, shingle) index pairs."""
    word_hashes = block["hashes"].to_numpy()[block["ids"].to_numpy()]
    offsets = block["bounds"].to_numpy()
    sizes = np.diff(offsets)
    # Pad short texts to one full shingle.
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    sizes = sizes + padding
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[i : i + len(hashes)]
    shingle_counts = np.maximum(sizes - width + 1, 0)
    within_doc_hashes = hashes[
        concat_ranges(sizes_to_offsets(sizes)[:-1], shingle_counts)
    ]
    keys, shingle_idx = np.unique(hash_uint64(within_doc_hashes), return_inverse=True)
    pairs = distinct(get_parent_indices(shingle_counts) << 32 | shingle_idx)
    return keys, pairs >> 32, pairs & 0xFFFFFFFF


def _build_shingle_set_table(
    width: int, threshold: Fraction, block_id: int, block: Block, totals: np.ndarray
) -> pa.Table:
    keys, doc_idx, shingle_idx = _hash_shingles(block, width)
    hashes, doc_freq, n_documents = (
        keys[shingle_idx],
        totals[shingle_idx],
        len(block["doc_id"]),
    )
    sizes = np.bincount(doc_idx, minlength=n_documents)
    n_shared = np.bincount(doc_idx[doc_freq > 1], minlength=n_documents)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (sizes > 0) & (n_shared >= min_overlap)

    shared_idx = np.flatnonzero((doc_freq > 1) & is_candidate[doc_idx])
    rarest_first = shared_idx[np.lexsort((doc_freq[shared_idx], doc_idx[shared_idx]))]
    hashes, offsets = hashes[rarest_first].view(np.int64), sizes_to_offsets(
        n_shared * is_candidate
    )
    set_keys = [
        xxhash.xxh3_128_digest(hashes[start:end], seed=size) if start < end else None
        for start, end, size in zip(offsets, offsets[1:], sizes.tolist())
    ]
    return pa.table(
        {
            "row": block_id + np.arange(n_documents),
            "doc_id": block["doc_id"],
            "text_key": block["text_key"],
            "n_shingles": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "n_shared": n_shared,
            "shared": pa.ListArray.from_arrays(offsets, hashes),
        }
    )


def _link_sets_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Match each set in the tile's high band against the earlier sets in its low band."""
    tile = tile.sort_by([("band", "ascending"), ("node", "ascending")])
    nodes, sizes, n_copies, bands = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies", "band")
    )
    low_band, high_band = (tile[name][0].as_py() for name in TILE_COLUMNS)
    shared = tile["shared"].combine_chunks()
    leader_positions = tile["led"].to_numpy()
    n_shared = shared.value_lengths().to_numpy()
    index = InvertedIndex(shared.flatten().to_numpy(), n_shared)
    offsets = sizes_to_offsets(n_shared)

    overlap_numerator = threshold.numerator
    overlap_denominator = threshold.numerator + threshold.denominator
    n_indexed = np.count_nonzero(bands == low_band)
    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)
    for query in np.flatnonzero(bands == high_band):
        if not (n_earlier := min(query, n_indexed)):
            continue
        list_ids = index.list_ids[offsets[query] : offsets[query + 1]]
        required_overlap = -(
            -(sizes[:n_earlier] + sizes[query])
            * overlap_numerator
            // overlap_denominator
        )
        min_overlap = -(-sizes[query] * threshold.numerator // threshold.denominator)
        matches = index.search(
            distinct(list_ids), np.maximum(required_overlap, min_overlap)
        )
        prefix_hits = index.probe(
            list_ids[: leader_positions[query].max() + 1], matches
        )
        is_leader_position = np.bincount(leader_positions[query]) > 0
        matches = matches[
            prefix_hits.any(axis=0) & is_leader_position[prefix_hits.argmax(axis=0)]
        ]
        n_links[matches] += n_copies[query]
        n_links[query] += n_copies[matches].sum()
        min_root, *other_roots = distinct(np.append(roots[matches], roots[query]))
        for other_root in other_roots:
            roots[roots == other_root] = min_root
    return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )
