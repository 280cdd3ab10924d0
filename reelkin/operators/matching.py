"""Sparse join-and-score operator shared by all neighborhood methods.

``left`` holds ``(source, via, x)`` and ``right`` holds ``(via, target, y)``. Joining on ``via``
gives a source and a target one ``(x, y)`` pair per shared key, and a measure aggregates those pairs
into a score. Users are matched to users via movies, users to movies via neighbors, and so on. The
rows of ``left`` are *links*, and the rows of ``right`` with the same via form its *posting list*.

The joined pairs outnumber the ratings a hundredfold, so they are not materialized as rows if that
can be avoided:

* Light sources are hash-partitioned into blocks of bounded work. Each block receives one copy of
  every posting list it needs, and a task aggregates and ranks the block's pairs. The more blocks
  there are, the fewer of a block's sources share a list, so the number of shuffled entries
  approaches the number of pairs. Entries are therefore serialized with ``parcels``, at a few bytes
  each, and are never sorted during the shuffle. Blocks are also as large as the memory budget for
  their lists allows, with links deserialized one sub-partition (*part*) at a time.
* A heavy source, which produces too many pairs for one task, is distributed across the cluster
  with a tiled join and an aggregation. For symmetric peer matching this is only needed between two
  heavy sources: a heavy-light match is computed in the light source's block and then reversed.

Both strategies are exact and produce the same matches.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnan,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from reelkin import settings
from reelkin.functions.measures import DOT_PRODUCT, MatchConfig
from reelkin.operators import parcels
from reelkin.operators.block_product import (
    LOW_CARDINALITY_LIMIT,
    group_into_lists,
    match_block,
    compute_block_dot_products,
    iter_list_tails_by_block,
)
from reelkin.operators.ordering import SkewSafeWindow, top_n_per_group
from reelkin.operators.skew import lookup_join, tiled_join
from reelkin.sources.workspace import materialize, materialize_with_aggregates

# Limits as multiples of the session's max_group_rows: pairs per light source, pairs per block
# sub-partition, input rows in memory per task, and the length above which a posting list is long.
_SOURCE_PAIRS_FACTOR = 4
_BLOCK_PAIRS_FACTOR = 64
_TASK_ROWS_FACTOR = 4
_LONG_LIST_FRACTION = 0.02
# Candidate sub-partition counts per block, and per-block budgets for list entries, again as
# multiples. Low-cardinality values use the least memory, especially with integer targets.
_PART_COUNT_CHOICES = (16, 12, 8, 6, 4, 3, 2)
_HELD_NUMBERS, _HELD_NAMES = 192, 96
_HELD_NUMBERS_OF_MANY_VALUES = 56
_HELD_NAMES_OF_MANY_VALUES = 24
# Maximum number of copies made of a long posting list's chunk in one replication step.
_FAN_OUT = 64
# Links to short lists that are sampled to estimate the workload, per max_group_rows such links.
_LINK_SAMPLE_SIZE = 12_500

_ARRAY_ELEMENT_NAMES = {
    "targets": "target",
    "scores": "score",
    "counts": "n",
    "leads": "lead",
    "shares": "share",
}


def compute_matches(left: DataFrame, right: DataFrame, how: MatchConfig) -> DataFrame:
    """Return rows of ``source`` with ``targets``, ``scores`` and ``counts`` arrays, best match first.

    A count is the number of vias that a match shares. With ``how.keep`` a source has at most one
    row; otherwise it may have many. Input columns are resolved by position. Both inputs are read
    repeatedly, so they should be materialized.

    ``how.explained`` adds the arrays ``leads`` (each match's top contributing via) and ``shares``
    (that via's fraction of the sum of x). The measure's moments must include that sum.
    """
    left, right = left.toDF("source", "via", "x"), right.toDF("via", "target", "y")
    left, right = (side.filter(col("via").isNotNull()) for side in (left, right))
    plan = _plan_partitions(left, right, how)
    if plan.heavy_sources is None:
        return _match_in_blocks(left, right, plan, how)
    light_links = lookup_join(left, plan.heavy_sources, ["source"], "left_anti")
    links = lookup_join(
        lookup_join(left, plan.heavy_sources, ["source"]), plan.lengths, ["via"], "left"
    )
    pair_counts = links.groupBy("source").agg(F.sum("length").alias("pairs"))
    heavy_links = materialize(lookup_join(links, pair_counts, ["source"]))
    if how.mutual and not how.one_way and not how.explained:
        heavy_lists = heavy_links.select("via", "source", "x").toDF(*right.columns)
        light_to_heavy = explode_ranked_matches(
            _match_in_blocks(light_links, heavy_lists, plan, how._replace(keep=None))
        )
        heavy_to_light = light_to_heavy.select("target", "source", "score", "n")
        heavy_matches = _match_by_join(heavy_links, heavy_lists, how).union(
            heavy_to_light
        )
    else:
        heavy_matches = _match_by_join(heavy_links, right, how)
    return _match_in_blocks(light_links, right, plan, how).unionByName(
        _collect_top_matches(heavy_matches, how)
    )


def explode_ranked_matches(matches: DataFrame) -> DataFrame:
    """Explode ``compute_matches`` output to one row per match: ``source, rank, target, score, n``.

    Explained matches also include ``lead`` and ``share``.
    """
    index = col("index")
    array_columns = matches.drop("source", "targets").columns
    return matches.select("*", posexplode("targets").alias("index", "target")).select(
        "source",
        (index + 1).alias("rank"),
        "target",
        *(get(name, index).alias(_ARRAY_ELEMENT_NAMES[name]) for name in array_columns),
    )


def with_dot_products(pairs: DataFrame, right: DataFrame) -> DataFrame:
    """Add to ``pairs`` of distinct vias the dot ``product`` of their posting lists in ``right``.

    Each pair is computed in the block of its first via, so that via should appear in few pairs, and
    every list involved should be short with no duplicate targets. Both inputs should be materialized.
    """
    links = pairs.toDF("source", "via")
    right = right.toDF("via", "target", "y")
    links = links.union(links.select("source").distinct().select("source", "source"))
    schema = ", ".join([*map(" ".join, links.dtypes), "product double"])

    def compute_products(
        parts: Iterator[pa.Table], read_list_column: Callable
    ) -> parcels.Batches:
        for part_links in parts:
            non_self_links = part_links.filter(
                pc.not_equal(part_links["source"], part_links["via"])
            )
            yield from compute_block_dot_products(
                non_self_links, read_list_column
            ).to_batches()

    plan = _plan_partitions(links, right, MatchConfig(DOT_PRODUCT, None))
    return _map_blocks(links, right, plan, compute_products, schema).toDF(
        *pairs.columns, "product"
    )


def replicate_to_blocks(
    lists: DataFrame, routes: DataFrame, n_blocks: int
) -> list[DataFrame]:
    """Replicate each ``via, piece`` of ``lists`` to every ``block`` listed for it in ``routes``.

    A hot list is needed by all blocks, which is too many copies for one task. Replication therefore
    fans out as a tree, from wide ranges of blocks to narrower ones. Returns the replicas after each
    hop.
    """
    keys = ["via", "piece", "block"]
    range_widths = [1]
    while range_widths[0] * _FAN_OUT < n_blocks:
        range_widths.insert(0, range_widths[0] * _FAN_OUT)
    hops = [lists.withColumn("block", lit(0))]
    for width in range_widths:
        parent_range, child_range = (
            floor(col("block") / n).cast("int") for n in (width * _FAN_OUT, width)
        )
        hop_routes = routes.select(
            "via", "piece", parent_range.alias("block"), child_range.alias("next")
        )
        hop_input = hops[-1]
        hop_routes = hop_routes.distinct() if width > 1 else hop_routes
        if len(hops) == 1:
            hop_input = hop_input.drop("block")
            hop_routes = hop_routes.drop("block")
            join_keys = keys[:2]
        else:
            # Repartition explicitly: AQE sees only a hop's small input and would use too few tasks.
            n_tasks = settings.task_count(lists.sparkSession)
            join_keys = keys
            hop_input = hop_input.repartition(n_tasks, *keys)
            hop_routes = hop_routes.repartition(n_tasks, *keys)
        replicas = hop_input.join(hop_routes.hint("merge"), join_keys).drop("block")
        hops.append(replicas.withColumnRenamed("next", "block"))
    return hops[1:]


class _PartitionPlan(NamedTuple):
    """Partitioning of sources into blocks and short lists into shards, plus the skewed keys."""

    blocks: int
    parts: int
    shards: int
    lengths: DataFrame
    long_from: int
    long_lists: DataFrame | None
    heavy_sources: DataFrame | None

    def part_of(self, source_col: str) -> Column:
        """Return a source's global sub-partition id. Ids are assigned to blocks round-robin."""
        return pmod(F.hash(source_col), lit(self.blocks * self.parts))


def _plan_partitions(
    left: DataFrame, right: DataFrame, how: MatchConfig
) -> _PartitionPlan:
    """Plan the partitioning by estimating each source's pair count from its posting list lengths.

    No pairs are generated. Links to long lists are counted exactly. It takes hundreds of short lists
    to make a source heavy, so sampling those links is enough. The estimates only affect how the work
    is distributed.
    """
    max_group_rows = settings.max_group_rows(left.sparkSession)
    long_threshold = math.ceil(max_group_rows * _LONG_LIST_FRACTION)
    max_part_pairs = max_group_rows * _BLOCK_PAIRS_FACTOR
    length = col("length")
    sample_fraction = min(1.0, _LINK_SAMPLE_SIZE / max_group_rows)
    is_long = length > long_threshold
    long_pairs = zeroifnull(F.sum(when(is_long, length)))
    lengths, entry_counts = materialize_with_aggregates(
        right.groupBy("via").agg(count("*").alias("length")),
        all=zeroifnull(F.sum(length)),
        long=long_pairs,
    )
    links = lookup_join(
        left.sample(sample_fraction, seed=0), lengths.filter(~is_long), ["via"], "left"
    )
    long_lists = materialize(lengths.filter(is_long)) if entry_counts["long"] else None
    if long_lists is not None:
        links = links.unionByName(lookup_join(left, long_lists, ["via"]))

    short_pairs = zeroifnull(F.sum(when(~is_long, length))) / sample_fraction
    n_pairs = short_pairs + long_pairs
    probes_all_long_lists = count_if(is_long).between(1, how.probed_lists)
    n_links = F.sum(when(is_long, 1.0).otherwise(1 / sample_fraction))
    source_stats = links.groupBy("source").agg(
        n_pairs.alias("pairs"),
        when(probes_all_long_lists, 2 * short_pairs + (how.keep or 0))
        .otherwise(n_pairs)
        .alias("work"),
        n_links.alias("links"),
    )
    is_heavy = when(
        col("source").isNotNull(), col("pairs") > max_group_rows * _SOURCE_PAIRS_FACTOR
    )
    light_sums = (
        F.sum(when(~is_heavy, col(name))) for name in ("pairs", "work", "links")
    )
    totals = source_stats.agg(count_if(is_heavy), *light_sums).first()
    n_heavy, light_pairs, light_work, light_links = (total or 0 for total in totals)

    # Probing a list is cheap, but its memory still counts unless all long lists fit in every block.
    workload = light_work if entry_counts["long"] <= max_part_pairs else light_pairs
    n_cores = left.sparkSession.sparkContext.defaultParallelism
    max_task_rows = max_group_rows * _TASK_ROWS_FACTOR
    total_parts = max(1, workload / max_part_pairs, light_links / max_task_rows)
    n_shards = (entry_counts["all"] + light_links) / max_task_rows

    def round_up_to_core_multiple(n_tasks: float) -> int:
        return n_cores * max(1, math.ceil(n_tasks / n_cores))

    list_stats = links.groupBy("via", "length").agg(n_links.alias("links"))
    block_counts = sorted(
        {
            round_up_to_core_multiple(total_parts / parts_per_block)
            for parts_per_block in (*_PART_COUNT_CHOICES, 1)
        }
    )
    n_blocks = _choose_min_block_count(
        block_counts, right, entry_counts["all"], list_stats
    )
    return _PartitionPlan(
        blocks=n_blocks,
        parts=math.ceil(total_parts / n_blocks),
        shards=round_up_to_core_multiple(n_shards),
        lengths=lengths,
        long_from=long_threshold,
        long_lists=long_lists,
        heavy_sources=(
            materialize(source_stats.filter(is_heavy).select("source"))
            if n_heavy
            else None
        ),
    )


def _choose_min_block_count(
    block_counts: list[int], right: DataFrame, n_entries: int, list_stats: DataFrame
) -> int:
    """Return the smallest of ``block_counts`` at which a block's posting lists fit in memory.

    ``block_counts`` must be ascending, and the last is assumed to fit. ``list_stats`` holds each
    list's ``length`` and the estimated number of ``links`` to it.
    """
    max_group_rows = settings.max_group_rows(right.sparkSession)
    has_integer_targets = isinstance(right.schema["target"].dataType, IntegralType)
    capacity = max_group_rows * (
        _HELD_NUMBERS_OF_MANY_VALUES
        if has_integer_targets
        else _HELD_NAMES_OF_MANY_VALUES
    )
    if len(block_counts) == 1 or n_entries <= capacity:
        return block_counts[0]
    # Leave a margin for the error of the approximate distinct count.
    if right.agg(approx_count_distinct("y")).first()[0] < 0.8 * LOW_CARDINALITY_LIMIT:
        capacity = max_group_rows * (
            _HELD_NUMBERS if has_integer_targets else _HELD_NAMES
        )
    if n_entries <= capacity:
        return block_counts[0]
    entries_per_block = (
        F.sum(col("length") * (1 - F.pow(1 - 1 / n, "links"))) for n in block_counts
    )
    estimates = zip(
        block_counts, list_stats.agg(*map(zeroifnull, entries_per_block)).first()
    )
    return next(
        (n_blocks for n_blocks, entries in estimates if entries <= capacity),
        block_counts[-1],
    )


def _match_in_blocks(
    left: DataFrame, right: DataFrame, plan: _PartitionPlan, how: MatchConfig
) -> DataFrame:
    dtypes = dict(left.dtypes + right.dtypes)
    schema = (
        f"source {dtypes['source']}, targets array<{dtypes['target']}>,"
        " scores array<double>, counts array<bigint>"
    )
    if how.explained:
        schema += f", leads array<{dtypes['via']}>, shares array<double>"
    block_func = partial(match_block, how=how, long_from=plan.long_from)
    return _map_blocks(
        left, right, plan, block_func, schema, tails=how.one_way and how.mutual
    )


def _map_blocks(
    left: DataFrame,
    right: DataFrame,
    plan: _PartitionPlan,
    block_func: Callable,
    schema: str,
    tails: bool = False,
) -> DataFrame:
    """Apply ``block_func`` to each block's link sub-partitions and a reader for its posting lists.

    With ``tails``, a short list is trimmed to the targets greater than the smallest one that
    belongs to the block.
    """
    part_id = plan.part_of("source")
    routes = left.select("via", (part_id % plan.blocks).alias("block"))
    address = col("address")
    payloads = parcels.serialize_to_blocks(left, part_id, "links").select(
        (address % plan.blocks).alias("address"),
        concat_ws(" ", "kind", floor(address / plan.blocks)).alias("kind"),
        "parcel",
    )
    short_lists = right
    if plan.long_lists is not None:
        short_lists = lookup_join(right, plan.long_lists, ["via"], "left_anti")
        payloads = payloads.union(_route_long_lists(right, routes, plan))
    payloads = payloads.union(
        _route_list_tails(short_lists, plan)
        if tails
        else _route_short_lists(short_lists, routes, plan)
    )

    def process_block(received: parcels.PayloadsByKind) -> parcels.Batches:
        link_payloads = [
            part_payloads
            for kind, part_payloads in received.items()
            if kind.startswith("links")
        ]
        short_payloads = received["lists"]
        long_payloads = received["pieces"]

        def iter_column_chunks(column: str) -> Iterator[pa.Array]:
            for payload in short_payloads:
                yield from parcels.unpack([payload], [column])[column].chunks
            if long_payloads:
                sorted_pieces = parcels.unpack(
                    long_payloads, list({"via", column})
                ).sort_by("via")
                yield from sorted_pieces[column].chunks

        def read_list_column(column: str) -> parcels.PackedColumn:
            return parcels.PackedColumn(lambda: iter_column_chunks(column))

        if link_payloads and (short_payloads or long_payloads):
            yield from block_func(map(parcels.unpack, link_payloads), read_list_column)

    return parcels.shuffle_and_apply(payloads, plan.blocks, process_block, schema)


def _route_short_lists(
    right: DataFrame, routes: DataFrame, plan: _PartitionPlan
) -> DataFrame:
    """Co-partition short lists with their ``routes``; each shard emits one payload per block."""
    shard_id = pmod(
        F.hash(col("via").cast(routes.schema["via"].dataType)), lit(plan.shards)
    )

    def route_shard(received: parcels.PayloadsByKind) -> parcels.Batches:
        if received["entries"] and received["routes"]:
            lists = group_into_lists(parcels.unpack(received["entries"]))
            shard_routes = parcels.unpack(received["routes"])
            yield from parcels.serialize_requested_rows(
                lists, shard_routes, "via", "lists"
            )

    route_payloads = parcels.serialize_to_blocks(
        routes, shard_id, "routes", distinct=True
    )
    entry_payloads = parcels.serialize_to_blocks(right, shard_id, "entries")
    return parcels.shuffle_and_apply(
        route_payloads.union(entry_payloads), plan.shards, route_shard, parcels.SCHEMA
    )


def _route_list_tails(right: DataFrame, plan: _PartitionPlan) -> DataFrame:
    """Send each block the tails of the short lists it needs.

    In symmetric peer matching a list's targets are also its sources, so no routing table is needed.
    """

    def route_shard(received: parcels.PayloadsByKind) -> parcels.Batches:
        if received["entries"]:
            for block, lists in iter_list_tails_by_block(
                parcels.unpack(received["entries"])
            ):
                row_indices = np.arange(len(lists))
                yield from parcels.serialize_rows(
                    lists, row_indices, np.full_like(row_indices, block), "lists"
                )

    entries = right.withColumn("block", plan.part_of("target") % plan.blocks)
    entry_payloads = parcels.serialize_to_blocks(
        entries, pmod(F.hash("via"), lit(plan.shards)), "entries"
    )
    return parcels.shuffle_and_apply(
        entry_payloads, plan.shards, route_shard, parcels.SCHEMA
    )


def _route_long_lists(
    right: DataFrame, routes: DataFrame, plan: _PartitionPlan
) -> DataFrame:
    """Split long lists into chunks that separate tasks collect and replicate to the blocks."""
    n_chunks = ceil(col("length") / plan.long_from)
    routes = (
        lookup_join(routes, plan.long_lists, ["via"])
        .distinct()
        .select("via", "block", explode(sequence(lit(0), n_chunks - 1)).alias("piece"))
    )
    chunks = (
        lookup_join(right, plan.long_lists, ["via"])
        .groupBy("via", pmod(F.hash("target"), n_chunks).alias("piece"))
        .agg(collect_list(struct("target", "y")).alias("entries"))
        .select("via", "piece", "entries.target", "entries.y")
    )
    replicas = replicate_to_blocks(chunks, routes, plan.blocks)[-1].drop("piece")
    return parcels.serialize_to_blocks(replicas, col("block"), "pieces")


def _match_by_join(links: DataFrame, right: DataFrame, how: MatchConfig) -> DataFrame:
    """Return one row per match, computed with a join and an aggregation.

    ``links`` must also hold each via's ``length`` and each source's ``pairs`` count.
    """
    sums = {name: col(name) for name in ["n", *how.measure.moments]}
    output_columns = [how.measure.of_sums(sums).cast("double").alias("score"), "n"]
    if how.explained:
        output_columns += [
            col("lead.via").alias("lead"),
            (col("lead.x") / sums["x"]).alias("share"),
        ]
    matches = (
        _aggregate_pair_moments(links, right, how)
        .filter((col("n") >= how.min_common) & ~isnan("xy"))
        .select("source", "target", *output_columns)
    )
    return matches.filter(col("source") != col("target")) if how.peers else matches


def _collect_top_matches(matches: DataFrame, how: MatchConfig) -> DataFrame:
    """Convert one row per match into the array format returned by ``compute_matches``."""
    fields = {
        name: element
        for name, element in _ARRAY_ELEMENT_NAMES.items()
        if element in matches.columns
    }
    if how.keep is None:
        return matches.select(
            "source", *(array(fields[name]).alias(name) for name in fields)
        )
    tiebreakers = [desc("n"), asc("target")] if how.peers else [desc("target")]
    top_matches = top_n_per_group(
        matches, ["source"], [desc("score"), *tiebreakers], how.keep
    )
    sorted_matches = sort_array(collect_list(struct("rank", *fields.values())))
    return top_matches.groupBy("source").agg(
        *(sorted_matches[fields[name]].alias(name) for name in fields)
    )


def _aggregate_pair_moments(
    links: DataFrame, right: DataFrame, how: MatchConfig
) -> DataFrame:
    """Aggregate the count and moments of every candidate match."""
    terms = {"n": lit(1), **how.measure.terms(col("x"), col("y"))}
    if how.explained:
        terms["lead"] = struct((-terms["xy"]).alias("order"), "via", "x")

    def aggregate_by_pair(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        if how.one_way:
            df = df.filter(col("source") < col("target"))
        aggregates = (
            (F.min if name == "lead" else F.sum)(columns[name]).alias(name)
            for name in columns
        )
        return df.groupBy("source", "target").agg(*aggregates)

    scanned_links = links.select("source", "via", "x")
    if not how.probed_lists:
        return aggregate_by_pair(tiled_join(scanned_links, right, "via"), terms)

    by_length = [desc("length"), "via"]
    probed_links = materialize(
        top_n_per_group(links, ["source"], by_length, how.probed_lists)
    )
    scanned_links = materialize(
        scanned_links.join(probed_links, ["source", "via"], "left_anti")
    )
    partial_sums = materialize(
        aggregate_by_pair(tiled_join(scanned_links, right, "via"), terms)
    )
    lists = materialize(
        lookup_join(right, probed_links.select("via").distinct(), ["via"], "left_semi")
    )
    candidates = partial_sums.select("source", "target")
    if how.min_common == 1:
        candidates = candidates.union(
            _select_top_list_targets(probed_links, lists, how.keep)
        ).distinct()
    probed_pairs = lookup_join(
        lookup_join(candidates, probed_links, ["source"]), lists, ["via", "target"]
    )
    combined = partial_sums.unionByName(
        probed_pairs.withColumns(terms).select(*partial_sums.columns)
    )
    return aggregate_by_pair(combined, {name: col(name) for name in terms})


def _select_top_list_targets(
    probed_links: DataFrame, lists: DataFrame, top_n: int
) -> DataFrame:
    """Return ``source, target`` candidates covering the top targets unique to a source's longest list.

    The best ``top_n`` of those lie within the list's first ``top_n`` entries by y, plus as many
    entries as the source's other lists contain.
    """
    order = [desc("y"), desc("target")]
    ranked_entries = SkewSafeWindow.of(lists, ["via"], order).with_number("place").rows
    paged_entries = ranked_entries.withColumn("page", ceil(col("place") / top_n))
    scan_depth = least(top_n + col("pairs") - col("length"), "length")
    required_pages = probed_links.withColumn(
        "page", explode(sequence(lit(1), ceil(scan_depth / top_n)))
    )
    join_key = struct("via", "page").alias("page")
    join_inputs = (
        materialize(required_pages.select(join_key, "source")),
        materialize(paged_entries.select(join_key, "target")),
    )
    return tiled_join(*join_inputs, "page").drop("page")
