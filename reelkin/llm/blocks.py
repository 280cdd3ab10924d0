"""Corpus-wide counts for operators that generate a key for nearly every word.

One Spark row per n-gram would be several times larger than the text itself. Instead, the corpus is
materialized once as blocks of a few megabytes, and counts are shuffled as arrays: each block
pre-aggregates its keys and emits one row per key range, and each range returns the global totals
to the contributing blocks. A hot key therefore costs only one entry per block, and no task holds
more than one block or key range at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from reelkin import settings
from reelkin.llm.arrays import (
    to_binary_array,
    flag_run_starts,
    decode_varints,
    encode_varints,
    flatten_strings,
    slice_by_size,
    get_run_offsets,
)
from reelkin.sources.workspace import (
    materialize,
    materialize_bucketed,
    materialize_with_aggregates,
)

BLOCK_BYTES = 4 << 20
_KEYS_PER_RANGE = 1_000_000
# Added to each row's text size, so that a block of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 16

Block = dict[str, pa.Array]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        for row_slice in slice_by_size(sizes, target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows, never splitting a key."""
    pending_batches = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            table = pa.Table.from_batches([*pending_batches, batch.slice(start, rows)])
            last_group_start = get_run_offsets(flag_run_starts(table[key].to_numpy()))[
                -2
            ]
            pending_batches = table[last_group_start:].to_batches()
            if last_group_start:
                yield table[:last_group_start]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def columns_of(rows: pa.RecordBatch) -> Block:
    """Convert a record batch to a block with the same columns."""
    return dict(zip(rows.schema.names, rows.columns))


@dataclass(frozen=True)
class GlobalCounts:
    """Corpus-wide counts for each block's keys, plus the number of positive counts and the max."""

    table: DataFrame
    n_positive: int
    largest: int


@dataclass(frozen=True)
class BlockTable:
    """A table of blocks, each a set of named arrays. ``figures`` holds metrics summed over blocks.

    A block's id is the id of its first row. Row ids are consecutive within a block, so
    ``id + index`` uniquely identifies a row even when ``doc_id`` is null or duplicated.

    If ``bucketed``, blocks and their totals are co-located in the same buckets. Blocks are then
    never shuffled and totals are shuffled only once, however often the two are joined.
    """

    table: DataFrame
    figures: dict[str, int]
    bucketed: bool = False

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        prepare_fn: Callable[[pa.RecordBatch], dict] = columns_of,
        block_bytes: int = BLOCK_BYTES,
        bucketed: bool = False,
        **metric_fns: Callable[[Block], int],
    ) -> BlockTable:
        """Materialize ``prepare_fn(chunk)`` for each chunk of ``rows``, which must have ``text``."""

        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches_by_bytes(batches, block_bytes):
                arrays = prepare_fn(chunk.drop_columns("row"))
                block = {name: pa.array(values) for name, values in arrays.items()}
                row = {
                    name: int(metric_fn(block))
                    for name, metric_fn in metric_fns.items()
                }
                row |= {
                    "block": chunk["row"][0].as_py(),
                    "payload": _serialize_block(block),
                }
                yield pa.RecordBatch.from_pylist([row])

        schema = (
            "".join(f"{name} long, " for name in metric_fns)
            + "block long, payload binary"
        )
        blocks_df = rows.withColumn("row", monotonically_increasing_id()).mapInArrow(
            build_blocks, schema
        )
        agg_exprs = {name: F.sum(name) for name in metric_fns}
        if bucketed:
            table, metrics = materialize_bucketed(blocks_df, "block", **agg_exprs)
        else:
            table, metrics = materialize_with_aggregates(blocks_df, **agg_exprs)
        return cls(
            table, {name: total or 0 for name, total in metrics.items()}, bucketed
        )

    @classmethod
    def gather(cls, rows: DataFrame, key: str) -> BlockTable:
        """Group ``rows`` by ``key`` and materialize each group as a block with the key as its id."""

        def build_block(group: pa.Table) -> pa.Table:
            value_columns = (name for name in group.column_names if name != key)
            block = {name: group[name].combine_chunks() for name in value_columns}
            return pa.table(
                {"block": group[key][:1], "payload": [_serialize_block(block)]}
            )

        groups = rows.repartition(settings.task_count(rows.sparkSession), key).groupBy(
            key
        )
        return cls(
            materialize(groups.applyInArrow(build_block, "block long, payload binary")),
            {},
        )

    def count(
        self,
        count_fn: Callable[..., tuple],
        n_keys: int,
        global_counts: Sequence[GlobalCounts] = (),
    ) -> GlobalCounts:
        """Sum per-key counts across all blocks, which have at most ``n_keys`` keys in total.

        ``count_fn(block, *totals)`` returns the block's distinct 64-bit hashes in ascending order
        and a count, or a row of counts, for each. It receives one totals array per entry in
        ``global_counts``.
        """
        n_tasks = settings.task_count(self.table.sparkSession)
        n_ranges = max(n_tasks, math.ceil(n_keys / _KEYS_PER_RANGE))

        def emit_partial_counts(
            block_id: int, block: Block, *totals: np.ndarray
        ) -> pa.Table:
            keys, counts = count_fn(block, *totals)
            key_range = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
            offsets = get_run_offsets(flag_run_starts(key_range))
            return pa.table(
                {
                    "block": np.full(len(offsets) - 1, block_id),
                    "key_range": key_range[offsets[:-1]],
                    "keys": to_binary_array(keys, offsets),
                    "counts": encode_varints(
                        counts.ravel(), offsets * math.prod(counts.shape[1:])
                    ),
                }
            )

        partial_df = self.map(
            emit_partial_counts,
            "block long, key_range long, keys binary, counts binary",
            global_counts,
        )
        totals_df = partial_df.groupBy("key_range").applyInArrow(
            _aggregate_key_counts,
            "block long, key_range long, totals binary, n_positive long, largest long",
        )
        agg_exprs = {"n": F.sum("n_positive"), "largest": F.max("largest")}
        if self.bucketed:
            totals_df = totals_df.repartition(n_tasks, "block")
            table, metrics = materialize_bucketed(totals_df, "block", **agg_exprs)
        else:
            table, metrics = materialize_with_aggregates(totals_df, **agg_exprs)
        return GlobalCounts(table, metrics["n"] or 0, metrics["largest"] or 0)

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        global_counts: Sequence[GlobalCounts] = (),
    ) -> DataFrame:
        """Apply ``func(block_id, block, *totals)`` to each block, with totals in key order."""
        n_counts = len(global_counts)

        def apply_without_totals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"]
                ):
                    yield from func(block_id, _deserialize_block(payload)).to_batches()

        def apply_with_totals(
            block_id: int, block: Block, block_totals: pa.Table
        ) -> pa.Table:
            block_totals = block_totals.sort_by("key_range")
            groups = (
                block_totals.filter(pc.equal(block_totals["tally"], i))
                for i in range(n_counts)
            )
            return func(
                block_id,
                block,
                *(decode_varints(group["totals"])[0] for group in groups),
            )

        if not global_counts:
            return self.table.select("block", "payload").mapInArrow(
                apply_without_totals, schema
            )
        totals_dfs = (
            counts.table.select("block", "key_range", "totals", lit(i).alias("tally"))
            for i, counts in enumerate(global_counts)
        )
        return self.meet(reduce(DataFrame.union, totals_dfs), apply_with_totals, schema)

    def meet(
        self,
        rows: DataFrame,
        func: Callable[[int, Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with ``rows`` on ``block`` and apply ``func(block_id, block, block_rows)``."""

        def apply_to_cogroup(stored_block: pa.Table, block_rows: pa.Table) -> pa.Table:
            return func(
                stored_block["block"][0].as_py(),
                _deserialize_block(stored_block["payload"][0]),
                block_rows,
            )

        # Blocks are compressed and expensive to process, so AQE must not coalesce them by size.
        n_tasks = settings.task_count(self.table.sparkSession)
        grouped_blocks, grouped_rows = (
            (df if self.bucketed else df.repartition(n_tasks, "block")).groupBy("block")
            for df in (self.table.select("block", "payload"), rows)
        )
        return grouped_blocks.cogroup(grouped_rows).applyInArrow(
            apply_to_cogroup, schema
        )

    def cross(
        self, other: BlockTable, func: Callable[[Block, Block], pa.Table], schema: str
    ) -> DataFrame:
        """Cross join with ``other`` and apply ``func(block, other_block)`` to each pair."""

        def apply_to_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(batch["payload"], batch["other"]):
                    yield from func(*map(_deserialize_block, pair)).to_batches()

        other_df = other.table.select(col("payload").alias("other"))
        return (
            self.table.select("payload")
            .crossJoin(other_df)
            .mapInArrow(apply_to_pairs, schema)
        )


def _aggregate_key_counts(sent: pa.Table) -> pa.Table:
    """Sum the partial counts in one key range and return each block's per-key totals."""
    data, byte_offsets = flatten_strings(sent["keys"])
    keys = np.frombuffer(data, np.uint64)
    counts = decode_varints(sent["counts"])[0].reshape(len(keys), -1)
    order = np.argsort(keys)
    offsets = get_run_offsets(flag_run_starts(keys[order]))
    key_totals = np.add.reduceat(counts[order], offsets[:-1])
    counts[order] = np.repeat(key_totals, np.diff(offsets), axis=0)
    n_positive = np.zeros(len(sent), np.int64)
    n_positive[0] = np.count_nonzero(key_totals[:, 0])
    return pa.table(
        {
            "block": sent["block"],
            "key_range": sent["key_range"],
            "totals": encode_varints(
                counts.ravel(), byte_offsets // 8 * counts.shape[1]
            ),
            "n_positive": n_positive,
            "largest": np.full(len(sent), key_totals.max()),
        }
    )


def _serialize_block(block: Block) -> bytes:
    list_arrays = [
        pa.LargeListArray.from_arrays([0, len(values)], values)
        for values in block.values()
    ]
    batch = pa.record_batch(list_arrays, list(block))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(payload: pa.BinaryScalar) -> Block:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
    return {name: batch[name].values for name in batch.schema.names}
