"""Shuffle rows as compressed Parquet blocks that each hold many rows.

A regular shuffle uses at least eight bytes per value, and a grouped function sorts its input,
which spills the rows again. Serialized blocks are a fraction of that size and need no sort,
because each ``address`` (the destination partition id) maps to its own partition.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

SCHEMA = "address int, kind string, parcel binary"

Batches = Iterator[pa.RecordBatch]
PayloadsByKind = dict[str, list[bytes]]

# Number of bytes a task buffers before serializing them into blocks.
_MAX_CHUNK_BYTES = 32 << 20


class PackedColumn(NamedTuple):
    """A column that is deserialized chunk by chunk on every read."""

    iterchunks: Callable[[], Iterator[pa.Array]]


def serialize_to_blocks(
    df: DataFrame, partition_id: Column, kind: str, distinct: bool = False
) -> DataFrame:
    """Serialize ``df`` into blocks tagged with ``kind``. ``distinct`` deduplicates each block."""

    def serialize_partition(batches: Batches) -> Batches:
        for table in _coalesce_batches(batches):
            if distinct:
                table = table.group_by(table.column_names, use_threads=False).aggregate(
                    []
                )
            data = table.drop_columns("address")
            yield from serialize_rows(
                data, np.arange(len(table)), table["address"].to_numpy(), kind
            )

    return df.withColumn("address", partition_id).mapInArrow(
        serialize_partition, SCHEMA
    )


def shuffle_and_apply(
    parcels: DataFrame,
    num_partitions: int,
    func: Callable[[PayloadsByKind], Batches],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by zero-based ``address`` and apply ``func`` per partition, grouped by kind."""

    def process_partition(batches: Batches) -> Batches:
        payloads_by_kind = defaultdict(list)
        for batch in batches:
            for row in batch.to_pylist():
                payloads_by_kind[row["kind"]].append(row["parcel"])
        yield from func(payloads_by_kind)
        # Workers are reused, so an idle one would otherwise retain its largest task's memory.
        pa.default_memory_pool().release_unused()

    return parcels.repartitionById(num_partitions, "address").mapInArrow(
        process_partition, schema
    )


def serialize_rows(
    table: pa.Table, row_indices: np.ndarray, partition_ids: np.ndarray, kind: str
) -> Batches:
    """Yield one block per partition, routing row ``row_indices[i]`` to ``partition_ids[i]``."""
    table = table.combine_chunks()
    order = partition_ids.argsort(kind="stable")
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    options = _parquet_options(table.schema)
    for partition_id, indices in zip(
        unique_ids, np.split(row_indices[order], starts[1:])
    ):
        sink = pa.BufferOutputStream()
        pq.write_table(table.take(indices), sink, **options)
        fields = [
            pa.array([partition_id], pa.int32()),
            [kind],
            [sink.getvalue().to_pybytes()],
        ]
        yield pa.record_batch(fields, ["address", "kind", "parcel"])


def serialize_requested_rows(
    table: pa.Table, requests: pa.Table, key: str, kind: str
) -> Batches:
    """Serialize each row once for every partition (``block``) that requests its unique ``key``."""
    row_indices = pc.index_in(requests[key], table[key]).fill_null(-1).to_numpy()
    packed_pairs = np.sort(
        (requests["block"].to_numpy().astype(np.int64) << 32 | row_indices)[
            row_indices >= 0
        ]
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    yield from serialize_rows(table, packed_pairs % 2**32, packed_pairs >> 32, kind)


def unpack(parcels: Iterable[bytes], columns: list[str] | None = None) -> pa.Table:
    """Deserialize one or more blocks of the same kind into a single table."""
    files = (pq.ParquetFile(pa.BufferReader(payload)) for payload in parcels)
    return pa.concat_tables(file.read(columns, use_threads=False) for file in files)


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _parquet_options(schema: pa.Schema) -> dict:
    """Delta-encode high-cardinality ids and dictionary-encode other values, such as ratings.

    Deltas jump at every list boundary, so integer ids in lists use byte stream split instead.
    """
    encodings, dictionary_columns = {}, []
    for field in schema:
        path, data_type = field.name, field.type
        if pa.types.is_list(data_type):
            path = f"{path}.list.element"
            data_type = data_type.value_type
        if pa.types.is_integer(data_type):
            encodings[path] = (
                "DELTA_BINARY_PACKED" if path == field.name else "BYTE_STREAM_SPLIT"
            )
        elif pa.types.is_string(data_type):
            encodings[path] = "DELTA_LENGTH_BYTE_ARRAY"
        else:
            dictionary_columns.append(path)
    return {
        "column_encoding": encodings,
        "use_dictionary": dictionary_columns,
        "compression": "zstd",
        "write_statistics": False,
        "store_schema": False,
    }
