"""Deduplication and lookups for the movie catalog, whose ids may be missing or duplicated."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, min_by, pmod
from pyspark.sql.pandas.types import to_arrow_schema

from reelkin import settings
from reelkin.operators import parcels
from reelkin.operators.skew import lookup_join

# Target sizes as multiples of the session's maximum group size: list entries per block, and catalog
# rows plus lookup requests per shard.
_BLOCK_ENTRIES_FACTOR = 16
_SHARD_ROWS_FACTOR = 8
# Enriched lists are emitted in batches of about this many entries.
_ENTRIES_PER_BATCH = 100_000


def get_catalog_ids(movies: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-null movie ids."""
    return movies.select("movie_id").where(col("movie_id").isNotNull()).distinct()


def deduplicate_catalog(movies: DataFrame) -> DataFrame:
    """Keep the first row per movie id in ``doc_id`` order, with all its columns."""
    first_values = [
        min_by(name, "doc_id").alias(name) for name in movies.drop("movie_id").columns
    ]
    return (
        movies.where(col("movie_id").isNotNull()).groupBy("movie_id").agg(*first_values)
    )


def join_movie_details(
    df: DataFrame, movies: DataFrame, *detail_cols: str
) -> DataFrame:
    """Inner join ``df`` to the deduplicated catalog, adding the given catalog columns."""
    catalog = deduplicate_catalog(movies).select("movie_id", *detail_cols)
    return lookup_join(df, catalog, ["movie_id"]).select(*df.columns, *detail_cols)


def join_movie_list_details(
    df: DataFrame, list_col: str, n_entries: int, movies: DataFrame, *detail_cols: str
) -> DataFrame:
    """Look up the movie id arrays in ``list_col``, which hold about ``n_entries`` ids in total.

    Adds aligned arrays for the entries found in the catalog: their zero-based ``index`` in the
    list, and one array for each of ``detail_cols``.

    Lists are hash-partitioned into blocks without being split. Each block receives one copy of the
    catalog rows it needs, which avoids shuffling a title for every entry. ``df`` is read twice.
    """
    spark = df.sparkSession
    id_type = df.schema[list_col].dataType.elementType
    max_rows = settings.max_group_rows(spark)
    parallelism = spark.sparkContext.defaultParallelism
    n_blocks = max(
        parallelism, math.ceil(n_entries / (max_rows * _BLOCK_ENTRIES_FACTOR))
    )
    n_shards = max(
        parallelism,
        math.ceil((n_entries + movies.count()) / (max_rows * _SHARD_ROWS_FACTOR)),
    )
    catalog = deduplicate_catalog(movies).select(
        col("movie_id").cast(id_type).alias("_id"), *detail_cols
    )
    catalog_schema = to_arrow_schema(catalog.schema)

    def route_catalog_rows(payloads: parcels.PayloadsByKind) -> parcels.Batches:
        if payloads["catalog"] and payloads["routes"]:
            catalog_rows, requests = (
                parcels.unpack(payloads[name]) for name in ("catalog", "routes")
            )
            catalog_rows = catalog_rows.sort_by("_id")
            yield from parcels.serialize_requested_rows(
                catalog_rows, requests, "_id", "catalog"
            )

    def enrich_lists(payloads: parcels.PayloadsByKind) -> parcels.Batches:
        if not payloads["lists"]:
            return
        lists = parcels.unpack(payloads["lists"])
        catalog_rows = (
            parcels.unpack(payloads["catalog"])
            if payloads["catalog"]
            else catalog_schema.empty_table()
        )
        payloads.clear()
        catalog_rows = catalog_rows.combine_chunks()
        yield from _lookup_block_details(lists, list_col, catalog_rows)

    block = pmod(F.hash(*df.drop(list_col).columns), lit(n_blocks))
    shard = pmod(F.hash("_id"), lit(n_shards))
    routes = df.select(block.alias("block"), list_col)
    # A plain explode would push down a filter, preventing shuffle reuse between the two reads.
    routes = routes.select("block", explode_outer(list_col).alias("_id"))
    route_payloads = parcels.serialize_to_blocks(routes, shard, "routes", distinct=True)
    catalog_payloads = parcels.serialize_to_blocks(catalog, shard, "catalog")
    routed_catalog = parcels.shuffle_and_apply(
        route_payloads.union(catalog_payloads),
        n_shards,
        route_catalog_rows,
        parcels.SCHEMA,
    )
    added_fields = [("index", "int"), *catalog.drop("_id").dtypes]
    schema = ", ".join(
        [*map(" ".join, df.dtypes), *(f"{n} array<{t}>" for n, t in added_fields)]
    )
    block_payloads = parcels.serialize_to_blocks(df, block, "lists").union(
        routed_catalog
    )
    return parcels.shuffle_and_apply(block_payloads, n_blocks, enrich_lists, schema)


def _lookup_block_details(
    lists: pa.Table, list_col: str, catalog: pa.Table
) -> parcels.Batches:
    """Add catalog details to one block's lists for ``join_movie_list_details``."""
    catalog_idx = (
        pc.index_in(pc.list_flatten(lists[list_col]), catalog["_id"])
        .fill_null(-1)
        .to_numpy()
    )
    details, end = catalog.drop_columns("_id"), 0
    for batch in lists.to_batches(
        math.ceil(len(lists) * _ENTRIES_PER_BATCH / (len(catalog_idx) + 1))
    ):
        bounds = np.append(
            0, batch[list_col].value_lengths().fill_null(0).to_numpy().cumsum()
        )
        batch_catalog_idx = catalog_idx[end : (end := end + bounds[-1])]
        matched = np.flatnonzero(batch_catalog_idx >= 0)
        offsets = matched.searchsorted(bounds)
        index = pa.array(matched - np.repeat(bounds[:-1], np.diff(offsets)), pa.int32())
        flat_details = details.take(batch_catalog_idx[matched]).add_column(
            0, "index", index
        )
        for name in flat_details.column_names:
            arrays = pa.ListArray.from_arrays(
                offsets, flat_details[name].combine_chunks()
            )
            batch = batch.append_column(name, arrays)
        yield batch
