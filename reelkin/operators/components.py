"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from reelkin import settings
from reelkin.operators.skew import lookup_join
from reelkin.sources.workspace import (
    materialize,
    materialize_with_count,
    release,
    scratch_scope,
)

_BATCHES_PER_CHUNK = 50


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for ``node, other`` edges, using randomized contraction.

    In each iteration, every task finds the components within its partition of the edges. Each node
    is relabeled with the minimum hash across its local components, and nodes with equal labels are
    merged. This removes at least a constant fraction of the nodes, regardless of the graph's
    diameter (Boegeholz, Brand and Todor, ICDE 2020). The hash is one-to-one on 64-bit integers.
    """
    max_rows = settings.max_group_rows(edges.sparkSession)
    with scratch_scope(edges.sparkSession) as keep:
        label_maps = []
        edges, n_edges = materialize_with_count(edges.distinct())
        while n_edges or not label_maps:
            hashes = (
                xxhash64(lit(len(label_maps)), endpoint) for endpoint in edges.columns
            )
            hashed_edges = edges.select("*", *hashes).coalesce(
                max(math.ceil(n_edges / max_rows), 1)
            )
            local_labels = hashed_edges.mapInArrow(
                _find_local_min_labels, "node long, lot long"
            )
            label_map = materialize(
                local_labels.groupBy("node").agg(F.min("lot").alias("name"))
            )
            label_maps.append(label_map)
            contracted, n_edges = materialize_with_count(
                _contract_edges(edges, label_map)
            )
            release(edges)
            edges = contracted

        labels = None
        for depth, label_map in reversed(list(enumerate(label_maps))):
            component = struct(lit(depth).alias("depth"), "name")
            if labels is not None:
                label_map = lookup_join(
                    label_map,
                    labels.withColumnRenamed("node", "name"),
                    ["name"],
                    "left",
                )
                component = coalesce("component", component)
            labels = label_map.select("node", component.alias("component"))
        return keep(labels)


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for _ in range(2):
        edges = (
            lookup_join(edges, label_map, ["node"])
            .select("other", "name")
            .toDF("node", "other")
        )
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _find_local_min_labels(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Given edges with a hash per endpoint, yield each node's minimum locally connected hash."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        nodes = np.append(*columns[:2])
        hashes = np.append(*columns[2:])
        hashes, first_idx, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        root = np.arange(len(hashes))
        endpoints = endpoints.reshape(2, -1)
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes[first_idx], hashes[root]], ["node", "lot"])
