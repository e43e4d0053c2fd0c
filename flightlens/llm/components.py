"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from flightlens.operators.combining import lookup_join
from flightlens.workspace import as_table

EDGES_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_BATCH = 1 << 20


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x n edge array to star edges that link each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[parent[is_non_root]]}
    )


def contract_edges(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract 2 x n edge arrays to `EDGES_SCHEMA` rows with the same connectivity, about a million edges at a time."""
    buffer, num_edges = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_edges += chunk.shape[1]
        if num_edges >= _EDGES_PER_BATCH:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must match `EDGES_SCHEMA` with `parent` < `node`. Each iteration points every edge at its grandparent
    (pointer jumping), repartitions by node and contracts each partition, until every component is a star. Edges
    are never grouped by root, so a giant component does not cause task skew.
    """
    while True:
        edges = as_table(edges)
        parents = edges.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("rival")
        )
        parents = as_table(parents)
        with_grandparents = lookup_join(
            edges,
            parents.select(col("node").alias("parent"), "root"),
            ["parent"],
            "left",
        )
        multi_parent_nodes = parents.filter(col("root") != col("rival")).select("node")
        chained_nodes = with_grandparents.filter(col("root").isNotNull()).select("node")
        if multi_parent_nodes.isEmpty() and chained_nodes.isEmpty():
            return parents.select("node", "root")
        edges = (
            with_grandparents.select("node", coalesce("root", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_batches, EDGES_SCHEMA)
        )
