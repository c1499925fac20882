"""Distributed connected components for graphs too large for a single task.

Alternates large-star steps (Kiveris et al., 2014) with per-partition union-find, which subsumes the
small-star step. Each iteration is materialized to keep the query plan from growing.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.operators.joins import join_lookup
from stationcast.sources.workspace import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_MAX_BUFFERED_EDGES = 2**19


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is an edge list with two bigint columns. It may contain duplicates, self-loops and edges
    in either direction. Root nodes have no row of their own in the result.
    """
    edges = _merge_by_node(
        pairs.select(
            F.greatest(*pairs.columns).alias("node"),
            F.least(*pairs.columns).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smaller")
        joined_df = join_lookup(edges, min_roots, ["root"], "node", "left")
        edges = _merge_by_node(
            joined_df.select("node", F.coalesce("smaller", "root").alias("root"))
        )
    return edges


def reduce_to_spanning_edges(
    edge_batches: Iterable[np.ndarray], buffered: int = _MAX_BUFFERED_EDGES
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of ``(n, 2)`` edge arrays to fewer edges with the same connectivity."""
    buffer, n_edges = [np.empty((0, 2), np.int64)], 0
    for batch in edge_batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= buffered:
            star_edges = _build_star_edges(np.concatenate(buffer))
            if len(star_edges) > buffered // 2:
                # Keep the largest node buffered, since a sorted stream may contain more of its edges.
                yield _to_record_batch(star_edges[:-1])
                star_edges = star_edges[-1:]
            buffer, n_edges = [star_edges], len(star_edges)
    yield _to_record_batch(_build_star_edges(np.concatenate(buffer)))


def _merge_by_node(edges: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_spanning_edges(
            np.column_stack(batch.columns) for batch in batches
        )

    return materialize(
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, EDGE_SCHEMA)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one row and no root also appears as a node.

    A node can have several rows after a merge: every task that unions two roots emits a row for the larger.
    """
    roots = edges.select(F.col("root").alias("node")).distinct()
    return (
        edges.select("node")
        .union(roots)
        .groupBy("node")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Pair each non-root node with the smallest node in its component, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parents, np.maximum(*endpoints.T), np.minimum(*endpoints.T))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    roots = nodes[parents]
    return np.column_stack([nodes, roots])[nodes != roots]


def _to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})
