"""Connected components using alternating star contractions (Kiveris et al., 2014).

Edges always point from the larger node, ``node``, to the smaller, ``parent``. Each iteration preserves the components
and never adds edges, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.operators.joins import HotKeys, salted_join
from comove.workspace import materialize

# Approximate number of edges a task contracts at a time, regardless of partition size.
MAX_EDGES_PER_BATCH = 2_000_000


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` of an undirected graph, with the smallest node of its component as ``root``.

    ``src_col`` and ``dst_col`` are string or integer columns holding each edge's two distinct endpoints.
    """
    node_roots = map_nodes_to_roots(edges, src_col, dst_col)
    return node_roots.unionByName(
        node_roots.select(F.col("root").alias("node"), "root").distinct()
    )


def map_nodes_to_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Like :func:`connected_components`, but omit the rows for the roots themselves."""
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    # Contracting before the shuffle leaves a high-degree node with one edge per task, which avoids partition skew.
    edges = edges.mapInArrow(_contract_edges, edges.schema)
    while True:
        # Small partitions are coalesced when read back, so each contraction sees as many edges as fit in a task.
        by_node = materialize(
            edges.repartition("node").sortWithinPartitions("node"), "links-by-node"
        )
        edges = materialize(
            by_node.mapInArrow(_contract_edges, by_node.schema), "components"
        )
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _link_to_grandparents(edges)


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars, meaning that a node with a parent appears in no other edge."""
    nodes = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "name"))
    degrees = nodes.groupBy("name").agg(
        F.count("*").alias("n_links"), F.bool_or(F.col("end") == 0).alias("has_parent")
    )
    return degrees.where(F.col("has_parent") & (F.col("n_links") > 1)).isEmpty()


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined = salted_join(
        edges, grandparents, HotKeys(edges, "parent"), spread_by=["node"], how="left"
    )
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_BATCH:
            yield _to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_stars(pa.Table.from_batches(buffer))


def _to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite the edges so that each non-root node points to the smallest node of its component in this batch."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "parent")
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )
