"""Distributed connected components for graphs too large for one machine.

Implements the alternating large-star/small-star algorithm of Kiveris et al. (2014),
which in practice converges in a logarithmic number of iterations regardless of graph
diameter. Each iteration first contracts the edges within each partition, which resolves
most graphs immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from assaymill.scratch import discard, materialise

# Maximum number of edges that a task buffers and contracts at a time.
CHUNK_EDGES = 2_000_000


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its local component."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    nodes = endpoints.unique().sort()
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    star_edges = {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
    return pa.record_batch(star_edges)


def _contract_edges(edges: DataFrame, chunk_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_edges:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    # Unlike repartition, rebalance splits partitions skewed by high-degree nodes.
    star_edges = edges.hint("rebalance", "node").mapInArrow(
        contract_partition, edges.schema
    )
    return materialise(star_edges.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = materialise(
        edges.groupBy("node").agg(expr("min(root) AS smallest"))
    )
    node_sql = "if(root = smallest, node, root) AS node"
    relinked = edges.join(min_neighbours, "node").selectExpr(
        node_sql, "smallest AS root"
    )
    star_edges = materialise(relinked.distinct())
    discard(min_neighbours)
    return star_edges


def _large_star(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of itself and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("centre", "node")
    root_expr = expr("least(min(node), centre) AS root")
    min_neighbours = materialise(symmetric_edges.groupBy("centre").agg(root_expr))
    relinked = symmetric_edges.filter("node > centre").join(min_neighbours, "centre")
    star_edges = _contract_edges(relinked.select("node", "root"), chunk_edges)
    discard(min_neighbours)
    return star_edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, as_leaf)")
    node_degrees = endpoints.groupBy("node").agg(
        expr("sum(as_leaf) AS as_leaf"), expr("count(*) AS n_edges")
    )
    return node_degrees.filter("as_leaf > 0 AND n_edges > 1").isEmpty()


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have exactly two columns. Root nodes get no row of their own.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    edges = non_loop_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    edges = _contract_edges(edges, chunk_edges)
    while not _is_forest_of_stars(edges):
        small_star_edges = _small_star(edges)
        discard(edges)
        edges = _large_star(small_star_edges, chunk_edges)
        discard(small_star_edges)
    return edges
