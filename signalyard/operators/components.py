"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each edge points from a ``node`` to a smaller ``parent``. The number of iterations is logarithmic
in the component size, and no step collects a node's full adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.bounded import hint_shuffle_join
from signalyard.workspace import materialize

Node = str | int


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch and emit one edge per node, to the smallest node reachable in that batch."""
    for batch in batches:
        parents: dict[Node, Node] = {}

        def find_root(node: Node) -> Node:
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
        nodes = list(parents)
        yield pa.record_batch([nodes, list(map(find_root, nodes))], schema=batch.schema)


def _min_parent_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return hint_shuffle_join(
        edges.groupBy(F.col("node").alias(join_key)).agg(
            F.min("parent").alias("smallest")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_parent_per_node(edges, "parent"), "parent", "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parent_per_node(edges, "node"), "node")
    return joined.select(child.alias("node"), F.col("smallest").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.count_if(F.col("is_parent") == 0) + F.max("is_parent")).alias("n")
    )
    return role_counts.filter("n > 1").isEmpty()


def with_connected_component(
    nodes: DataFrame, edges: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the smallest node id in the connected component of ``node_col`` (string or integer).

    ``edges`` has two columns of the same type. Direction, duplicate edges and self-loops are ignored.
    """
    parent_edges = edges.toDF("node", "parent")
    while True:
        parent_edges = materialize(
            parent_edges.distinct().mapInArrow(_compress_paths, parent_edges.schema)
        )
        if _has_converged(parent_edges):
            break
        parent_edges = _small_star(_large_star(parent_edges))
    return nodes.join(
        hint_shuffle_join(parent_edges.toDF(node_col, output_col)), node_col, "left"
    ).withColumn(output_col, F.coalesce(output_col, node_col))
