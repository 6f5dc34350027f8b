"""Distributed connected components for graphs of any size.

Every edge points from the larger node to the smaller, and a node's parent is the smallest node it points to. Each
iteration redirects parent edges to the grandparent and replaces every other edge with one between its endpoints'
parents (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Each task then
contracts its local edges into stars with the same connectivity. The edge count never grows, and path lengths halve
with every iteration.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from hearthline.llm.columns import Arrays, map_arrow_partitions
from hearthline.sources.scratch import materialize_columnar

_BATCHES_AT_ONCE = 50


def label_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to size - 1 with the smallest node in its connected component."""
    labels = np.arange(size)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        src, dst = labels[src], labels[dst]
    return labels


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        label_connected_components(
            len(nodes), node_indices[: len(src)], node_indices[len(src) :]
        )
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in the (node, partner) edges. A root is a component's smallest node.

    Parents are found with a map-side min aggregation, and adaptive query execution splits the skewed join when a root
    has many children.
    """
    edges = _contract_to_stars(
        edges.select("node", "partner", lit(True).alias("moved"))
    )
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("partner").alias("parent"))
        # Materialize, because Spark only splits a skewed join if both sides come directly from a shuffle.
        parents = materialize_columnar(parents)
        joined = edges.join(parents, "node").join(
            parents.toDF("partner", "partners_parent"), "partner", "left"
        )
        is_parent_edge = col("partner") == col("parent")
        updated_edges = joined.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("partners_parent", "partner").alias("partner"),
            (~is_parent_edge | isnotnull("partners_parent")).alias("moved"),
        )
        edges = _contract_to_stars(updated_edges)
    return edges.select("node", col("partner").alias("root")).distinct()


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add component_id, the smallest first_id in each node's component, to materialized (node, first_id, ...) rows."""
    with_roots = nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialize_columnar(with_roots)
    component_ids = materialize_columnar(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return with_roots.join(component_ids, "root").drop("root")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            node, partner, moved = (
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            )
            node, root = to_star_edges(node, partner)
            yield node, root, np.full(len(node), moved.any())

    rebalanced = edges.hint("rebalance", "partner")
    return materialize_columnar(
        map_arrow_partitions(
            rebalanced, contract, "node long, partner long, moved boolean"
        )
    )
