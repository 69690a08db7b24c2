"""Connected components of a graph with 64-bit node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from reelgrove.operators.partitioning import lookup_join
from reelgrove.sources.scratch import ScratchSlot

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge connects a ``node`` to a smaller ``parent``. The edges from each node to its smallest
    parent form a forest. Every iteration shortcuts those edges to the grandparent and replaces the
    endpoints of all other edges with their parents, so a long chain converges in O(log n)
    iterations (Liu and Tarjan, 2019, "Simple Concurrent Labeling Algorithms for Connected
    Components").
    """
    node, parent, min_parent, grandparent = map(col, ("node", "parent", "own", "above"))
    edges_slot = ScratchSlot(edges.sparkSession, "links")
    forest_slot = ScratchSlot(edges.sparkSession, "forest")
    edges = edges_slot.replace(edges)
    while True:
        forest = forest_slot.replace(
            edges.groupBy("node").agg(F.min(parent).alias("own"))
        )
        joined = edges
        for join_key, value_col in (("node", "own"), ("parent", "above")):
            lookup = forest.toDF(join_key, value_col)
            joined = lookup_join(
                joined, lookup, join_key, "left", ["node", "parent"], edges
            )
        ends = when(parent == min_parent, node).otherwise(min_parent), coalesce(
            grandparent, parent
        )
        updated = joined.groupBy(
            greatest(*ends).alias("node"), least(*ends).alias("parent")
        )
        updated = updated.agg(
            bool_or((parent != min_parent) | grandparent.isNotNull()).alias("has_moved")
        )
        edges = edges_slot.replace(updated.filter(node != parent))
        if not edges.filter("has_moved").count():
            return edges.select("node", parent.alias("root"))


def contract_local_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a task's edges to one per non-root node, pointing to its smallest reachable node."""
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(node_idx, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]
