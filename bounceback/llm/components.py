"""Connected components of a graph with long integer node ids.

Alternates the large-star and small-star steps from Kiveris et al., "Connected components in
MapReduce and beyond" (2014). The number of iterations grows logarithmically with the longest path.
No step collects an entire component or adjacency list into a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.llm.frames import salted_join
from bounceback.workspace import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its component, returned as ``root``.

    Input edges must point from a ``node`` to a smaller ``root``. The output has one row per
    connected node, excluding the minimum node of each component.
    """
    edges_df = materialize(input_edges_df.select("node", "root").distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = _large_star(_small_star(edges_df))
    return edges_df


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find components in memory and link each non-root node to its component's minimum node."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges_df, _get_min_roots(edges_df), "node", "root")
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined_df.select(src.alias("node"), F.col("least").alias("root")).distinct()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges_df, _get_min_roots(edges_df).toDF("root", "least"), "root", "node", "left"
    )
    return materialize(
        joined_df.select("node", F.coalesce("least", "root").alias("root")).distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    roots_df = edges_df.unionByName(
        edges_df.select(F.col("root").alias("node"), "root")
    )
    conflicts_df = roots_df.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("torn")
    )
    return conflicts_df.where("torn").count() == 0
