"""Connected components, computed in memory within one task or distributed for larger graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealspark.distributed.joins import skew_join
from mealspark.distributed.workspace import materialize


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the minimum node id in its connected component."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return skew_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")
    )
    return rewired_edges.filter(F.col("node") != F.col("other")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node either points to exactly one root or is itself a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("first_end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map edges (``node``, ``other``) to (``node``, ``component``), labelling components by their minimum node id.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). A path of length n takes about log(n) iterations, and no iteration increases the edge count.
    """
    edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = materialize(
        edges.filter(F.col("node") != F.col("other")).distinct(), "links"
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    members = F.explode(F.array("node", "other")).alias("node")
    return edges.select(members, F.col("other").alias("component")).distinct()
