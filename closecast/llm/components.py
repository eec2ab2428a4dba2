"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from closecast.llm.skew import skew_join_aggregate
from closecast.llm.tables import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its connected component.

    Roots have no row of their own. Adjacency lists are never collected: each step is a min with map-side partial
    aggregation, followed by a join that adaptive query execution can split. The number of iterations grows with the
    logarithm of the component size, and each iteration is staged in the shared folder.
    """
    edges = stage(_canonicalize_edges(input_edges), "links")
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)), "links")
    return edges


def compute_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges within a task to a forest with the same connected components and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _canonicalize_edges(input_edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger `node` to its smaller `root`, and deduplicate."""
    edges = input_edges.where(col("a") != col("b"))
    return edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = skew_join_aggregate(edges, min_neighbors, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("b"))
    src = when(col("root") == col("b"), col("node")).otherwise(col("root"))
    return _canonicalize_edges(
        skew_join_aggregate(edges, min_neighbors, "node").select(src.alias("a"), "b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.where((col("hangs") == 1) & (col("degree") > 1)).isEmpty()
