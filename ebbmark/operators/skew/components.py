"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, and adjacency lists are never materialised. Paths shrink
geometrically, so the number of iterations is polylogarithmic in the size of a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from ebbmark.operators.skew.joins import join_aggregate
from ebbmark.session import checkpointed


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the minimum node ID in its connected component.

    ``edge_list`` holds undirected edges as two columns of node IDs. Roots, including isolated nodes, have no output row.
    """
    src, dst = map(col, edge_list.columns)
    edges = edge_list.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpointed(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.where("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrise_edges(edges)
    roots = symmetric_edges.groupBy("node").agg(
        least(F.min("neighbour"), col("node")).alias("root")
    )
    return join_aggregate(
        symmetric_edges.where("neighbour > node"), roots, "node"
    ).selectExpr("neighbour AS node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    rewired_edges = (
        join_aggregate(edges, min_neighbours, "node")
        .where("root != least")
        .select("root", "least")
    )
    return min_neighbours.toDF("node", "root").union(rewired_edges).distinct()
