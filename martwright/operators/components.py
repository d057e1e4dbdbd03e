"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node of its component. Roots themselves get no row.

    ``edges`` has two columns of non-null node ids. Large-star and small-star steps alternate until every component
    is a star, which takes a logarithmic number of iterations even for long chains (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Adjacency lists are never collected, so high-degree nodes are safe.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    current_edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < centre AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = lookup_join(
        edges.withColumnRenamed("root", "centre"), min_neighbours, "centre"
    )
    return joined_df.select("node", F.coalesce("smallest", "centre").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )
