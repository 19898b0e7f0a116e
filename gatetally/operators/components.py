"""Connected components by connecting, shortcutting and altering edges (Liu and Tarjan, 2019).

In each iteration a node takes its smallest lower neighbour as its parent and shortcuts to its grandparent, halving
path lengths. Its other edges are relabelled to the parents of their endpoints. The edge count never grows. A node's
neighbours are aggregated with ``min`` and never collected, and parents are joined back as a materialized table, so
that Spark can split the skewed join for a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from gatetally.scratch import materialize, release, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(node, neighbour)`` edges.

    A component's root is its smallest node. The edges are read twice; materialize them first if that is expensive.
    """
    edges = _orient_edges(edges.select("node", "neighbour"))
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        edges = replace_materialized(edges, _relabel_edges_to_parents(edges, parents))
        release(parents)
        if not edges.agg(bool_or("moved")).first()[0]:
            return edges.select("node", col("neighbour").alias("root"))


def _relabel_edges_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    edges_with_parents = edges.join(parents, "node").join(
        parents.toDF("neighbour", "beyond"), "neighbour", "left"
    )
    is_parent_edge = col("neighbour") == col("parent")
    relabelled = edges_with_parents.select(
        when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
        coalesce("beyond", "neighbour").alias("neighbour"),
        (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
    )
    return (
        _orient_edges(relabelled)
        .groupBy("node", "neighbour")
        .agg(bool_or("moved").alias("moved"))
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from its larger endpoint to its smaller one."""
    endpoints = {
        "node": greatest("node", "neighbour"),
        "neighbour": least("node", "neighbour"),
    }
    return edges.where(col("node") != col("neighbour")).withColumns(endpoints)
