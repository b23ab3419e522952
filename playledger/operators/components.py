"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, the number of iterations is polylogarithmic in the size of a component, and a
node's neighbours are only aggregated to their minimum, never collected into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_lookup
from playledger.sources.folders import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node of an undirected two-column edge list with its component.

    Returns ``node`` and ``component``, the smallest node reachable from it.
    """
    oriented_edges = edges.dropna().select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "edges")
    edges = checkpointer.store(oriented_edges.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    roots = edges.select("low").distinct().selectExpr("low as node", "low as component")
    return edges.selectExpr("high as node", "low as component").union(roots)


def _with_min_neighbour(
    edges: DataFrame, node_col: str, other_node_col: str
) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of each edge's ``node_col``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(
        edges, min_neighbours, node_col, "left", spread_by=other_node_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the low endpoint of every edge with its minimum neighbour, if that is smaller."""
    return _with_min_neighbour(edges, "low", "high").selectExpr(
        "high", "coalesce(lowest, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbour(edges, "high", "low")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) as high", "lowest as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") & (F.count("*") > 1)).alias("loose"))
        .filter("loose")
        .isEmpty()
    )
