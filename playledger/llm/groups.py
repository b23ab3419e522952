"""Cluster near-duplicates into connected components, each labelled by its smallest member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.components import connected_components
from playledger.operators.joins import join_lookup
from playledger.sources.folders import materialize


def assign_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set ``first`` for each distinct ``node`` to the minimum ``first`` in its connected component."""
    members = connected_components(edges)
    component_labels = (
        nodes.join(members, "node")
        .groupBy("component")
        .agg(F.min("first").alias("group_first"))
    )
    # Materialize so the size is known. Otherwise Spark may broadcast the members instead,
    # and a single task would label an entire component.
    component_labels = materialize(component_labels, "group-firsts")
    node_labels = join_lookup(
        members, component_labels, "component", "inner", spread_by="node"
    ).drop("component")
    return (
        nodes.join(node_labels, "node", "left")
        .withColumn("first", F.coalesce("group_first", "first"))
        .drop("group_first")
    )
