"""Connected components by alternating large-star and small-star passes.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows and long chains shrink geometrically. Each pass needs only the minimum neighbour of
each node, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.operators.groups import with_group_aggregates
from sensorloom.session import checkpoint_frame


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given (node, parent) edges with parent < node.

    The root is the component's minimum node and has no row of its own.
    """
    edges = checkpoint_frame(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(checkpoint_frame(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    symmetric_edges = F.stack(F.lit(2), "node", "parent", "parent", "node").alias(
        "centre", "other"
    )
    min_parent_agg = {"parent": (F.min, F.least("centre", "other"))}
    return (
        with_group_aggregates(
            edges.select(symmetric_edges), ["centre"], min_parent_agg, salt_by="other"
        )
        .filter("other > centre")
        .select(F.col("other").alias("node"), "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    min_parent_agg = {"least": (F.min, F.col("parent"))}
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        with_group_aggregates(edges, ["node"], min_parent_agg, salt_by="parent")
        .select(child_node.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    roles = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    n_roles = F.count_if(F.col("is_parent") == 0) + F.max("is_parent")
    return roles.groupBy("id").agg(n_roles.alias("n")).filter(F.col("n") > 1).isEmpty()
