"""Connected components of a document graph, using alternating large-star and small-star passes.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each edge points
from a node to a parent with a smaller id. Both passes need only each node's minimum parent, which
supports partial aggregation, so a high-degree node's neighbours are never shuffled to a single task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.scratch import StoredTable, materialize

LINKS_PER_TASK = 250_000


def find_connected_components(edges: DataFrame) -> StoredTable:
    """Map each node to the minimum node in its connected component.

    `edges` has columns (node, parent) with parent < node. Component roots have no output row.
    """
    current = _materialize_links(edges.select("node", "parent"))
    while current.size and not _is_star_forest(current.rows):
        current = _materialize_links(
            _small_star(_materialize_links(_large_star(current))).distinct()
        )
    return current


def with_roots(
    df: DataFrame, components: StoredTable, node_col: str, root_col: str
) -> DataFrame:
    """Add `root_col`: the minimum node reachable from `node_col`, which may be the node itself."""
    roots = components.lookup.select(
        F.col("node").alias(node_col), F.col("parent").alias(root_col)
    )
    return df.join(roots, node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _materialize_links(edges: DataFrame) -> StoredTable:
    """Materialize and coalesce edges. They are far fewer than documents, so passes need fewer tasks."""
    stored = materialize(edges)
    return StoredTable(
        stored.rows.coalesce(math.ceil(stored.size / LINKS_PER_TASK) or 1), stored.size
    )


def _large_star(edges: StoredTable) -> DataFrame:
    """Reattach each node's children to its minimum parent, if it has one."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.rows.join(min_parents, "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: StoredTable) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.rows.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _min_parents(edges: StoredTable) -> DataFrame:
    min_parents = edges.rows.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        F.broadcast(min_parents) if edges.is_small else materialize(min_parents).lookup
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    n_roles = F.sum(1 - F.col("is_parent")) + F.max("is_parent")
    return (
        endpoints.groupBy("id").agg(n_roles.alias("n")).agg(F.max("n")).first()[0] == 1
    )
