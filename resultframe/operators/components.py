"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and long chains collapse in a number of iterations roughly logarithmic in their length.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from resultframe.operators.joins import salted_join
from resultframe.storage.scratch import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, given edges from ``node`` to a smaller ``parent``.

    The minimum node appears only as a ``parent`` and has no row of its own.
    """
    edges = checkpointed(edges.select("node", "parent").distinct())
    steps = cycle((_small_star, _large_star))
    while not _is_star_forest(edges):
        edges = next(steps)(edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, as_child, as_parent)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("as_child") + F.max("as_parent")).alias("n_roles")
    )
    return role_counts.filter(col("n_roles") > 1).isEmpty()


def _get_min_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _get_min_parents(edges, "node"), ["node"], ["parent"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return checkpointed(
        joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's children to its minimum parent."""
    joined = salted_join(
        edges, _get_min_parents(edges, "parent"), ["parent"], ["node"], "left"
    )
    return checkpointed(
        joined.select("node", coalesce("lowest", "parent").alias("parent")).distinct()
    )
