"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, long paths collapse in a logarithmic number of iterations, and a node's
neighbours are only aggregated to a minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.workspace import carry_over


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, given edges with ``high > low``.

    The root is the smallest node in its component.
    """
    edges = carry_over(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        can_broadcast = fits_broadcast(edges)
        edges = carry_over(
            _small_star(_large_star(edges, can_broadcast), can_broadcast)
        )
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).toDF("low", "least")
    joined = lookup_join(edges, min_neighbours, ["low"], "left", can_broadcast)
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges), ["high"], small=can_broadcast
    )
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
