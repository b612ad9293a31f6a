"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each iteration halves
long paths rather than traversing them edge by edge, and the number of edges never grows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restockery.operators.frames import skew_join
from restockery.storage import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    joined = skew_join(
        edges, _min_neighbours(edges), F.col("low") == F.col("node"), "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest lower neighbour and reconnect its other lower neighbours to that one."""
    joined = skew_join(edges, _min_neighbours(edges), F.col("high") == F.col("node"))
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()


def connected_components(
    pairs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node of its ``component``.

    Component roots and isolated nodes are omitted from the result. ``checkpoint`` materializes
    the edges after each iteration.
    """
    endpoint_columns = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges = checkpoint(edges.filter("high <> low").distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
