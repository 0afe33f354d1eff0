"""Join-based graph algorithms. Both need a number of iterations logarithmic in the path length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.session import materialize


def find_reachable_nodes(
    edges: DataFrame,
    start_nodes: DataFrame,
    keys: Sequence[str],
    node_col: str,
    successor_col: str,
) -> DataFrame:
    """Return the nodes reachable from each key's start node.

    The graph must be acyclic, with at most one successor per node. Uses pointer jumping: each
    iteration doubles the distance an edge spans, and so the length of each chain reached.
    """
    node_keys = [*keys, node_col]
    reached = start_nodes.select(*node_keys)
    while True:
        new_nodes = reached.join(edges, node_keys).select(
            *keys, F.col(successor_col).alias(node_col)
        )
        if new_nodes.isEmpty():
            return reached
        reached = materialize(reached.unionByName(new_nodes))
        next_hops = edges.select(*keys, F.col(node_col).alias("_via"), successor_col)
        edges = edges.select(*node_keys, F.col(successor_col).alias("_via"))
        edges = materialize(edges.join(next_hops, [*keys, "_via"]).drop("_via"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the edges (a, b), labelling components by their smallest node.

    That smallest node has no row of its own. Uses the large-star/small-star algorithm (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014). Minima are aggregated and joined
    back, so the neighbours of a high-degree node are never collected in one task.
    """
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return edges_with_min.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = edges.join(_get_min_neighbours(edges, "high"), "high")
    return edges_with_min.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
