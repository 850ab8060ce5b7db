"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.frames import with_group_extremum
from zonekit.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a (``node``, ``other``) edge list to its component's ``root``.

    The root is the component's minimum node, and has no row of its own. Iterations alternate the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, the number of iterations is logarithmic in the
    component size, and each iteration is materialized to shared storage. The edges of high-degree
    nodes are distributed across all tasks to avoid skew.
    """
    node, other = F.col("node"), F.col("other")
    canonical_edge = [
        F.greatest(node, other).alias("node"),
        F.least(node, other).alias("other"),
    ]
    edges_df = materialize(
        edges_df.filter(node != other).select(*canonical_edge).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_extremum(
        edges_df, "least", F.col("other"), keys=["node"], by=["other"]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        "other > node"
    )
    return larger_neighbours_df.selectExpr(
        "other AS node", "least(node, least) AS other"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edge_exprs = ["if(other = least, node, other) AS node", "least AS other"]
    return _with_min_neighbour(edges_df).selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    min_neighbour = F.min("other").alias("least")
    degree = F.count("*").alias("degree")
    node_stats_df = (
        _symmetrize_edges(edges_df).groupBy("node").agg(min_neighbour, degree)
    )
    return node_stats_df.filter("least < node AND degree > 1").isEmpty()
