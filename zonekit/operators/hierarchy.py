"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both traversals use pointer jumping, so the number of passes is logarithmic in the depth. Each pass
is materialized to keep query plans short and to tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_spread, union_all
from zonekit.storage import materialize

_HOPS_PER_PASS = 3


def build_parent_links(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return one row per ``node`` with its ``parent``, or null if the parent is not a known node."""
    nodes = materialize(
        df.select(F.col(key).alias("node"), F.col(parent_key).alias("parent"))
    )
    existing = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("_exists"))
    flagged = join_spread(nodes, existing, ["parent"], ["node"], "left")
    return flagged.select(
        "node", F.when(F.col("_exists"), F.col("parent")).alias("parent")
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's ``root``: its topmost ancestor, or the smallest node of the cycle it enters.

    Each unresolved node tracks an ancestor pointer (``ahead``) and the smallest node on the path to
    it (``lowest``). If the next path segment has the same minimum, that node was visited twice, so
    the traversal has completed a cycle that contains no smaller node.
    """
    is_root = F.col("parent").isNull()
    is_resolved = F.col("root").isNotNull()
    paths = materialize(
        links.select(
            "node",
            F.col("parent").alias("ahead"),
            F.col("parent").alias("lowest"),
            F.when(is_root, F.col("node")).alias("root"),
            F.when(is_root, False).alias("has_cycle"),
        )
    )
    while not (unresolved := paths.filter(~is_resolved)).isEmpty():
        for _ in range(_HOPS_PER_PASS):
            unresolved = _advance_pointers(unresolved, paths)
        paths = materialize(union_all([paths.filter(is_resolved), unresolved]))
    return paths.select("node", "root", "has_cycle")


def _advance_pointers(paths: DataFrame, segments: DataFrame) -> DataFrame:
    next_segments = segments.select(
        F.col("node").alias("ahead"), F.struct("*").alias("next")
    )
    is_cycle = F.col("lowest") == F.col("next.lowest")
    return join_spread(paths, next_segments, ["ahead"], ["node"], "left").select(
        "node",
        # Point resolved nodes at themselves to avoid join skew on common ancestors.
        F.coalesce(
            F.when(F.col("next.root").isNull(), F.col("next.ahead")), "node"
        ).alias("ahead"),
        F.least("lowest", "next.lowest").alias("lowest"),
        F.coalesce("root", "next.root", F.when(is_cycle, F.col("lowest"))).alias(
            "root"
        ),
        F.coalesce("has_cycle", "next.has_cycle", F.when(is_cycle, True)).alias(
            "has_cycle"
        ),
    )


def find_ancestors(links: DataFrame) -> DataFrame:
    """Build a closure table: each ``node`` and ``ancestor`` (including itself) at minimum ``depth``.

    ``next_up`` is the ancestor's parent: null at a root, or the node itself when it closes a cycle.
    """
    depth = F.col("depth")
    ancestor = F.col("ancestor")
    self_pairs = links.select(
        "node",
        F.col("node").alias("ancestor"),
        F.col("parent").alias("next_up"),
        F.lit(0).alias("depth"),
    )
    frontier = closure = materialize(self_pairs)
    stride = 1
    # All pairs with depth < ``stride`` are known. Add the ancestors of the node ``stride`` hops up.
    while not (
        boundary := frontier.filter(depth == stride - 1).dropna(subset="next_up")
    ).isEmpty():
        jumps = boundary.select("node", F.col("next_up").alias("via"))
        via_ancestors = closure.withColumnRenamed("node", "via")
        candidates = join_spread(jumps, via_ancestors, ["via"], ["node"]).select(
            "node", ancestor, "next_up", (depth + stride).alias("depth")
        )
        frontier = materialize(
            candidates.join(closure, ["node", "ancestor"], "left_anti")
        )
        closure = closure.unionByName(frontier)
        stride = stride * 2
    return closure
