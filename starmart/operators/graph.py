"""Connected components by alternating large-star and small-star steps.

The method of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): each round rewires edges towards the smallest id in the
neighbourhood; after O(log^2 n) rounds every component is a star centred on
its smallest node.  Each step is a group-by (minimum neighbour) and an
equi-join, so a node of huge degree is handled by partial aggregation and
adaptive skew-join splitting instead of one task holding its neighbour list.
Lineage is cut after every round with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import checkpointed


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self-loops and repeats removed."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    to_min = e.join(m, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(to_min.unionByName(centre))


def _converged(e: DataFrame) -> bool:
    # Stars centred on roots: every node has at most one smaller neighbour, and
    # a node with a smaller neighbour has no larger one.
    ends = e.select(F.col("hi").alias("n"), F.lit(1).alias("h"), F.lit(0).alias("l")).unionByName(
        e.select(F.col("lo").alias("n"), F.lit(0).alias("h"), F.lit(1).alias("l")))
    bad = (ends.groupBy("n").agg(F.sum("h").alias("h"), F.max("l").alias("l"))
           .where((F.col("h") > 1) | ((F.col("h") == 1) & (F.col("l") == 1))))
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node; component = smallest node in its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``
    (undirected).  Comparison is Spark's binary string (or numeric) order.
    Needs a checkpoint directory on the session.
    """
    e = checkpointed(_canonical(edges))
    for _ in range(max_rounds):
        e = checkpointed(_small_star(_large_star(e)))
        if _converged(e):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
