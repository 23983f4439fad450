"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import checkpointed, for_one_action


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for links ``a``, ``b``.

    Links are rewired to ever smaller neighbours, in turn for the larger and
    the smaller ones of each node, until every node hangs on the least node of
    its component. Each step is an aggregate and a join, so a node with very
    many links never gathers in one task. Nodes that are their component's
    least are not listed; links of a node with itself are ignored.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(checkpointed)
    before = [(0, None)]  # nothing to do without links
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = (smaller.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct().transform(checkpointed))
        after = (edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .transform(for_one_action).collect())
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
