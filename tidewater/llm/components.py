"""Connected components by alternating large-star and small-star steps.

Both steps hang a node's neighbours on the smallest of them, so every edge set
stays as small as the first, and the number of rounds grows with the logarithm
of the longest path.  Minima are combined before they are shuffled, and the
join that follows splits the edges of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (longs ``a``, ``b``).

    Repeated edges, both directions of one and loops change nothing.
    """
    print_of = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    before = None
    while (now := print_of(edges)) != before:
        before = now
        edges = materialize(_small_star(_large_star(edges)))
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
