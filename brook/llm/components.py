"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.llm.frames import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a"), F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node that has a link with the smallest node it can reach: ``node, component``.

    ``edges`` has two columns of nodes; loops and repeated links are ignored.
    Alternating star contractions need about as many rounds as the logarithm of
    the longest chain. Each round is written to the shared checkpoint folder,
    so that plans stay short and a lost executor repeats one round at most.
    """
    a, b = edges.columns
    current = store(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    print_of = [F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))]
    before = None
    while (now := tuple(current.agg(*print_of).first())) != before:
        before = now
        current = store(_small_star(_large_star(current)), "links")
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.union(current.select(F.col("b"), F.col("b")).distinct())
