"""Connected classes of a link table, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.sources.sinks import stage


def connected_classes(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, root) for every node of `links` (columns a and b, ids of any
    ordered type): nodes joined by a chain of links have the smallest of their
    ids as root.

    Alternating star contraction: each round hangs the larger neighbours of
    every node, then the smaller ones, under its smallest neighbour, until
    nothing moves. The number of rounds grows with the logarithm of the longest
    chain, and the table never grows. Each round is written to the shared
    folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    edges = stage(_tidy(links), spark, "links")
    for _ in range(max_rounds):
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hub = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(hub, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = _tidy(large)
        hub = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(hub, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        after = stage(_tidy(small), spark, "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    else:
        raise RuntimeError(f"classes still change after {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
