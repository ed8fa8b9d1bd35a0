"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm.stages import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the `links` (a, b), component being its smallest node.

    Alternates two steps until neither changes the graph. The large star links
    every larger neighbour of a node to the smallest node next to it; the small
    star does the same for the node itself and its smaller neighbours. The
    rounds needed grow with the logarithm of the longest chain. Each step is an
    aggregation with partial minima and an equi-join, so that a node with very
    many neighbours is never gathered into one task.

    Null ends, self links and repeated links change nothing. No links give no rows.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
    links = written(links.where("node != next").distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        links = written(_small_star(_large_star(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("next").alias("node"), F.col("next").alias("component")).distinct()
    return links.select("node", F.col("next").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("next").alias("node"), F.col("node").alias("next")))
    least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    larger = both.where("next > node").join(least, "node")
    return larger.select(F.col("next").alias("node"), F.col("least").alias("next")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("next").alias("least"))
    others = links.join(least, "node").where("next != least").select(F.col("next").alias("node"), F.col("least").alias("next"))
    return others.unionByName(least.select("node", F.col("least").alias("next"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and an order-free sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "next").cast("decimal(38,0)"))).first())
