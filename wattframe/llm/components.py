"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.session import reliable_checkpoint


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link a node's neighbours to the smallest of them and itself.

    ``larger``: only neighbours above the node; else those below it, and the node.
    """
    around = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for all linked nodes but the roots.

    ``links`` has columns ``a`` and ``b``.  Large and small stars alternate until
    every node hangs on its root; the rounds grow with the logarithm of the
    longest path.  Only sums over the links come to the driver.
    """
    def measure(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = reliable_checkpoint(links.where("a != b").select("a", "b").distinct())
    before = measure(links)
    while before[0]:
        links = reliable_checkpoint(_stars(_stars(links, larger=True), larger=False))
        now = measure(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
