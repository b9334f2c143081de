"""Connected components of a large graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.llm.staging import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(near: DataFrame) -> DataFrame:
    """Link each node's listed neighbours, and the node, to the smallest of them all."""
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = near.join(lowest, "a")
    return (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(lowest.select("a", F.col("low").alias("b")))
            .filter("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for the nodes of ``links(a long, b long)``; root is the smallest reachable node.

    Every round links larger neighbours to each node's smallest one, then the
    smaller ones, until the links are stars.  The number of rounds grows with the
    logarithm of the longest chain.  Self-links are ignored, repeats are harmless,
    and no links give no rows.  Each round is written to the shared work folder.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    sign = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = sign(links)
    while True:
        larger = _both_ways(links)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        # Only neighbours above the node move; those below keep their own link.
        moved = (larger.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a != b").distinct())
        links = staged(_star(moved), "links")
        after = sign(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = after
