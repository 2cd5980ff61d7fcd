"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of all linked nodes.

    ``links`` has columns ``a`` and ``b``. Each round links all neighbours of
    a node to the smallest of them, first the larger ones and then the
    smaller ones, until only stars are left. A round is one checkpoint; their
    number grows with the logarithm of the longest chain. A node with very
    many links is reduced to its minimum before the shuffle.
    """
    links = pinned(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").unionByName(down.select("a", F.col("low").alias("b")))
        after = pinned(small.distinct())
        if after.count() == links.count() and after.join(links, ["a", "b"], "left_anti").isEmpty():
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
