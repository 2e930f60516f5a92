"""Connected components of a graph given as links (alternating stars, Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.storage import saved


def _pointed(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, whichever is smaller."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; the root is the component's smallest node.

    Each round joins every node to the smallest one that it sees, so paths shorten
    geometrically, the links never outnumber the first ones, and no component is gathered anywhere.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_pointed(both), "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _pointed(large)
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct())
        stars = saved(small, "links")
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            roots = stars.select(F.col("b").alias("node")).distinct()
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(roots.select("node", F.col("node").alias("root"))))
        state = seen
