"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shared import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links of a
    node to itself do not matter, rows with a null end are ignored. Returns
    ``node`` and ``root`` for every node that is linked to another one and is
    not itself the root.

    Each pass hangs the neighbours of a node on the smallest of them, first
    those above it and then those below. Links never outnumber those given,
    and a chain of n nodes needs about log n passes.
    """
    stars = stored(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        hung = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .distinct())
        hung = stored(spark, hung, "links")

        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(lowest, "a")
        stars = stored(spark, moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest.select("a", "low")).distinct(), "links")
        after = _state(stars)
        if after == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _state(links: DataFrame) -> tuple:
    """Count and checksum of a link table, to see whether a pass changed it."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
