"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component, the smallest node that can be reached; only nodes with a link to another have a row.

    Alternating star contraction: every node's larger, then its smaller neighbours are moved to the
    smallest node next to it, until no link changes. The number of steps grows with the logarithm of
    the longest chain. Each step is a grouped minimum and a join; its links are checkpointed.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    links = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()

    def content(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = None
    while (now := content(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        links = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = links.groupBy("u").agg(F.min("v").alias("low"))
        moved = links.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = moved.where("u <> v").distinct().checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
