"""Groups of any size cut into tiles, so that all their rows meet without one task holding a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tiles(members: DataFrame, group: str, row: str, parts: Column) -> DataFrame:
    """The rows of each group with a tile number; any two rows of a group meet in at least one tile.

    parts: an aggregate of the group's rows, into how many parts it is cut. Column `row` deals rows to
    parts. Every two parts have a tile, so each row of a group of n parts is in n tiles.
    """
    sizes = members.groupBy(group).agg(F.ceil(parts).alias("parts"))
    part = F.pmod(F.xxhash64(row), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    return members.join(sizes, group).select(*members.columns, "parts", part.alias("part"), other).select(
        *members.columns, (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("tile"))
