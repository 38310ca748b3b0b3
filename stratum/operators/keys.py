"""Surrogate key assignment.

New rows get the keys max(existing key) + 1, + 2, ... without any global sort
and without a single-partition window. Rows are spread over a fixed number of
hash buckets of their full content; a tiny per-bucket count gives each bucket
its offset, and a window partitioned by bucket numbers the rows inside it.

The result depends only on the row values: not on input partitioning, row
order, or the shuffle partition setting. Identical rows may swap keys, which
leaves the set of rows unchanged. A hot natural key does not land in one task
because buckets hash every column, not just the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def max_key(df: DataFrame, key: str) -> Column:
    """Scalar subquery column: the largest key of `df`, 0 when it is empty."""
    return F.coalesce(df.select(F.max(key).cast("bigint")).scalar(), F.lit(0).cast("bigint"))


def assign_surrogate_keys(rows: DataFrame, key: str, order_by: list[str],
                          start_after: Column | int = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add column `key` numbering `rows` from start_after + 1 upwards, each number used once.

    order_by: the columns that tell rows apart (natural key first); they define
    the bucket and the order inside it.
    """
    if isinstance(start_after, int):
        start_after = F.lit(start_after).cast("bigint")
    cols = [F.col(c) for c in order_by]
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: a cumulative sum over them is cheap on one task.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[c.asc_nulls_first() for c in cols])))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(key, (start_after + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos")).cast("bigint"))
            .drop("_bucket", "_offset", "_pos"))
