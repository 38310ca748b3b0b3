"""Global ordering without a single-partition window.

`global_positions` numbers rows 1..n in a total order. Rows are range
partitioned on the full sort key (Spark samples the bounds, so heavy ties in
the leading column still spread over partitions), sorted inside each
partition, and tagged with their partition and position. That tagged data is
checkpointed to the session's shared checkpoint folder, because the sampled
bounds must be the same for the per-partition counts and the positions; the
counts (one row per partition) then give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import checkpoint_root


def global_positions(df: DataFrame, order_by: list[Column], name: str = "_position",
                     partitions: int | None = None) -> DataFrame:
    """Add column `name` = 1-based position of each row in the order `order_by`."""
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """Group number 1..groups of a 1-based position when `total` rows are cut into `groups`
    consecutive groups whose sizes differ by at most one, larger groups first."""
    size = F.floor(total / groups)
    extra = total - size * groups
    big = extra * (size + 1)
    return F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1) \
        .otherwise(extra + F.floor((position - big - 1) / size) + 1).cast("int")
