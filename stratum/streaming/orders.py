"""Streaming jobs over order feed files arriving in a landing folder.

Files carry the delivered lines (feed_date, source_file, line_no and the CSV
fields as text). Every job keeps its progress in a checkpoint folder, so a
restart resumes after the last committed micro-batch.

The sink of running results is a change log partitioned by batch id: a retried
batch replaces only its own partition, so each batch counts once, and the
current result is, per key, the row of the latest batch. Totals keep the
delivered lines too and count a feed day anew whenever lines of it arrive, so a
file may come at any time, and in several copies, without loss or double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.money import cents, exact
from stratum.plans.retail import FEED_COLUMNS
from stratum.plans.staging import STAGED_ORDER_COLUMNS, land_raw, typed_fields
from stratum.session import apply_job_conf

#: State by key lies on the disks of the executors, in a bounded part of their memory, so that it may outgrow the heap.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # else each write reads first
}

LINE_ORDER = ["feed_date", "source_file", "line_no"]


def feed_line_schema(feed: str) -> T.StructType:
    return T.StructType([T.StructField("feed_date", T.DateType()), T.StructField("source_file", T.StringType()),
                         T.StructField("line_no", T.LongType())]
                        + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[feed]])


def line_stream(spark: SparkSession, landing_dir: str, feed: str = "orders",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(feed_line_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_dir: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _change_log_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_dir))
    return write


def read_change_log(spark: SparkSession, out_dir: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current result of a change log: per key, the row written by the latest batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(out_dir)
    values = [c for c in schema.names if c not in keys]
    return (log.repartition(*keys).groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def stream_land_orders(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every arriving order line to the raw table, exactly once, and return the raw table."""
    apply_job_conf(spark)
    raw = land_raw(line_stream(spark, landing_dir, "orders", max_files_per_trigger), "orders")
    _run(raw.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint_dir)
    return spark.read.parquet(out_dir)


def _typed_lines(stream: DataFrame) -> DataFrame:
    return typed_fields(stream, "orders")


def _recount_days(out_dir: str, columns: list[str], count):
    """Batch writer: keep the batch's lines, then write count(distinct lines) of every feed day in the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = ["feed_date", "source_file", "line_no", *columns]
        batch = batch.select(*lines)
        _change_log_writer(f"{out_dir}/lines")(batch, batch_id)
        schema = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])
        kept = batch.sparkSession.read.schema(schema).parquet(f"{out_dir}/lines")
        days = [r.feed_date for r in kept.where(F.col("batch_id") == batch_id).select("feed_date").distinct().collect()]
        touched = kept.where(F.col("feed_date").isin(days) & (F.col("batch_id") <= batch_id))
        _change_log_writer(f"{out_dir}/totals")(count(touched.dropDuplicates(["feed_date", "source_file", "line_no"])), batch_id)
    return write


def _totals(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"),
                                    F.sum(exact("amount")).cast("decimal(38,6)").alias("_amount"))


STATUS_TOTALS_SCHEMA = T.StructType([
    T.StructField("feed_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("_amount", T.DecimalType(38, 6))])


def stream_status_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line count and amount per (feed_date, status) over distinct delivered lines."""
    apply_job_conf(spark)
    lines = _typed_lines(line_stream(spark, landing_dir, "orders", max_files_per_trigger))
    count = lambda rows: _totals(rows, "feed_date", "status")
    _run(lines.writeStream.foreachBatch(_recount_days(out_dir, ["status", "amount"], count)), checkpoint_dir)
    return read_change_log(spark, f"{out_dir}/totals", ["feed_date", "status"], STATUS_TOTALS_SCHEMA).select(
        "feed_date", "status", "lines", cents("_amount").alias("amount"))


ORDER_DAY_SCHEMA = T.StructType([
    T.StructField("feed_date", T.DateType()), T.StructField("order_date", T.DateType()), T.StructField("lines", T.LongType()),
    T.StructField("_amount", T.DecimalType(38, 6))])


def stream_revenue_by_order_day(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                lateness_days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue per order date, counting lines that arrive at most `lateness_days` after their order date.

    The lateness rule compares each line's order date with its own feed day, so the result does not
    depend on when files arrive or how they are grouped into batches.
    """
    apply_job_conf(spark)
    lines = _typed_lines(line_stream(spark, landing_dir, "orders", max_files_per_trigger))
    counted = lines.where((F.col("order_date") <= F.col("feed_date"))
                          & (F.col("order_date") >= F.date_sub("feed_date", lateness_days)))
    count = lambda rows: _totals(rows, "feed_date", "order_date")
    _run(counted.writeStream.foreachBatch(_recount_days(out_dir, ["order_date", "amount"], count)), checkpoint_dir)
    per_day = read_change_log(spark, f"{out_dir}/totals", ["feed_date", "order_date"], ORDER_DAY_SCHEMA)
    return per_day.groupBy("order_date").agg(F.sum("lines").alias("lines"), F.sum("_amount").alias("_amount")).select(
        "order_date", "lines", cents("_amount").alias("amount"))


LATEST_SCHEMA = T.StructType(
    [T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
     T.StructField("product_id", T.StringType()), T.StructField("order_date", T.DateType()),
     T.StructField("quantity", T.LongType()), T.StructField("amount", T.DoubleType()),
     T.StructField("status", T.StringType()), T.StructField("feed_date", T.DateType())])


def stream_latest_orders(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest typed version of every order id, updated as corrections arrive.

    State per order id is the greatest (feed_date, source_file, line_no) line
    seen so far; max of a struct is order-independent, so batch boundaries and
    restarts do not change the result.
    """
    apply_job_conf(spark)
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    # dealt out first, lines are sorted once instead of before and after the shuffle: few orders repeat in a batch
    lines = _typed_lines(line_stream(spark, landing_dir, "orders", max_files_per_trigger)) \
        .where(F.col("order_id").isNotNull()).repartition("order_id")
    values = [c for c in STAGED_ORDER_COLUMNS if c != "order_id"]
    latest = lines.groupBy("order_id").agg(F.max(F.struct(*LINE_ORDER, *values)).alias("_v")).select(
        "order_id", *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.feed_date").alias("feed_date"))
    _run(latest.writeStream.outputMode("update").foreachBatch(_change_log_writer(out_dir)), checkpoint_dir)
    return read_change_log(spark, out_dir, ["order_id"], LATEST_SCHEMA)
