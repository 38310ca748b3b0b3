"""Shards of a corpus by rendezvous hashing: a record's shard depends on its key and the shards' weights alone.

Every shard draws a number for the key, and the record goes to the shard with the greatest one. A shard of twice
the weight gets twice the records. When a shard is added, records move only into it; when one is removed, only
its own records move. So a grown corpus can be dealt again without copying what stays.

Records with equal keys share a shard and a file, so a key should tell records apart; copies are all kept. A null
key is a key like any other. An empty table gives no files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import new_work_dir

SHARDS = 40


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """An exponential variate for the key and shard, as a negative number: the greatest of them all wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) * F.lit(2.0 ** -53)
    return F.ln(uniform) / weight


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """Number of the key's shard, from 0; weights: the positive weight of each shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("a shard needs a weight above 0")
    key = F.col(key) if isinstance(key, str) else key
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    drawn = F.transform(shards, lambda s: F.struct(_draw(key, s["shard"], s["weight"]).alias("draw"), s["shard"].alias("shard")))
    return F.coalesce(F.array_max(drawn)["shard"], F.lit(0))  # never null, which spares joins a filter


def write_shards(records: DataFrame, path: str, key: str, weights: Sequence[float], files: int | None = None) -> DataFrame:
    """Write the records to folders shard=0, shard=1, ... of `path` and read them back, with shard and slot.

    slot numbers the records of a shard from 0 without gaps. A shard is cut into `files` parts by another hash
    of the key, each sorted and written by one task; by default all shards together have about as many parts as
    the session has shuffle partitions. Columns named shard or slot are replaced.
    """
    shuffles = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = files or -(-shuffles // len(weights))
    file = shard_of(key, weights) * files + F.pmod(F.hash(F.lit(files), key), F.lit(files))
    kept = [F.col(f"`{c}`") for c in records.columns if c.lower() not in ("shard", "slot")]
    # a row per file: where its slots begin
    shard = F.floor(F.col("file") / files).cast("int")
    before = Window.partitionBy(shard).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = records.select(file.alias("file")).groupBy("file").agg(F.count("*").alias("rows")).select(
        "file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    dealt = records.select(F.struct(*kept).alias("record"), F.col(f"`{key}`").alias("key"), file.alias("file")) \
        .repartitionById(len(weights) * files, "file")
    position = F.row_number().over(Window.partitionBy("file").orderBy("key")) - 1
    rows = dealt.withColumn("position", position).join(F.broadcast(starts), "file").select(
        "record.*", (F.col("start") + F.col("position")).alias("slot"), shard.alias("shard"))
    rows.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(rows.schema).parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written to 40 equal shards: where each one lies, and its shard if there were one more."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    written = write_shards(docs, f"{new_work_dir(spark, 'shards')}/documents", "doc_id", [1.0] * SHARDS)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
