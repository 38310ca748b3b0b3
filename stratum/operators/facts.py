"""Fact maintenance: batch membership, deletion, and rerunnable reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the bitmap that marks the keys of a batch; 16 MB at most.
BITMAP_WORDS = 1 << 21
# So many keys to delete are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def batch_keys(batch: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a batch; the small side of every membership join."""
    return batch.select(key).where(F.col(key).isNotNull()).distinct()


def likely_in_batch(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The target rows whose key occurs in the batch, and a few others.

    Hashes of the batch's keys are marked in a bitmap that every task gets, so that rows of other keys drop out
    where they are read, and a join has to move only those that are left.
    """
    hashed = F.xxhash64(key)
    word, bit = F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_WORDS)), hashed.bitwiseAND(F.lit(63)).cast("int")
    marks = batch_keys(batch, key).groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    return (target.withColumn("_word", word).join(F.broadcast(marks), "_word")
            .where(F.getbit("_marks", bit) == 1).select(*target.columns))


def rows_in_batch(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key occurs in the batch, each once (NULL never matches).

    Not written as a semi join, since Spark would run that first, on all target rows.
    """
    return likely_in_batch(target, batch, key).join(batch_keys(batch, key), key).select(*target.columns)


def delete_found(target: DataFrame, found: DataFrame, key: str, count: int) -> DataFrame:
    """Target rows without those found in a batch before (see rows_in_batch), `count` in number."""
    keys = batch_keys(found, key)
    return target.join(F.broadcast(keys) if count <= BROADCAST_KEYS else keys, key, "left_anti")


def delete_by_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key does not occur in the batch (NULL keys are kept: they never match)."""
    return target.join(batch_keys(batch, key), key, "left_anti")
