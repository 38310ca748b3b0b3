"""Rendezvous shards: what moves when shards come and go, weights, and the files written."""

import collections

import pytest
from pyspark.sql import functions as F

from stratum.llm.sharding import shard_of, write_shards


def shards(spark, weights, n=4000):
    return dict(spark.range(n).select("id", shard_of("id", weights)).collect())


def test_only_a_new_or_removed_shards_records_move(spark):
    before, after = shards(spark, [1.0] * 7), shards(spark, [1.0] * 8)
    moved = [i for i in before if before[i] != after[i]]
    assert {after[i] for i in moved} == {7}
    assert 350 < len(moved) < 650  # an eighth of all


def test_records_follow_the_weights(spark):
    counts = collections.Counter(shards(spark, [1.0, 3.0, 4.0]).values())
    assert abs(counts[0] - 500) < 90 and abs(counts[1] - 1500) < 150 and abs(counts[2] - 2000) < 150
    lighter, heavier = shards(spark, [1.0, 1.0, 1.0]), shards(spark, [1.0, 1.0, 2.0])
    assert {heavier[i] for i in lighter if lighter[i] != heavier[i]} == {2}
    with pytest.raises(ValueError, match="weight"):
        shard_of("id", [1.0, 0.0])


@pytest.mark.parametrize("files", [1, 3])
def test_files_hold_every_record_once_in_gapless_slots(spark, scratch, files):
    rows = [(i, None if i % 9 == 0 else "long " * 9000 if i == 5 else f"text {i}", "mine", i) for i in range(200)]
    rows += [(7, "again", "mine", 0), (7, "again", "mine", 0), (None, "no key", None, None)]
    records = spark.createDataFrame(rows, "key long, text string, Slot string, file int")
    written = write_shards(records, f"{scratch}/s", "key", [1.0] * 4, files)
    assert written.columns == ["key", "text", "file", "slot", "shard"]
    assert sorted(map(str, written.select("key", "text", "file").collect())) == sorted(
        map(str, records.select("key", "text", "file").collect()))
    by_shard = written.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(row["slots"] == list(range(len(row["slots"]))) for row in by_shard)
    assert written.where(shard_of("key", [1.0] * 4) != F.col("shard")).count() == 0
    assert written.where("key = 7").select("shard").distinct().count() == 1


def test_empty_table(spark, scratch):
    assert write_shards(spark.createDataFrame([], "key long, text string"), f"{scratch}/s", "key", [1.0, 1.0]).count() == 0
