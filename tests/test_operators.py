import datetime as dt
import random

from pyspark.sql import functions as F

from stratum.operators.dimensions import latest_per_key, missing_keys, scd1_upsert, scd2_apply
from stratum.operators.facts import likely_in_batch, rows_in_batch
from stratum.operators.keys import assign_surrogate_keys, max_key
from stratum.operators.ranking import equal_groups, global_positions


def test_surrogate_keys_unique_dense_and_stable(spark):
    rows = [(f"id{i % 37}", i % 5) for i in range(300)] + [("dup", 1)] * 3
    df = spark.createDataFrame(rows, "k string, v int")
    existing = spark.createDataFrame([(10,), (42,)], "sk long")
    a = assign_surrogate_keys(df, "sk", ["k", "v"], start_after=max_key(existing, "sk"))
    keys = sorted(r.sk for r in a.collect())
    assert keys == list(range(43, 43 + len(rows)))
    b = assign_surrogate_keys(df.repartition(7).orderBy(F.rand(3)), "sk", ["k", "v"],
                              start_after=max_key(existing, "sk"))
    def pairs(d):
        return sorted((r.k, r.v, r.sk) for r in d.collect())
    assert pairs(a) == pairs(b)


def test_latest_per_key_takes_greatest_line(spark):
    df = spark.createDataFrame([("a", "f1", 1, "x"), ("a", "f1", 3, "y"), ("a", "f0", 9, "z"), ("b", "f1", 1, None)],
                               "k string, f string, n long, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["f", "n"]).collect()}
    assert got == {"a": "y", "b": None}


def test_scd1_overwrites_nulls_and_keeps_keys(spark):
    target = spark.createDataFrame([(1, "P1", 10.0), (5, "P2", 20.0)], "sk long, id string, price double")
    source = spark.createDataFrame([("P1", None), ("P3", 30.0)], "id string, price double")
    got = {r.id: (r.sk, r.price) for r in scd1_upsert(target, source, "id", "sk", ["price"]).collect()}
    assert got == {"P1": (1, None), "P2": (5, 20.0), "P3": (6, 30.0)}


def _dim(spark, rows):
    return spark.createDataFrame(rows, "customer_sk long, customer_id string, customer_name string, email string, "
                                       "city string, effective_start_date date, effective_end_date date, "
                                       "is_current boolean")


ATTRS = {"customer_id": "customer_id", "customer_name": "name", "email": "email", "city": "city"}


def test_scd2_same_day_second_change(spark):
    d0, d1 = dt.date(2024, 3, 1), dt.date(2024, 3, 16)
    dim = _dim(spark, [(1, "C1", "Ann", "a@x", "Pune", d0, None, True)])
    src = spark.createDataFrame([("C1", "Ann", "a@x", "Goa")], "customer_id string, name string, email string, city string")
    once = scd2_apply(dim, src, "customer_id", ["email", "city"], ATTRS, "customer_sk", d1)
    src2 = spark.createDataFrame([("C1", "Ann", "a@x", "Agra")], "customer_id string, name string, email string, city string")
    twice = scd2_apply(once, src2, "customer_id", ["email", "city"], ATTRS, "customer_sk", d1)
    rows = sorted(twice.collect(), key=lambda r: r.customer_sk)
    assert [(r.city, r.effective_start_date, r.effective_end_date, r.is_current) for r in rows] == [
        ("Pune", d0, d1 - dt.timedelta(1), False), ("Goa", d1, d1 - dt.timedelta(1), False), ("Agra", d1, None, True)]


def test_scd2_two_current_rows(spark):
    d0, d1 = dt.date(2024, 3, 1), dt.date(2024, 3, 16)
    dim = _dim(spark, [(1, "C1", "Ann", "a@x", "Pune", d0, None, True), (2, "C1", "Ann", "a@x", "Goa", d0, None, True)])
    src = spark.createDataFrame([("C1", "Ann", "a@x", "Goa")], "customer_id string, name string, email string, city string")
    rows = {r.customer_sk: r for r in scd2_apply(dim, src, "customer_id", ["email", "city"], ATTRS, "customer_sk",
                                                 d1).collect()}
    assert set(rows) == {1, 2}
    assert not rows[1].is_current and rows[2].is_current


def test_missing_keys_null_rule(spark):
    cand = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert sorted(r.k for r in missing_keys(cand, spark.createDataFrame([(1,)], "k long"), "k").collect()) == [2]
    assert missing_keys(cand, spark.createDataFrame([(1,), (None,)], "k long"), "k").count() == 0


def test_global_positions_and_groups_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"c{i:03d}", rng.choice([1, 1, 1, 2, 3, 7])) for i in range(97)]
    df = spark.createDataFrame(rows, "cid string, v long")
    n = len(rows)
    got = global_positions(df, [F.col("v").desc(), F.col("cid")], "p", partitions=5).withColumn(
        "g", equal_groups(F.col("p"), F.lit(n), 5))
    got = {r.cid: (r.p, r.g) for r in got.collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    sizes = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    expect, pos = {}, 0
    for g, size in enumerate(sizes, start=1):
        for _ in range(size):
            expect[order[pos][0]] = (pos + 1, g)
            pos += 1
    assert got == expect


def test_rows_of_other_keys_drop_out_before_the_join(spark):
    target = spark.range(20_000).select(F.when(F.col("id") > 0, F.format_string("O%d", "id")).alias("order_id"), "id")
    batch = spark.createDataFrame([("O5",), ("O5",), ("O19999",), ("O77777",), (None,)], "order_id string")
    likely = {r.id for r in likely_in_batch(target, batch, "order_id").collect()}
    assert {5, 19_999} <= likely and len(likely) < 50
    assert sorted(r.id for r in rows_in_batch(target, batch, "order_id").collect()) == [5, 19_999]


def test_a_batch_is_joined_after_other_rows_dropped_out(spark):
    target = spark.range(1000).select(F.format_string("O%d", "id").alias("order_id"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = rows_in_batch(target, target.where("id < 3"), "order_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")  # an operator's input stands below it
