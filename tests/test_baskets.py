"""Product pairs and recommendations on small baskets made up for the tests."""

import collections
import itertools
import random

from stratum.plans import baskets as plans
from stratum.plans.baskets import pair_counts, recommend, top_pairs


def test_top_pairs_equal_counting_every_pair(spark):
    rng = random.Random(4)
    products = [f"P{i:02}" for i in range(40)]
    baskets = [set(rng.choices(products, weights=[1 / (i + 1) for i in range(40)], k=rng.randint(1, 9))) for _ in range(300)]
    baskets.append(set(products))  # one basket with the whole catalogue
    counts = collections.Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    best = sorted(((-n, *pair) for pair, n in counts.items()))
    rows = spark.createDataFrame([(i, p) for i, b in enumerate(baskets) for p in b], "basket int, product string")
    for k in (1, 25, 5000):
        assert [(-r["baskets"], r["product_a"], r["product_b"]) for r in top_pairs(rows, k).collect()] == best[:k]
    assert top_pairs(rows.limit(0)).count() == 0


def test_many_pairs_are_counted_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(plans, "TASK_PAIRS", 100)
    rows = spark.range(1000).selectExpr("id div 10 AS basket", "id % 10 AS product")  # 100 baskets of 45 pairs
    counted = pair_counts(rows)
    assert {r["baskets"] for r in counted.collect()} == {100} and counted.count() == 45
    assert "hashpartitioning(basket#" in (plan := counted._jdf.queryExecution().toString()) and ", 45)" in plan


def test_recommendations_leave_out_what_was_bought(spark):
    catalogue = [(f"P{i}", None if i == 7 else "ab"[i % 2]) for i in range(8)]
    bought = {"all": range(8), "most": range(7), "even": [0, 2], "odd": [1], "first": [0]}
    rows = spark.createDataFrame([(c, f"P{i}") for c, found in bought.items() for i in found], "customer_id string, product_id string")
    got = collections.defaultdict(list)
    for r in recommend(rows, spark.createDataFrame(catalogue, "product_id string, category string"), 3).orderBy("customer_id", "rank").collect():
        got[r["customer_id"]].append((r["rank"], r["product_id"], r["score"]))
    assert {c: len(found) for c, found in got.items()} == {"most": 1, "even": 3, "odd": 3, "first": 3}
    for customer, found in got.items():
        assert [rank for rank, *_ in found] == list(range(1, len(found) + 1))
        assert not {p for _, p, _ in found} & {f"P{i}" for i in bought[customer]}
        assert [s for *_, s in found] == sorted((s for *_, s in found), reverse=True)
    assert got["first"][0][1] == "P2"  # the same category, and most bought there


def test_no_task_ranks_the_whole_catalogue(spark):
    bought = spark.createDataFrame([("C1", "P1")], "customer_id string, product_id string")
    catalogue = spark.createDataFrame([("P1", "a"), ("P2", "a")], "product_id string, category string")
    plan = recommend(bought, catalogue)._jdf.queryExecution().toString()
    assert "windowspecdefinition(buyers" not in plan
