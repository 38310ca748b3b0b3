"""Generated feeds: independent of partitioning, in their domains, and the acceptance counts of one run."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.plans import generate

DAY = dt.date(2026, 10, 1)
CITIES = ["Velnagar", "Sorath", "Koyalpet"]
CATEGORIES = ["Audio", "Garden"]


def test_generation_does_not_depend_on_partitions(spark):
    a = generate.customers(spark, 200, CITIES, seed=3).collect()
    b = generate.customers(spark, 200, CITIES, seed=3).repartition(7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_domains(spark):
    c = generate.customers(spark, 300, CITIES, seed=5)
    p = generate.products(spark, 50, CATEGORIES, seed=5)
    o = generate.orders(spark, c, p, 1000, seed=5)
    assert {r.city for r in c.select("city").distinct().collect()} <= set(CITIES)
    dates = c.select(F.min(F.col("signup_date").cast("date")), F.max(F.col("signup_date").cast("date"))).first()
    assert dates[0] >= DAY - dt.timedelta(730) and dates[1] <= DAY
    prices = [float(r.price) for r in p.collect()]
    assert min(prices) >= 99.0 and max(prices) <= 9999.0
    assert p.agg(F.min("product_id"), F.max("product_id")).first() == ("P0001", "P0050")
    joined = o.join(p.select("product_id", F.col("price").cast("double").alias("pr")), "product_id").collect()
    assert len(joined) == 1000
    assert all(abs(float(r.amount) - round(r.pr * int(r.quantity), 2)) < 0.005 for r in joined)
    assert {r.status for r in o.select("status").distinct().collect()} <= set(generate.STATUSES)
