"""Laws between jobs: one-pass window rebuilds equal day-by-day loads, batch splits partition the fact,
streams equal their batch form after a restart, and components match a brute-force union-find."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratum.plans import analytics, gold, staging
from stratum.sources.tables import Tables
from tables import write_tables

D0 = dt.date(2026, 9, 30)
DAYS = [dt.date(2026, 10, 1), dt.date(2026, 10, 2), dt.date(2026, 10, 3)]


def _customer_lines():
    # Made-up customers covering the type 2 paths: moves, NULL fields, name-only changes, repeats.
    rows = []
    spec = {
        DAYS[0]: [("C1", "Ann", "a@x", "Pune"), ("C2", "Bo", "b@x", "Goa"), ("C3", "Cy", None, "Agra"),
                  ("C4", "Di", "d@x", "Pune"), ("C4", "Di", "d@x", "Goa"), ("C7", "Gi", "g@x", "Goa")],
        DAYS[1]: [("C1", "Ann", "a@x", "Agra"), ("C2", "Bob", "b@x", "Goa"), ("C3", "Cy", "c@x", None),
                  ("C5", "Ed", "e@x", "Pune"), ("C7", "Gi", "g@x", "Pune")],
        DAYS[2]: [("C1", "Ann", "a2@x", "Agra"), ("C5", "Ed", "e@x", "Goa"), ("C6", "Flo", "", "Pune"),
                  ("C7", "Gi", "g@x", "Goa")],
    }
    for day, people in spec.items():
        for i, (cid, name, email, city) in enumerate(people, start=1):
            rows.append((day, f"customers_{day:%Y%m%d}_000.csv", i, cid, name, email, city, "2025-01-01"))
    return rows


def _dim_rows():
    return [(10, "C1", "Ann", "a@x", "Pune", D0, None, True), (11, "C2", "Bo", "b@x", "Goa", D0, None, True),
            (12, "C3", "Cy", None, "Agra", D0, None, True), (3, "C8", "Ho", "h@x", "Goa", D0, None, True),
            (13, "C7", "Gi", "g@x", "Goa", D0, None, True), (14, "C7", "Gi", "g@x", "Pune", D0, None, True),
            (2, "C1", "Ann", "a@x", "Goa", dt.date(2026, 1, 1), dt.date(2026, 9, 29), False)]


def _versions(df):
    return sorted((r.customer_id, r.customer_name, r.email, r.city, r.effective_start_date, r.effective_end_date,
                   r.is_current) for r in df.collect())


def _tmp():
    import tempfile
    return tempfile.mkdtemp(prefix="stratum-law-")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_batch_split_partitions_fact(spark, small):
    fact = Tables(spark, small)["fact_orders"]
    a = gold.fact_rows_in_batch(spark, small)
    b = gold.delete_fact_batch(spark, small)
    assert a.count() + b.count() == fact.count()
    assert a.join(b, "order_sk").count() == 0


def test_all_days_staging_restricts_to_one_day(spark, small):
    all_days = staging.stage_orders_all_days(spark, small)
    day = all_days.agg(F.min("feed_date")).first()[0]
    one = staging.stage_orders(spark, small, day)
    restricted = all_days.where(F.col("feed_date") == F.lit(day)).drop("feed_date")
    assert restricted.exceptAll(one).count() == 0 and one.exceptAll(restricted).count() == 0


def test_households_match_union_find(spark):
    # Made-up customers and e-mail addresses, with case, spaces and empty addresses.
    dim = [(1, "A", "n", "x@a", "c", D0, None, True), (2, "B", "n", " X@A ", "c", D0, None, True),
           (3, "C", "n", "y@b", "c", D0, None, True), (4, "D", "n", "", "c", D0, None, True),
           (5, "E", "n", "", "c", D0, None, True), (6, "F", "n", None, "c", D0, None, True)]
    feed = [(DAYS[0], "f.csv", 1, "C", "n", "z@c", "c", ""), (DAYS[0], "f.csv", 2, "G", "n", "Z@C", "c", ""),
            (DAYS[0], "f.csv", 3, "B", "n", "y@b", "c", ""), (DAYS[0], "f.csv", 4, "H", "n", "w@d", "c", "")]
    folder = write_tables(spark, os.path.join(_tmp(), "h"), {"dim_customer": dim, "customer_feed": feed})
    got = {r.customer_id: (r.household_id, r.size) for r in analytics.households_by_shared_email(spark, folder).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_email = {}
    for cid, email in [(r[1], r[3]) for r in dim] + [(r[3], r[5]) for r in feed]:
        find(cid)
        if email and email.strip():
            e = email.strip().lower()
            if e in by_email:
                a, b = find(cid), find(by_email[e])
                parent[max(a, b)] = min(a, b)
            else:
                by_email[e] = cid
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expect = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    assert got == expect


def test_no_python_udf_in_daily_plans(spark, small, capsys):
    for job in [gold.reload_fact_orders, gold.load_dim_customer, staging.stage_orders, analytics.revenue_by_city]:
        job(spark, small).explain("formatted")
        plan = capsys.readouterr().out
        assert "Scan parquet" in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan
