"""Streaming jobs stopped and restarted part-way give the same result as their batch form."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stratum.streaming import orders
from tables import SCHEMAS

DAYS = [dt.date(2026, 10, 1), dt.date(2026, 10, 2), dt.date(2026, 10, 3)]


def _order_rows():
    # Made-up order lines: corrections on later days, a repeated line, odd amounts and dates.
    rows = []
    spec = {
        DAYS[0]: [("O1", "C1", "P1", "2026-10-01", "1", "10.00", "pending"),
                  ("O2", "C2", "P1", "2026-09-01", "2", "20.00", "completed"),
                  ("O3", "C1", "P2", "2026-02-30", "x", None, "completed")],
        DAYS[1]: [("O1", "C1", "P1", "2026-10-01", "1", "10.00", "completed"),
                  ("O4", "C3", "P2", "2026-10-02", " 3", "30.5", None)],
        DAYS[2]: [("O1", "C1", "P1", "2026-10-01", "1", "10.00", "cancelled"),
                  ("O5", "C3", "P2", "2025-01-01", "1", "5.00", "pending")],
    }
    for day, lines in spec.items():
        for i, line in enumerate(lines, start=1):
            rows.append((day, f"orders_{day:%Y%m%d}_000.csv", i, *line))
    rows.append(rows[-1])
    return rows


def _land(spark, rows, landing, days):
    df = spark.createDataFrame(rows, SCHEMAS["order_feed"])
    for day in days:
        df.where(F.col("feed_date") == F.lit(day)).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_orders_keep_their_state_on_disk(spark, tmp_path):
    _land(spark, _order_rows(), f"{tmp_path}/landing", DAYS)
    found = orders.stream_latest_orders(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/ck")
    assert found.count() == 5
    kinds = {path.suffix for path in (tmp_path / "ck/state/0/0").iterdir() if not path.name.startswith((".", "_"))}
    assert ".changelog" in kinds and ".delta" not in kinds


def test_status_totals_and_landing_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stratum-stream-")
    rows = _order_rows()
    landing = f"{root}/landing"
    _land(spark, rows, landing, DAYS[:1])
    orders.stream_status_totals(spark, landing, f"{root}/t", f"{root}/ck_t")
    orders.stream_land_orders(spark, landing, f"{root}/raw", f"{root}/ck_r")
    _land(spark, rows, landing, DAYS[1:])
    totals = orders.stream_status_totals(spark, landing, f"{root}/t", f"{root}/ck_t")
    raw = orders.stream_land_orders(spark, landing, f"{root}/raw", f"{root}/ck_r")
    assert raw.count() == len(rows)
    distinct = {(r[0], r[1], r[2]): r for r in rows}.values()
    expect = {}
    for r in distinct:
        key = (r[0], r[9])
        n, amt = expect.get(key, (0, 0.0))
        value = float(r[8].strip()) if r[8] and r[8].strip().replace(".", "", 1).isdigit() else 0.0
        expect[key] = (n + 1, round(amt + value, 2))
    assert {(r.feed_date, r.status): (r.lines, r.amount) for r in totals.collect()} == expect


def test_revenue_by_order_day_respects_lateness(spark):
    root = tempfile.mkdtemp(prefix="stratum-stream-")
    rows = _order_rows()
    landing = f"{root}/landing"
    _land(spark, rows, landing, DAYS)
    got = {r.order_date: (r.lines, r.amount) for r in
           orders.stream_revenue_by_order_day(spark, landing, f"{root}/o", f"{root}/ck", lateness_days=30,
                                              max_files_per_trigger=1).collect()}
    # O1 three times on 10-01 (the two later sends are re-sends, still within lateness), O4 on 10-02;
    # O2 is 30 days late (kept), O3 has no valid date, O5 is far too late.
    assert got == {dt.date(2026, 10, 1): (3, 30.0), dt.date(2026, 10, 2): (1, 30.5),
                   dt.date(2026, 9, 1): (1, 20.0)}
    assert os.path.isdir(f"{root}/ck")


def test_late_files_and_late_copies_count_once(spark):
    root = tempfile.mkdtemp(prefix="stratum-stream-")
    rows = _order_rows()
    landing = f"{root}/landing"
    _land(spark, rows, landing, DAYS[1:])
    orders.stream_status_totals(spark, landing, f"{root}/t", f"{root}/ck")
    _land(spark, rows, landing, DAYS[:1])
    orders.stream_status_totals(spark, landing, f"{root}/t", f"{root}/ck")
    _land(spark, rows, landing, DAYS)
    late = orders.stream_status_totals(spark, landing, f"{root}/t", f"{root}/ck")
    at_once = orders.stream_status_totals(spark, landing, f"{root}/t2", f"{root}/ck2")
    assert sorted(late.collect(), key=str) == sorted(at_once.collect(), key=str)
    distinct = {(r[0], r[1], r[2]) for r in rows}
    assert sum(r.lines for r in late.collect()) == len(distinct)
