"""Erased details are gone from every stored file. The customers are made up for the test."""

import datetime as dt

from shop_days import open_shop
from stratum.plans import erasure, staging
from tables import write_tables

OLD, NEW = dt.date(2026, 1, 5), dt.date(2026, 9, 1)


def test_no_stored_file_holds_erased_details(spark, tmp_path):
    line = (NEW, "c.csv")
    folder = write_tables(spark, str(tmp_path / "given"), {
        "customer_feed": [(*line, 1, "C1", "Gone Person", "gone@x.in", "Pune", "x"), (*line, 2, "C2", "Here", "here@x.in", "Pune", "x")],
        "order_feed": [(NEW, "o.csv", 1, "O1", "C1", "P1", "2026-01-01", "1", "1.00", "completed")],
        "dim_customer": [(1, "C1", "Gone Person", "gone@x.in", "Pune", OLD, OLD, False), (2, "C1", "Gone Person", None, "Pune", OLD, None, True),
                         (3, "C2", "Here", "here@x.in", "Pune", OLD, None, True)],
        "dim_date": [(20260901, NEW, "Tue", "Sep", 3, 2026)],
        "fact_orders": [(1, "O1", 3, 1, 20260901, 1, 1, 1.0, "completed")]})
    root = str(tmp_path / "warehouse")
    staging.land_feed_raw(spark, folder, "customers", root=root)
    staging.stage_customers(spark, folder, root=root)
    warehouse = open_shop(spark, root, folder)
    inactive = erasure.inactive_customers(warehouse["dim_customer"], warehouse["fact_orders"], warehouse["dim_date"], dt.date(2026, 7, 1))
    assert [r[0] for r in inactive.collect()] == ["C1"]
    older = erasure.erase_customers(warehouse, inactive)
    assert len(older) == 2  # the raw and staged tables written before by others
    older += erasure.erase_customers(warehouse, inactive)  # again: nothing changes, nothing of this object is left over
    assert len(set(older)) == 2
    rows = {name: warehouse[name].orderBy("line_no" if name != "dim_customer" else "customer_sk").collect()
            for name in ("dim_customer", "stg_customers", "raw_customers")}
    assert [(r["customer_name"], r["email"], r["city"]) for r in rows["dim_customer"]] == [
        (None, None, "Pune"), (None, None, "Pune"), ("Here", "here@x.in", "Pune")]
    assert [(r["name"], r["email"]) for r in rows["stg_customers"]] == [(None, None), ("Here", "here@x.in")]
    current = [p for name in rows for path in warehouse.parts(name).values() for p in spark.read.parquet(path).collect()]
    assert current and not any("Gone" in str(row) or "gone@" in str(row) for row in current)
    assert len(list((tmp_path / "warehouse" / "dim_customer" / "all").iterdir())) == 1
