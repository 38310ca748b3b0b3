import datetime as dt
import json

from stratum.functions.typing import is_bad, strict_date, strict_decimal_double, strict_long
from stratum.plans.staging import land_raw
from tables import SCHEMAS


def test_strict_date(spark):
    cases = [("2026-10-01", dt.date(2026, 10, 1)), ("2026-02-30", None), ("2026/10/03", None), ("2026-1-05", None),
             (" 2026-10-01", None), ("", None), (None, None), ("2024-02-29", dt.date(2024, 2, 29))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_strict_numbers(spark):
    cases = [(" 3", 3, 3.0), ("2.0", None, 2.0), ("-1", -1, -1.0), ("x", None, None), ("", None, None),
             (None, None, None), ("1,299.00", None, None), ("N/A", None, None), ("-5.00", None, -5.0),
             ("99999999999999999999", None, 1e20), ("1e3", None, None), (".5", None, None)]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "s string")
    got = df.select(strict_long("s").alias("l"), strict_decimal_double("s").alias("d")).collect()
    assert [(r.l, r.d) for r in got] == [(l, d) for _, l, d in cases]


def test_bad_values_exclude_missing(spark):
    df = spark.createDataFrame([("x",), ("",), (None,), ("4",)], "s string")
    assert [r[0] for r in df.select(is_bad("s", strict_long("s"))).collect()] == [True, False, False, False]


def test_raw_json_gives_back_every_value(spark):
    odd = ['a,b', 'say "hi"', "line\nbreak", "  outer  ", "Ünïcödé ✓", "", None, "x" * 5000]
    rows = [(dt.date(2026, 10, 1), "f.csv", i, v, v, v, v, v) for i, v in enumerate(odd)]
    lines = spark.createDataFrame(rows, SCHEMAS["customer_feed"])
    raw = land_raw(lines, "customers").orderBy("line_no").collect()
    for r, v in zip(raw, odd):
        obj = json.loads(r.raw_data)
        assert list(obj) == ["customer_id", "name", "email", "city", "signup_date"]
        assert all(obj[k] == v for k in obj)


def test_date_attributes(spark):
    from stratum.functions.calendar import date_attributes
    df = spark.createDataFrame([(dt.date(2026, 9, 28),)], "d date")
    r = df.select(*date_attributes("d")).first()
    assert (r.date_sk, r.day_of_week, r.month_name, r.quarter, r.year) == (20260928, "Mon", "Sep", 3, 2026)


def test_scalar_families(spark, data_dir):
    import os
    from stratum.plans import scalars
    folder = os.path.join(data_dir, "odd")
    assert scalars.fn_json(spark, folder).where("NOT round_trip_equal").count() == 0
    d = scalars.fn_date(spark, folder).where("full_date = DATE'2026-10-01'").first()
    assert d is None or (d.date_sk, d.day_of_week, d.month_name) == (20261001, "Thu", "Oct")
    ids = scalars.fn_string(spark, folder).where("formatted_id IS NOT NULL").collect()
    assert all(r.formatted_id == r.product_id for r in ids if len(r.product_id) == 5)


def test_append_with_defaults(spark, scratch):
    from pyspark.sql import types as T
    from stratum.sources.tables import append_with_defaults
    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("region", T.StringType()),
                           T.StructField("country", T.StringType())])
    path = f"{scratch}/loc"
    append_with_defaults(spark.createDataFrame([("Pune",)], "city string"), path, schema, {"country": "INDIA"})
    out = append_with_defaults(spark.createDataFrame([("Goa", "West")], "city string, region string"), path,
                               schema, {"country": "INDIA"})
    assert sorted(tuple(r) for r in out.collect()) == [("Goa", "West", "INDIA"), ("Pune", None, "INDIA")]
