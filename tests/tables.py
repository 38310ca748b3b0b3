"""Small table sets built by tests, written as a folder of <name>.parquet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from stratum.plans.retail import WAREHOUSE_SCHEMAS

S, L, D = T.StringType(), T.LongType(), T.DateType()


def schema(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


FEED_LINE = [("feed_date", D), ("source_file", S), ("line_no", L)]
SCHEMAS = {
    "customer_feed": schema(*FEED_LINE, ("customer_id", S), ("name", S), ("email", S), ("city", S),
                            ("signup_date", S)),
    "product_feed": schema(*FEED_LINE, ("product_id", S), ("product_name", S), ("category", S), ("price", S)),
    "order_feed": schema(*FEED_LINE, ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", S),
                         ("quantity", S), ("amount", S), ("status", S)),
    **WAREHOUSE_SCHEMAS,
}


def write_tables(spark, folder: str, rows: dict[str, list]) -> str:
    """Write every known table (empty unless rows are given) to folder/<name>.parquet."""
    for name, sch in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), sch).write.parquet(f"{folder}/{name}.parquet")
    return folder


def csv_lines(day: dt.date, prefix: str, text: str, null="NULL") -> list[tuple]:
    """Feed lines of one file from comma-separated text (no quoting); the word NULL is a missing field."""
    out = []
    stamp = day.strftime("%Y%m%d")
    source = f"{prefix}_{stamp}_000.csv" if prefix != "products" else f"{prefix}_{stamp}.csv"
    for i, line in enumerate(text.strip().splitlines()[1:], start=1):
        fields = [None if f == null else f for f in line.split(",")]
        out.append((day, source, i, *fields))
    return out
