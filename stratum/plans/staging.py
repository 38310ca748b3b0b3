"""Raw landing and typed staging of the three daily feeds.

Raw: each delivered line becomes one JSON object whose keys are the feed's CSV
header and whose values are the field texts unchanged, tagged with its file and
line. Staged: the raw records typed by strict rules (see stratum.functions.typing);
values that fail their type become NULL and are listed in a quarantine table
with their file, line and column. Only the order feed is deduplicated, on the
whole typed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.records import pack_json, unpack_json
from stratum.functions.typing import is_bad, strict_date, strict_decimal_double, strict_long
from stratum.plans.retail import FEED_COLUMNS, FEED_TABLES, as_date, feed_lines, first_feed_day, open_warehouse
from stratum.plans.sql_rules import SQL_DATE, SQL_DOUBLE, SQL_FIRST_DAY, staged_orders_sql, typed_orders_sql
from stratum.sources.store import Warehouse
from stratum.sources.tables import Tables

STAGED_CUSTOMER_COLUMNS = ["customer_id", "name", "email", "city", "signup_date"]
STAGED_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price"]
STAGED_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "amount", "status"]
QUARANTINE_COLUMNS = ["feed_date", "source_file", "line_no", "column_name", "value"]

# Typing rule of each non-text field, per feed.
FIELD_TYPES = {
    "customers": {"signup_date": strict_date},
    "products": {"price": strict_decimal_double},
    "orders": {"order_date": strict_date, "quantity": strict_long, "amount": strict_decimal_double},
}


def land_raw(lines: DataFrame, feed: str) -> DataFrame:
    """Raw records of delivered lines: feed_date, source_file, line_no, raw_data (JSON text)."""
    return lines.select("feed_date", "source_file", "line_no", pack_json(FEED_COLUMNS[feed]).alias("raw_data"))


def _fields(raw: DataFrame, feed: str) -> DataFrame:
    cols = FEED_COLUMNS[feed]
    return raw.select("feed_date", "source_file", "line_no",
                      unpack_json("raw_data", cols).alias("_r")).select(
        "feed_date", "source_file", "line_no", *[F.col(f"_r.{c}").alias(c) for c in cols])


def typed_fields(fields: DataFrame, feed: str) -> DataFrame:
    """Apply the feed's typing rules to text fields; other columns pass unchanged."""
    rules = FIELD_TYPES[feed]
    return fields.select(*[rules[c](c).alias(c) if c in rules else F.col(c) for c in fields.columns])


def quarantine_rows(fields: DataFrame, feed: str) -> DataFrame:
    """One row per delivered line and field whose non-empty text failed its type."""
    rules = FIELD_TYPES[feed]
    failures = F.filter(
        F.array(*[F.when(is_bad(c, rule(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                  for c, rule in rules.items()]),
        lambda x: x.isNotNull())
    return (fields.select("feed_date", "source_file", "line_no", F.explode(failures).alias("_f"))
            .select("feed_date", "source_file", "line_no", "_f.column_name", "_f.value"))


def type_customers(raw: DataFrame) -> DataFrame:
    """Staged customers with line lineage: every line whose customer_id is present ('' included)."""
    typed = typed_fields(_fields(raw, "customers"), "customers")
    return typed.where(F.col("customer_id").isNotNull())


def type_products(raw: DataFrame) -> DataFrame:
    """Staged products with line lineage: every line, no filter."""
    return typed_fields(_fields(raw, "products"), "products")


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines with lineage, before deduplication."""
    return typed_fields(_fields(raw, "orders"), "orders")


def dedup_orders(typed_lines: DataFrame, per_day: bool = False) -> DataFrame:
    """One row per distinct typed order row (NULL equals NULL); per feed day when asked."""
    cols = (["feed_date"] if per_day else []) + STAGED_ORDER_COLUMNS
    return typed_lines.select(*cols).distinct()


def type_feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Typed lines straight from a feed table, for jobs that need no raw layer.

    Equal to typing the raw records of the same lines: packing to JSON and
    reading the keys back gives every text unchanged.
    """
    return typed_fields(lines.select("feed_date", "source_file", "line_no", *FEED_COLUMNS[feed]), feed)


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    return quarantine_rows(_fields(raw, feed), feed)


class FeedDay:
    """One feed day's raw and staged tables as lazy plans over the delivered lines."""

    def __init__(self, tables: Tables | Warehouse, day=None):
        self.tables = tables
        self.day = as_date(day) or first_feed_day(tables["order_feed"])

    def lines(self, feed: str) -> DataFrame:
        return feed_lines(self.tables[FEED_TABLES[feed]], self.day)

    def raw(self, feed: str) -> DataFrame:
        return land_raw(self.lines(feed), feed)

    def customers(self) -> DataFrame:
        return type_customers(self.raw("customers"))

    def products(self) -> DataFrame:
        return type_products(self.raw("products"))

    def orders(self) -> DataFrame:
        return dedup_orders(type_order_lines(self.raw("orders")))


class MissingFeedError(RuntimeError):
    """A feed has no file for the requested day."""


def require_files(lines: DataFrame, feed: str, day) -> None:
    """Fail when the day's lines of a feed come from no file at all."""
    if lines.select("source_file").limit(1).count() == 0:
        raise MissingFeedError(f"no {feed} feed file for {day}")


def land_feed_raw(spark: SparkSession, source_dir: str, feed: str = "orders", feed_day=None,
                  root: str | None = None) -> DataFrame:
    """Replace the raw table of one feed by the records of one day (default: the first feed day) and read it back.

    Fails before any write if the day has no file.
    """
    warehouse = open_warehouse(spark, source_dir, root)
    day = FeedDay(warehouse, feed_day)
    require_files(day.lines(feed), feed, day.day)
    warehouse.replace({f"raw_{feed}": day.raw(feed)}, day.day)
    return warehouse[f"raw_{feed}"].select("source_file", "line_no", "raw_data")


def bronze_ingest(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    """Raw records of all three feeds for one day, tagged with the feed name; fails if a feed has no file."""
    day = FeedDay(Tables(spark, source_dir), feed_day)
    for feed in FEED_COLUMNS:
        require_files(day.lines(feed), feed, day.day)
    parts = [day.raw(f).select(F.lit(f).alias("feed"), "source_file", "line_no", "raw_data") for f in FEED_COLUMNS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _stage(spark: SparkSession, source_dir: str, feed: str, feed_day, root: str | None) -> DataFrame:
    """Replace a feed's staged table and its quarantine by those of one day; the staged table read back."""
    warehouse = open_warehouse(spark, source_dir, root)
    day = FeedDay(warehouse, feed_day)
    warehouse.replace({f"stg_{feed}": getattr(day, feed)(), f"quarantine_{feed}": quarantine(day.raw(feed), feed)}, day.day)
    return warehouse[f"stg_{feed}"]


def stage_customers(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "customers", feed_day, root).select(*STAGED_CUSTOMER_COLUMNS)


def stage_products(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "products", feed_day, root).select(*STAGED_PRODUCT_COLUMNS)


def stage_orders(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _stage(spark, source_dir, "orders", feed_day, root).select(*STAGED_ORDER_COLUMNS)


def stage_orders_all_days(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Typed, deduplicated orders of every feed day in one job (rows of different days never merge).

    Staged rows and the quarantine of failing values are written by feed_date; the staged rows are read back.
    """
    warehouse = open_warehouse(spark, source_dir, root)
    lines = warehouse["order_feed"]
    fields = lines.select("feed_date", "source_file", "line_no", *FEED_COLUMNS["orders"])
    warehouse.replace({"stg_orders_by_day": dedup_orders(type_feed_lines(lines, "orders"), per_day=True),
                       "quarantine_orders_by_day": quarantine_rows(fields, "orders")}, partition_by="feed_date")
    return warehouse["stg_orders_by_day"].select("feed_date", *STAGED_ORDER_COLUMNS)


def feed_csv_roundtrip(spark: SparkSession, source_dir: str, feed_day=None, out_dir: str | None = None) -> DataFrame:
    """Write one day's customer feed lines as headered CSV, replacing those of an earlier run in out_dir,
    and read them back as text rows."""
    from stratum.session import new_work_dir
    from stratum.sources.csv_files import read_csv, write_csv
    cols = FEED_COLUMNS["customers"]
    path = out_dir or f"{new_work_dir(spark, 'csv')}/customers"
    write_csv(FeedDay(Tables(spark, source_dir), feed_day).lines("customers"), path, cols, mode="overwrite")
    return read_csv(spark, path, cols)


# Reference SQL (DuckDB) for the first feed day's staged tables and the all-days backfill.
STAGE_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, city, {SQL_DATE.format(c='signup_date')} AS signup_date
FROM customer_feed WHERE feed_date = {SQL_FIRST_DAY} AND customer_id IS NOT NULL
"""
STAGE_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, {SQL_DOUBLE.format(c='price')} AS price
FROM product_feed WHERE feed_date = {SQL_FIRST_DAY}
"""
STAGE_ORDERS_SQL = staged_orders_sql()
STAGE_ORDERS_ALL_DAYS_SQL = f"""
SELECT DISTINCT feed_date, order_id, customer_id, product_id, order_date, quantity, amount, status
FROM ({typed_orders_sql()})
"""
