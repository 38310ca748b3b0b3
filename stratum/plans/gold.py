"""Star schema maintenance for one feed day: the four dimensions, then the fact.

Each load is a function of DataFrames returning the whole new table. The day's
staged rows are small next to the warehouse tables, so every join has the
day's batch (or a per-customer table derived from it) on its build side;
adaptive execution broadcasts it when its measured size allows and otherwise
falls back to a shuffle join with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.calendar import date_attributes, date_key
from stratum.operators.dimensions import (
    current_versions, detect_changes, insert_missing, latest_per_key, missing_keys, scd1_upsert, scd2_apply,
)
from stratum.operators.facts import delete_by_keys, rows_in_batch
from stratum.operators.keys import assign_surrogate_keys, max_key
from stratum.plans.retail import (
    DEFAULT_COUNTRY, DIM_DATE_COLUMNS, FACT_COLUMNS, TRACKED_CUSTOMER_COLUMNS, open_warehouse,
)
from stratum.plans.sql_rules import SQL_FIRST_DAY, staged_customers_sql, staged_orders_sql
from stratum.plans.staging import FeedDay
from stratum.session import new_work_dir, run_concurrently
from stratum.sources.store import Warehouse
from stratum.sources.tables import Tables

LINEAGE = ["source_file", "line_no"]


# ---------------------------------------------------------------- dimensions

def product_source(staged_products: DataFrame) -> DataFrame:
    """One staged row per product_id: the line with the greatest (source_file, line_no)."""
    rows = staged_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category", "price", *LINEAGE)
    return latest_per_key(rows, ["product_id"], LINEAGE).drop(*LINEAGE)


def customer_source(staged_customers: DataFrame) -> DataFrame:
    """One staged row per customer_id: the line with the greatest (source_file, line_no)."""
    rows = staged_customers.select("customer_id", "name", "email", "city", "signup_date", *LINEAGE)
    return latest_per_key(rows, ["customer_id"], LINEAGE).drop(*LINEAGE)


def load_dim_product_rows(dim_product: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Type 1 upsert of the day's products."""
    return scd1_upsert(dim_product, product_source(staged_products), "product_id", "product_sk",
                       ["product_name", "category", "price"])


def load_dim_customer_rows(dim_customer: DataFrame, staged_customers: DataFrame, run_date) -> DataFrame:
    """Type 2 update of the customers: e-mail and city changes open new versions."""
    return scd2_apply(dim_customer, customer_source(staged_customers), "customer_id", TRACKED_CUSTOMER_COLUMNS,
                      {"customer_id": "customer_id", "customer_name": "name", "email": "email", "city": "city"},
                      "customer_sk", run_date)


def load_dim_location_rows(dim_location: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Add each new staged city (exact text) with region NULL and the default country."""
    return insert_missing(dim_location, staged_customers.select("city"), "city", "location_sk",
                          {"country": F.lit(DEFAULT_COUNTRY)})


def missing_date_rows(dim_date: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Distinct staged order dates whose key is NOT IN the dimension (order_date, date_sk)."""
    dates = (staged_orders.select("order_date").where(F.col("order_date").isNotNull()).distinct()
             .withColumn("date_sk", date_key("order_date")))
    return missing_keys(dates, dim_date, "date_sk")


def load_dim_date_rows(dim_date: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Add a calendar row for every new order date; only dates that occur."""
    added = missing_date_rows(dim_date, staged_orders).select(*date_attributes("order_date"))
    return dim_date.unionByName(added.select(*DIM_DATE_COLUMNS))


# ---------------------------------------------------------------- fact

def customer_keys(dim_customer: DataFrame, staged_customers: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per customer_id, its (customer_sk, location_sk) combinations for this batch.

    Current version x staged rows with a city x location of that city; repeats
    multiply, as the fact load defines. This is a per-customer table, much
    smaller than the orders that join to it.
    """
    current = current_versions(dim_customer).select("customer_id", "customer_sk")
    staged = staged_customers.where(F.col("city").isNotNull()).select("customer_id", "city")
    return (current.join(staged, "customer_id")
            .join(dim_location.select("city", "location_sk"), "city")
            .select("customer_id", "customer_sk", "location_sk"))


def resolve_keys(staged_orders: DataFrame, staged_customers: DataFrame, dim_customer: DataFrame,
                 dim_product: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Staged orders with their surrogate keys, as the fact load inserts them (without order_sk)."""
    orders = staged_orders.where(F.col("order_date").isNotNull())
    return (orders.join(customer_keys(dim_customer, staged_customers, dim_location), "customer_id")
            .join(dim_product.select("product_id", "product_sk"), "product_id")
            .select("order_id", "customer_sk", "product_sk", date_key("order_date").alias("date_sk"),
                    "location_sk", "quantity", F.col("amount").alias("total_amount"), "status"))


def new_fact_rows(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """The resolved orders as fact rows with new order keys.

    New keys start above the largest key of the fact before the delete, so a
    reloaded order never reuses a key. Orders without an order id are not
    inserted: no later run could ever delete them, so every rerun would add
    them again, and the fact holds no NULL order id.
    """
    return assign_surrogate_keys(resolved.where(F.col("order_id").isNotNull()), "order_sk", FACT_COLUMNS[1:],
                                 start_after=max_key(fact, "order_sk")).select(*FACT_COLUMNS)


def reload_fact_rows(fact: DataFrame, staged_orders: DataFrame, resolved: DataFrame) -> DataFrame:
    """Delete the batch's order ids from the fact, then insert the resolved rows with new order keys."""
    kept = delete_by_keys(fact, staged_orders, "order_id").select(*FACT_COLUMNS)
    return kept.unionByName(new_fact_rows(fact, resolved))


def fact_changes(fact: DataFrame, staged_orders: DataFrame, resolved: DataFrame) -> DataFrame:
    """The rows that such a reload deletes (change -1) and inserts (change 1)."""
    deleted = rows_in_batch(fact, staged_orders, "order_id").select(*FACT_COLUMNS)
    return deleted.withColumn("change", F.lit(-1)).unionByName(new_fact_rows(fact, resolved).withColumn("change", F.lit(1)))


def drop_reasons(staged_orders: DataFrame, staged_customers: DataFrame, dim_customer: DataFrame,
                 dim_product: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Staged orders that yield no fact row, with the first failing check.

    Checks are taken from per-customer and per-product flag tables, so each
    order row joins to at most one flag row per table and is never multiplied.
    """
    products = dim_product.select("product_id").distinct().withColumn("_product", F.lit(True))
    current = (current_versions(dim_customer).select("customer_id").distinct()
               .withColumn("_current", F.lit(True)))
    located = staged_customers.select("customer_id", "city").join(
        dim_location.select("city", F.lit(True).alias("_loc")), "city", "left")
    batch = located.groupBy("customer_id").agg(
        F.lit(True).alias("_in_batch"),
        F.max(F.col("city").isNotNull()).alias("_has_city"),
        F.max(F.coalesce(F.col("_loc"), F.lit(False))).alias("_has_location"))
    flagged = (staged_orders.join(products, "product_id", "left")
               .join(current, "customer_id", "left")
               .join(batch, "customer_id", "left"))
    reason = (F.when(F.col("order_date").isNull(), "no_order_date")
              .when(F.col("_product").isNull(), "unknown_product")
              .when(F.col("_current").isNull(), "no_current_customer")
              .when(F.col("_in_batch").isNull(), "customer_not_in_batch")
              .when(~F.col("_has_city"), "no_city")
              .when(~F.col("_has_location"), "unknown_location")
              .when(F.col("order_id").isNull(), "no_order_id"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "customer_id", "product_id", "reason"))


# ---------------------------------------------------------------- one day, in memory

class GoldDay:
    """The gold loads of one feed day as lazy plans over the given state (nothing written)."""

    def __init__(self, tables: Tables | Warehouse, day=None):
        self.tables = tables
        self.feed = FeedDay(tables, day)
        self.day = self.feed.day
        self._staged = {}

    def staged(self, name: str) -> DataFrame:
        if name not in self._staged:
            self._staged[name] = getattr(self.feed, name)()
        return self._staged[name]

    def dim_product(self) -> DataFrame:
        return load_dim_product_rows(self.tables["dim_product"], self.staged("products"))

    def dim_customer(self) -> DataFrame:
        return load_dim_customer_rows(self.tables["dim_customer"], self.staged("customers"), self.day)

    def dim_location(self) -> DataFrame:
        return load_dim_location_rows(self.tables["dim_location"], self.staged("customers"))

    def dim_date(self) -> DataFrame:
        return load_dim_date_rows(self.tables["dim_date"], self.staged("orders"))


# ---------------------------------------------------------------- jobs over a folder of tables

def _load_dimension(spark: SparkSession, source_dir: str, name: str, feed_day, root: str | None) -> DataFrame:
    """Write the dimension after one day's load as its new version and read it back; a failed run leaves the old one."""
    warehouse = open_warehouse(spark, source_dir, root)
    day = GoldDay(warehouse, feed_day)
    warehouse.replace({name: getattr(day, name)()}, day.day)
    return warehouse[name]


def load_dim_product(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_product", feed_day, root)


def load_dim_customer(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_customer", feed_day, root)


def load_dim_location(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_location", feed_day, root)


def load_dim_date(spark: SparkSession, source_dir: str, feed_day=None, root: str | None = None) -> DataFrame:
    return _load_dimension(spark, source_dir, "dim_date", feed_day, root)


def detect_customer_changes(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    """Current customer versions whose staged e-mail or city differs (one row per pair)."""
    day = FeedDay(Tables(spark, source_dir), feed_day)
    pairs = detect_changes(day.tables["dim_customer"], day.customers(), "customer_id", TRACKED_CUSTOMER_COLUMNS)
    return pairs.select("customer_sk", "customer_id", F.col("email").alias("old_email"), "new_email",
                        F.col("city").alias("old_city"), "new_city")


def current_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_versions(Tables(spark, source_dir)["dim_customer"])


def new_customer_keys(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    """Distinct staged customer ids without a current version."""
    day = FeedDay(Tables(spark, source_dir), feed_day)
    current = current_versions(day.tables["dim_customer"]).select("customer_id")
    return day.customers().select("customer_id").distinct().join(current, "customer_id", "left_anti")


def assign_customer_keys(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    """New customer ids of the day with keys above every key in the dimension."""
    dim = Tables(spark, source_dir)["dim_customer"]
    fresh = new_customer_keys(spark, source_dir, feed_day)
    return assign_surrogate_keys(fresh, "customer_sk", ["customer_id"], start_after=max_key(dim, "customer_sk"))


def missing_order_dates(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    day = FeedDay(Tables(spark, source_dir), feed_day)
    return missing_date_rows(day.tables["dim_date"], day.orders()).select("order_date", "date_sk")


def fact_rows_in_batch(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    day = FeedDay(Tables(spark, source_dir), feed_day)
    return rows_in_batch(day.tables["fact_orders"], day.lines("orders"), "order_id").select(*FACT_COLUMNS)


def delete_fact_batch(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    day = FeedDay(Tables(spark, source_dir), feed_day)
    return delete_by_keys(day.tables["fact_orders"], day.lines("orders"), "order_id").select(*FACT_COLUMNS)


def resolve_order_keys(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    """Staged orders with surrogate keys against the dimensions as given."""
    day = FeedDay(Tables(spark, source_dir), feed_day)
    t = day.tables
    return resolve_keys(day.orders(), day.customers(), t["dim_customer"], t["dim_product"], t["dim_location"])


def dropped_order_report(spark: SparkSession, source_dir: str, feed_day=None) -> DataFrame:
    """Staged orders the fact load drops, against the dimensions after the day's loads."""
    g = GoldDay(Tables(spark, source_dir), feed_day)
    return drop_reasons(g.staged("orders"), g.staged("customers"), g.dim_customer(), g.dim_product(),
                        g.dim_location())


def reload_fact_orders(spark: SparkSession, source_dir: str, feed_day=None, work_dir: str | None = None) -> DataFrame:
    """The whole new fact after the day's reload, against the dimensions after the day's loads.

    Written to a fresh folder (the dimensions beside it) and read back.
    """
    return gold_build(spark, source_dir, feed_day, work_dir)


def gold_build(spark: SparkSession, source_dir: str, feed_day=None, work_dir: str | None = None) -> DataFrame:
    """Write the four new dimensions, then the fact reloaded against the written dimensions.

    The day's staged tables are written once first, the four dimension loads
    (independent of each other) run as concurrent jobs, and the fact reads
    the dimensions just written. The previous tables are never touched; the
    new ones go to a fresh folder. Returns the new fact read back.
    """
    tables = Tables(spark, source_dir)
    feed = FeedDay(tables, feed_day)
    out = work_dir or new_work_dir(spark, "gold")

    def write(name, plan_fn):
        def step():
            plan_fn().write.mode("errorifexists").parquet(f"{out}/{name}")
            return spark.read.parquet(f"{out}/{name}")
        return step
    staged = run_concurrently({"customers": write("stg_customers", feed.customers),
                               "products": write("stg_products", feed.products),
                               "orders": write("stg_orders", feed.orders)})
    dims = run_concurrently({
        "dim_product": write("dim_product", lambda: load_dim_product_rows(tables["dim_product"], staged["products"])),
        "dim_customer": write("dim_customer", lambda: load_dim_customer_rows(tables["dim_customer"],
                                                                             staged["customers"], feed.day)),
        "dim_location": write("dim_location", lambda: load_dim_location_rows(tables["dim_location"],
                                                                             staged["customers"])),
        "dim_date": write("dim_date", lambda: load_dim_date_rows(tables["dim_date"], staged["orders"])),
    })
    resolved = resolve_keys(staged["orders"], staged["customers"], dims["dim_customer"], dims["dim_product"],
                            dims["dim_location"])
    return write("fact_orders", lambda: reload_fact_rows(tables["fact_orders"], staged["orders"], resolved))()


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows widened with the attributes of the customer version, product, date and location they point to."""
    t = Tables(spark, source_dir)
    return (t["fact_orders"]
            .join(t["dim_customer"].select("customer_sk", "customer_id", "customer_name", "email", "city"),
                  "customer_sk")
            .join(t["dim_product"].select("product_sk", "product_id", "category"), "product_sk")
            .join(t["dim_date"].select("date_sk", "full_date", "year", "quarter"), "date_sk")
            .join(t["dim_location"].select("location_sk", F.col("city").alias("location_city"), "country"),
                  "location_sk")
            .select("order_id", "quantity", "total_amount", "status", "customer_id", "customer_name", "email",
                    "city", "product_id", "category", "full_date", "year", "quarter", "location_city", "country"))


# Reference SQL (DuckDB) over the given tables, for the first feed day.

CURRENT_CUSTOMER_VERSIONS_SQL = "SELECT * FROM dim_customer WHERE is_current"
DETECT_CUSTOMER_CHANGES_SQL = f"""
SELECT d.customer_sk, d.customer_id, d.email AS old_email, s.email AS new_email, d.city AS old_city,
       s.city AS new_city
FROM dim_customer d JOIN ({staged_customers_sql()}) s USING (customer_id)
WHERE d.is_current AND (d.email <> s.email OR d.city <> s.city)
"""
NEW_CUSTOMER_KEYS_SQL = f"""
SELECT DISTINCT customer_id FROM ({staged_customers_sql()}) s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = s.customer_id AND d.is_current)
"""
MISSING_ORDER_DATES_SQL = f"""
SELECT DISTINCT order_date, (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::BIGINT AS date_sk
FROM ({staged_orders_sql()})
WHERE order_date IS NOT NULL
  AND (year(order_date) * 10000 + month(order_date) * 100 + day(order_date)) NOT IN (SELECT date_sk FROM dim_date)
"""
FACT_ROWS_IN_BATCH_SQL = f"""
SELECT * FROM fact_orders
WHERE order_id IN (SELECT order_id FROM order_feed WHERE feed_date = {SQL_FIRST_DAY} AND order_id IS NOT NULL)
"""
DELETE_FACT_BATCH_SQL = f"""
SELECT * FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.feed_date = {SQL_FIRST_DAY} AND o.order_id = f.order_id)
"""
RESOLVE_ORDER_KEYS_SQL = f"""
SELECT o.order_id, c.customer_sk, p.product_sk,
       (year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date))::BIGINT AS date_sk,
       l.location_sk, o.quantity, o.amount AS total_amount, o.status
FROM ({staged_orders_sql()}) o
JOIN dim_customer c ON c.customer_id = o.customer_id AND c.is_current
JOIN dim_product p ON p.product_id = o.product_id
JOIN ({staged_customers_sql()}) s ON s.customer_id = o.customer_id AND s.city IS NOT NULL
JOIN dim_location l ON l.city = s.city
WHERE o.order_date IS NOT NULL
"""
STAR_JOIN_SQL = """
SELECT f.order_id, f.quantity, f.total_amount, f.status, c.customer_id, c.customer_name, c.email, c.city,
       p.product_id, p.category, d.full_date, d.year, d.quarter, l.city AS location_city, l.country
FROM fact_orders f JOIN dim_customer c USING (customer_sk) JOIN dim_product p USING (product_sk)
JOIN dim_date d USING (date_sk) JOIN dim_location l USING (location_sk)
"""
