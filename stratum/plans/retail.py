"""The retail warehouse's tables: feed layouts, warehouse schemas and shared choices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import apply_job_conf, new_work_dir
from stratum.sources.store import Warehouse

# CSV header of each daily feed, in file order.
FEED_COLUMNS = {
    "customers": ["customer_id", "name", "email", "city", "signup_date"],
    "products": ["product_id", "product_name", "category", "price"],
    "orders": ["order_id", "customer_id", "product_id", "order_date", "quantity", "amount", "status"],
}

# Table holding the delivered lines of each feed (one row per CSV line).
FEED_TABLES = {"customers": "customer_feed", "products": "product_feed", "orders": "order_feed"}

# Columns every delivered line carries besides its CSV fields.
LINE_COLUMNS = ["feed_date", "source_file", "line_no"]

# Warehouse tables a daily run reads and rewrites.
WAREHOUSE_TABLES = ["dim_customer", "dim_product", "dim_location", "dim_date", "fact_orders", "run_summary"]

# Columns of the warehouse tables; a table that exists nowhere yet starts empty with these.
WAREHOUSE_SCHEMAS = {
    "dim_customer": "customer_sk long, customer_id string, customer_name string, email string, city string, "
                    "effective_start_date date, effective_end_date date, is_current boolean",
    "dim_product": "product_sk long, product_id string, product_name string, category string, price double",
    "dim_location": "location_sk long, city string, region string, country string",
    "dim_date": "date_sk long, full_date date, day_of_week string, month_name string, quarter long, year long",
    "fact_orders": "order_sk long, order_id string, customer_sk long, product_sk long, date_sk long, "
                   "location_sk long, quantity long, total_amount double, status string",
    "run_summary": "run_date date, total_orders long, total_revenue double, unique_customers long, "
                   "unique_products long, top_category string, top_category_rev double, status_breakdown string, "
                   "created_at timestamp_ntz",
}


def _names(table: str) -> list[str]:
    return [column.split()[0] for column in WAREHOUSE_SCHEMAS[table].split(", ")]


DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_LOCATION_COLUMNS, DIM_DATE_COLUMNS, FACT_COLUMNS, SUMMARY_COLUMNS = map(
    _names, ["dim_customer", "dim_product", "dim_location", "dim_date", "fact_orders", "run_summary"])

# Order statuses the shop uses; any other text is unknown.
ORDER_STATUSES = ["completed", "pending", "cancelled"]

# Country given to every new location.
DEFAULT_COUNTRY = "INDIA"

# Customer attributes whose change opens a new customer version.
TRACKED_CUSTOMER_COLUMNS = ["email", "city"]


def feed_lines(feed: DataFrame, day: dt.date | None) -> DataFrame:
    """Lines of one feed day (all days when `day` is None)."""
    return feed if day is None else feed.where(F.col("feed_date") == F.lit(day))


def first_feed_day(order_feed: DataFrame) -> dt.date:
    """The earliest delivered feed day: the day that follows the stored state."""
    return order_feed.agg(F.min("feed_date")).first()[0]


def as_date(day) -> dt.date | None:
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def open_warehouse(spark: SparkSession, source_dir: str | None, root: str | None) -> Warehouse:
    """The warehouse in `root` (default: a fresh folder), starting from the tables in source_dir or from none."""
    apply_job_conf(spark)
    return Warehouse(spark, root or new_work_dir(spark, "warehouse"), base_folder=source_dir, new=root is None,
                     schemas=WAREHOUSE_SCHEMAS)
