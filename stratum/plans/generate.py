"""Seeded generators of daily feeds of any size, as distributed `spark.range` jobs.

Every random choice is a 32-bit number taken from md5(seed:tag:row id), so a
row's values depend only on the seed and its id: not on partitioning, task
order or cluster size. Orders pick their customer and product by joining a
drawn index to the parents' dense ids (an equi-join, no driver-side lists).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Statuses of the shop's orders, as its source system writes them.
STATUSES = ["completed", "pending", "cancelled"]

# Word lists for names, our own.
FIRST_NAMES = ["Asha", "Ravi", "Meera", "Kiran", "Dev", "Nila", "Arjun", "Tara", "Vikram", "Isha", "Rohan", "Lata"]
LAST_NAMES = ["Rao", "Iyer", "Sharma", "Das", "Menon", "Patel", "Nair", "Gupta", "Bose", "Reddy"]
PRODUCT_WORDS = ["Smart", "Classic", "Mini", "Pro", "Royal", "Steel", "Eco", "Prime"]
PRODUCT_NOUNS = ["Lamp", "Kettle", "Notebook", "Headset", "Bottle", "Backpack", "Sneaker", "Speaker", "Mug"]


def draw(seed: int, tag: str, row_id: Column) -> Column:
    """A 32-bit non-negative number from md5(seed:tag:id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick(values: list[str], seed: int, tag: str, row_id: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, tag, row_id) % len(values) + 1).cast("int"))


def uuid_text(seed: int, tag: str, row_id: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex digits) from md5(seed:tag:id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def date_offset(start: Column, days: int, seed: int, tag: str, row_id: Column) -> Column:
    """A uniform date in [start, start + days], both ends included."""
    return F.date_add(start, (draw(seed, tag, row_id) % (days + 1)).cast("int"))


def customers(spark: SparkSession, n: int, cities: list[str], seed: int = 1,
              as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Customers with a UUID, name, e-mail, one of the cities and a signup date in the last 730 days."""
    i = F.col("id")
    first, last = pick(FIRST_NAMES, seed, "first", i), pick(LAST_NAMES, seed, "last", i)
    return spark.range(n).select(
        i.alias("_idx"),
        uuid_text(seed, "customer", i).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, i.cast("string"), F.lit("@example.com"))).alias("email"),
        pick(cities, seed, "city", i).alias("city"),
        date_offset(F.date_sub(F.lit(as_of), 730), 730, seed, "signup", i).cast("string").alias("signup_date"))


def products(spark: SparkSession, n: int, categories: list[str], seed: int = 1) -> DataFrame:
    """Products P0001..., a short name, one of the categories and a price of 99.00 to 9999.00."""
    i = F.col("id")
    cents = F.lit(9900) + draw(seed, "price", i) % (999900 - 9900 + 1)
    return spark.range(n).select(
        i.alias("_idx"),
        F.format_string("P%04d", (i + 1).cast("int")).alias("product_id"),
        F.concat_ws(" ", pick(PRODUCT_WORDS, seed, "word", i), pick(PRODUCT_NOUNS, seed, "noun", i))
        .alias("product_name"),
        pick(categories, seed, "category", i).alias("category"),
        (cents / 100).cast("decimal(10,2)").cast("string").alias("price"))


def orders(spark: SparkSession, customer_rows: DataFrame, product_rows: DataFrame, n: int, seed: int = 1,
           as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Orders drawing a customer and a product with replacement; amount = round(price * quantity, 2)."""
    i = F.col("id")
    n_customers = customer_rows.select(F.count(F.lit(1))).scalar()
    n_products = product_rows.select(F.count(F.lit(1))).scalar()
    drawn = spark.range(n).select(
        i, (draw(seed, "who", i) % n_customers).alias("_c"), (draw(seed, "what", i) % n_products).alias("_p"),
        (draw(seed, "qty", i) % 5 + 1).alias("quantity"),
        pick(STATUSES, seed, "status", i).alias("status"),
        date_offset(F.date_sub(F.lit(as_of), 365), 365, seed, "ordered", i).alias("order_date"))
    joined = (drawn.join(customer_rows.select(F.col("_idx").alias("_c"), "customer_id"), "_c")
              .join(product_rows.select(F.col("_idx").alias("_p"), "product_id", "price"), "_p"))
    amount = F.round(F.col("price").cast("decimal(10,2)") * F.col("quantity"), 2)
    return joined.select(
        i.alias("_idx"), uuid_text(seed, "order", i).alias("order_id"), "customer_id", "product_id",
        F.col("order_date").cast("string").alias("order_date"), F.col("quantity").cast("string").alias("quantity"),
        amount.cast("decimal(12,2)").cast("string").alias("amount"), "status")


def as_feed_lines(rows: DataFrame, feed_day: dt.date, prefix: str, columns: list[str]) -> DataFrame:
    """Generated rows as one delivered file of feed lines (feed_date, source_file, line_no, fields)."""
    name = f"{prefix}_{feed_day:%Y%m%d}.csv" if prefix == "products" else f"{prefix}_{feed_day:%Y%m%d}_000.csv"
    return rows.select(F.lit(feed_day).alias("feed_date"), F.lit(name).alias("source_file"),
                       (F.col("_idx") + 1).alias("line_no"), *columns)
