"""The warehouse's scalar expressions, one job per family, over the given tables.

Each job applies one family of built-in expressions to a whole table, so the
expressions the loads rely on can be inspected and checked on real rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.calendar import date_attributes
from stratum.functions.money import with_commas
from stratum.functions.records import pack_json
from stratum.functions.typing import strict_date, strict_decimal_double, strict_long
from stratum.plans.retail import FEED_COLUMNS
from stratum.sources.tables import Tables


def fn_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines packed to JSON text (NULLs kept), parsed back as a variant and read field by field."""
    lines = Tables(spark, source_dir)["order_feed"]
    cols = FEED_COLUMNS["orders"]
    packed = lines.select("source_file", "line_no", *cols, pack_json(cols).alias("raw_data"))
    parsed = packed.withColumn("_v", F.parse_json("raw_data"))
    back = [F.variant_get("_v", f"$.{c}", "string").alias(f"back_{c}") for c in cols]
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.variant_get("_v", f"$.{c}", "string"))
        same = eq if same is None else same & eq
    return parsed.select("source_file", "line_no", "raw_data", *back, same.alias("round_trip_equal"))


def fn_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid order date with its integer key, day and month names, quarter, year and previous day."""
    lines = Tables(spark, source_dir)["order_feed"]
    dates = lines.select(strict_date("order_date").alias("d")).where(F.col("d").isNotNull()).distinct()
    return dates.select(*date_attributes("d"), F.date_sub("d", 1).alias("previous_day"),
                        F.date_format("d", "MMMM").alias("month_full_name"))


def fn_math(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines with the line amount recomputed as price x quantity rounded to cents."""
    t = Tables(spark, source_dir)
    lines = t["order_feed"].select("source_file", "line_no", "product_id",
                                   strict_long("quantity").alias("quantity"),
                                   strict_decimal_double("amount").alias("amount"))
    prices = t["dim_product"].select("product_id", "price")
    joined = lines.join(prices, "product_id", "left")
    return joined.select(
        "source_file", "line_no", "product_id", "quantity", "amount", "price",
        F.round(F.col("price").cast("decimal(28,6)") * F.col("quantity"), 2).cast("double").alias("line_amount"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount_or_zero"),
        F.round(F.col("amount").cast("decimal(28,6)"), 2).cast("double").alias("amount_cents"))


def fn_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids rebuilt from their number as P%04d, and amounts with thousands separators."""
    t = Tables(spark, source_dir)
    number = F.regexp_extract("product_id", r"^P([0-9]+)$", 1)
    return t["dim_product"].select(
        "product_id", "price",
        F.when(number != "", F.format_string("P%04d", number.cast("int"))).alias("formatted_id"),
        with_commas(F.coalesce(F.col("price"), F.lit(0.0)), 2).alias("price_text"),
        F.format_number(F.col("product_sk"), 0).alias("key_text"))
