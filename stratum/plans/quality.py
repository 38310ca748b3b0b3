"""Feed and warehouse quality checks.

Each check is one pass of filters and aggregates over the tables it reads.
Per-line checks unpivot the fields into (column, value) pairs with an exploded
array, so a line is read once however many fields are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.typing import is_bad, strict_date
from stratum.plans.retail import FEED_COLUMNS, ORDER_STATUSES
from stratum.plans.sql_rules import SQL_DATE, SQL_DOUBLE, SQL_LONG, typed_orders_sql
from stratum.plans.staging import FIELD_TYPES, dedup_orders, type_feed_lines
from stratum.sources.tables import Tables

# Far-future date standing in for an open validity end.
OPEN_END = "9999-12-31"


def feed_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order feed file and CSV column: lines, NULLs, empties, type failures, padded and distinct values."""
    lines = Tables(spark, source_dir)["order_feed"]
    rules = FIELD_TYPES["orders"]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               (is_bad(c, rules[c](c)) if c in rules else F.lit(False)).alias("bad"))
                      for c in FEED_COLUMNS["orders"]])
    long = lines.select("source_file", F.explode(cells).alias("_c")).select("source_file", "_c.*")
    v = F.col("value")
    return long.groupBy("source_file", "column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v == "", 1)).alias("empties"),
        F.count(F.when(F.col("bad"), 1)).alias("bad"),
        F.count(F.when(v.startswith(" ") | v.endswith(" "), 1)).alias("padded"),
        F.countDistinct(v).alias("distinct_values"))


def reject_bad_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order line and failed check, with the offending text."""
    lines = Tables(spark, source_dir)["order_feed"]
    rules = FIELD_TYPES["orders"]
    status_ok = F.col("status").isin(*ORDER_STATUSES)

    def check(reason, failed, value):
        return F.when(failed, F.struct(F.lit(reason).alias("reason"), value.alias("value")))
    checks = F.filter(F.array(
        check("order_id_missing", F.col("order_id").isNull() | (F.col("order_id") == ""), F.col("order_id")),
        check("bad_order_date", is_bad("order_date", rules["order_date"]("order_date")), F.col("order_date")),
        check("bad_quantity", is_bad("quantity", rules["quantity"]("quantity")), F.col("quantity")),
        check("bad_amount", is_bad("amount", rules["amount"]("amount")), F.col("amount")),
        check("status_unknown", F.coalesce(~status_ok, F.lit(True)), F.col("status")),
    ), lambda x: x.isNotNull())
    return (lines.select("feed_date", "source_file", "line_no", F.explode(checks).alias("_f"))
            .select("feed_date", "source_file", "line_no", "_f.reason", "_f.value"))


def conflicting_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids sent more than once on one feed day with different typed values."""
    lines = Tables(spark, source_dir)["order_feed"]
    typed = dedup_orders(type_feed_lines(lines, "orders"), per_day=True)
    return (typed.where(F.col("order_id").isNotNull())
            .groupBy("feed_date", "order_id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


def fact_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and the dimension whose key they do not resolve to (NULL keys never resolve)."""
    t = Tables(spark, source_dir)
    dims = [("customer", "customer_sk", "dim_customer"), ("product", "product_sk", "dim_product"),
            ("date", "date_sk", "dim_date"), ("location", "location_sk", "dim_location")]
    fact = t["fact_orders"].select("order_sk", *[k for _, k, _ in dims])
    for name, key, table in dims:
        present = t[table].select(key).distinct().withColumn(f"_has_{name}", F.lit(True))
        fact = fact.join(present, key, "left")
    misses = F.filter(F.array(*[F.when(F.col(f"_has_{name}").isNull(),
                                       F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key_value")))
                                for name, key, _ in dims]), lambda x: x.isNotNull())
    return (fact.select("order_sk", F.explode(misses).alias("_m"))
            .select("order_sk", "_m.dimension", F.col("_m.key_value").cast("bigint").alias("key_value")))


def customer_dim_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids breaking type 2 rules: current count, overlap, current with end, end before start."""
    dim = Tables(spark, source_dir)["dim_customer"]
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    open_end = F.coalesce(end, F.lit(OPEN_END).cast("date"))
    # Versions sorted by start: two ranges meet exactly when a non-empty range starts
    # on or before the latest end among the versions sorted before it.
    w = (Window.partitionBy("customer_id").orderBy(start, F.col("customer_sk"))
         .rowsBetween(Window.unboundedPreceding, -1))
    flagged = dim.select(
        "customer_id", "is_current", start, end,
        ((start <= open_end) & (start <= F.max(open_end).over(w))).alias("_overlap"))
    per_customer = flagged.groupBy("customer_id").agg(
        F.count(F.when(F.col("is_current"), 1)).alias("_current"),
        F.max(F.coalesce(F.col("_overlap"), F.lit(False))).alias("_overlap"),
        F.max(F.col("is_current") & end.isNotNull()).alias("_current_has_end"),
        F.max(end < F.date_sub(start, 1)).alias("_end_before_start"))
    rules = F.filter(F.array(
        F.when(F.col("_current") != 1, F.struct(F.lit("current_count").alias("rule"),
                                                 F.col("_current").cast("string").alias("detail"))),
        F.when(F.col("_overlap"), F.struct(F.lit("overlap").alias("rule"), F.lit(None).cast("string").alias("detail"))),
        F.when(F.col("_current_has_end"), F.struct(F.lit("current_has_end").alias("rule"),
                                                    F.lit(None).cast("string").alias("detail"))),
        F.when(F.col("_end_before_start"), F.struct(F.lit("end_before_start").alias("rule"),
                                                     F.lit(None).cast("string").alias("detail"))),
    ), lambda x: x.isNotNull())
    return per_customer.select("customer_id", F.explode(rules).alias("_r")).select("customer_id", "_r.rule",
                                                                                    "_r.detail")


def late_order_report(spark: SparkSession, source_dir: str, lateness_days: int = 365) -> DataFrame:
    """Order lines dated more than `lateness_days` before their feed day, or after it."""
    lines = Tables(spark, source_dir)["order_feed"]
    dated = lines.select("feed_date", "order_id", strict_date("order_date").alias("order_date")) \
        .where(F.col("order_date").isNotNull())
    lag = F.datediff("feed_date", "order_date")
    return (dated.where((lag > lateness_days) | (lag < 0)).distinct()
            .withColumn("lag_days", lag.cast("bigint")))


def city_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings that differ only in case or outer spaces, across the location dimension and feed."""
    t = Tables(spark, source_dir)
    dim = t["dim_location"].select("city").distinct().withColumn("_in_dim", F.lit(1))
    feed = t["customer_feed"].select("city").distinct().withColumn("_in_dim", F.lit(0))
    texts = (dim.unionByName(feed).where(F.col("city").isNotNull() & (F.col("city") != ""))
             .groupBy("city").agg(F.max("_in_dim").alias("_in_dim")))
    return (texts.withColumn("normal_city", F.lower(F.trim("city")))
            .groupBy("normal_city").agg(
                F.count(F.lit(1)).alias("variants"),
                F.array_join(F.transform(F.sort_array(F.collect_list("city")),
                                         lambda c: F.concat(F.lit('"'), c, F.lit('"'))), ",").alias("spellings"),
                F.sum("_in_dim").cast("bigint").alias("in_dimension"))
            .where(F.col("variants") >= 2))


def orders_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated before the ordering customer's signup date on the same feed day."""
    t = Tables(spark, source_dir)
    orders = (t["order_feed"].select("feed_date", "order_id", "customer_id",
                                     strict_date("order_date").alias("order_date"))
              .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()).distinct())
    signups = (t["customer_feed"].select("feed_date", "customer_id", strict_date("signup_date").alias("signup_date"))
               .where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull()).distinct())
    return (orders.join(signups, ["feed_date", "customer_id"])
            .where(F.col("order_date") < F.col("signup_date"))
            .select("order_id", "customer_id", "order_date", "signup_date").distinct())


def orders_missing_customer_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers ordering on a feed day but absent from that day's customer files."""
    t = Tables(spark, source_dir)
    ordering = (t["order_feed"].where(F.col("customer_id").isNotNull())
                .groupBy("feed_date", "customer_id").agg(F.count(F.lit(1)).alias("lines")))
    listed = t["customer_feed"].select("feed_date", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return ordering.join(listed, ["feed_date", "customer_id"], "left_anti")


def conflicting_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers listed more than once on one feed day with different values."""
    lines = Tables(spark, source_dir)["customer_feed"].where(F.col("customer_id").isNotNull())
    versions = lines.select("feed_date", "customer_id", "name", "email", "city", "signup_date").distinct()
    return (versions.groupBy("feed_date", "customer_id").agg(
                F.count(F.lit(1)).alias("versions"),
                F.array_join(F.sort_array(F.collect_set(F.coalesce(F.col("city"), F.lit("?")))), "|").alias("cities"))
            .where(F.col("versions") > 1))


def amount_price_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose amount differs from the price in effect times quantity, rounded to cents.

    The price in effect is an as-of lookup. Instead of a range join, each
    product's feed prices are turned into one row per feed day they cover
    (products x days, a small table), so orders meet prices on an equi-join.
    """
    from stratum.functions.typing import strict_decimal_double, strict_long
    from stratum.operators.dimensions import latest_per_key
    t = Tables(spark, source_dir)
    orders = (t["order_feed"].select("feed_date", "source_file", "line_no", "order_id", "product_id",
                                     strict_long("quantity").alias("quantity"),
                                     strict_decimal_double("amount").alias("amount"))
              .where(F.col("quantity").isNotNull() & F.col("amount").isNotNull()))
    last_day = t["order_feed"].select(F.max("feed_date")).scalar()
    prices = (t["product_feed"].select("product_id", "feed_date", "source_file", "line_no",
                                       strict_decimal_double("price").alias("price"))
              .where(F.col("price").isNotNull() & F.col("product_id").isNotNull()))
    states = latest_per_key(prices, ["product_id", "feed_date"], ["source_file", "line_no"])
    w = Window.partitionBy("product_id").orderBy("feed_date")
    covered = (states.withColumn("_until", F.coalesce(F.date_sub(F.lead("feed_date").over(w), 1),
                                                      F.greatest(last_day, F.col("feed_date"))))
               .select("product_id", F.explode(F.sequence("feed_date", "_until")).alias("feed_date"),
                       F.col("price").alias("_feed_price")))
    dim_prices = t["dim_product"].select("product_id", F.col("price").alias("_dim_price"))
    priced = (orders.join(covered, ["product_id", "feed_date"], "left").join(dim_prices, "product_id", "left")
              .withColumn("_price", F.coalesce("_feed_price", "_dim_price")).where(F.col("_price").isNotNull()))
    expected = F.round(F.col("_price").cast("decimal(28,6)") * F.col("quantity"), 2).cast("double")
    return (priced.withColumn("expected", expected)
            .where(F.abs(F.col("amount") - F.col("expected")) > 0.005)
            .select("feed_date", "source_file", "line_no", "order_id", "amount", "expected"))



# Reference SQL (DuckDB) over the given tables.
ORDERS_MISSING_CUSTOMER_FILE_SQL = """
SELECT o.feed_date, o.customer_id, count(*)::BIGINT AS lines FROM order_feed o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM customer_feed c WHERE c.feed_date = o.feed_date AND c.customer_id = o.customer_id)
GROUP BY ALL
"""
CONFLICTING_ORDER_VERSIONS_SQL = f"""
SELECT feed_date, order_id, count(*)::BIGINT AS versions FROM (
  SELECT DISTINCT feed_date, order_id, customer_id, product_id, order_date, quantity, amount, status
  FROM ({typed_orders_sql()}) WHERE order_id IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
"""
LATE_ORDER_REPORT_SQL = f"""
SELECT DISTINCT feed_date, order_id, d AS order_date, (feed_date - d)::BIGINT AS lag_days
FROM (SELECT feed_date, order_id, {SQL_DATE.format(c='order_date')} AS d FROM order_feed)
WHERE d IS NOT NULL AND (feed_date - d > 365 OR feed_date - d < 0)
"""
ORDERS_BEFORE_SIGNUP_SQL = f"""
SELECT DISTINCT o.order_id, o.customer_id, o.d AS order_date, c.s AS signup_date
FROM (SELECT feed_date, order_id, customer_id, {SQL_DATE.format(c='order_date')} AS d FROM order_feed) o
JOIN (SELECT feed_date, customer_id, {SQL_DATE.format(c='signup_date')} AS s FROM customer_feed) c
  ON c.feed_date = o.feed_date AND c.customer_id = o.customer_id
WHERE o.d IS NOT NULL AND c.s IS NOT NULL AND o.d < c.s
"""
FACT_KEY_INTEGRITY_SQL = """
SELECT order_sk, 'customer' AS dimension, customer_sk AS key_value FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_sk = f.customer_sk)
UNION ALL SELECT order_sk, 'product', product_sk FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_sk = f.product_sk)
UNION ALL SELECT order_sk, 'date', date_sk FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_sk = f.date_sk)
UNION ALL SELECT order_sk, 'location', location_sk FROM fact_orders f
WHERE NOT EXISTS (SELECT 1 FROM dim_location d WHERE d.location_sk = f.location_sk)
"""
FEED_QUALITY_PROFILE_SQL = f"""
WITH cells AS (
  SELECT source_file, c.column_name, c.value, c.typed_ok FROM order_feed,
  LATERAL (VALUES ('order_id', order_id, TRUE), ('customer_id', customer_id, TRUE),
                  ('product_id', product_id, TRUE),
                  ('order_date', order_date, ({SQL_DATE.format(c='order_date')}) IS NOT NULL),
                  ('quantity', quantity, ({SQL_LONG.format(c='quantity')}) IS NOT NULL),
                  ('amount', amount, ({SQL_DOUBLE.format(c='amount')}) IS NOT NULL),
                  ('status', status, TRUE)) AS c(column_name, value, typed_ok))
SELECT source_file, column_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE value = '')::BIGINT AS empties,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '' AND NOT typed_ok)::BIGINT AS bad,
       count(*) FILTER (WHERE starts_with(value, ' ') OR ends_with(value, ' '))::BIGINT AS padded,
       count(DISTINCT value)::BIGINT AS distinct_values
FROM cells GROUP BY ALL
"""
REJECT_BAD_ORDER_LINES_SQL = f"""
SELECT feed_date, source_file, line_no, 'order_id_missing' AS reason, order_id AS value FROM order_feed
WHERE order_id IS NULL OR order_id = ''
UNION ALL SELECT feed_date, source_file, line_no, 'bad_order_date', order_date FROM order_feed
WHERE order_date IS NOT NULL AND order_date <> '' AND ({SQL_DATE.format(c='order_date')}) IS NULL
UNION ALL SELECT feed_date, source_file, line_no, 'bad_quantity', quantity FROM order_feed
WHERE quantity IS NOT NULL AND quantity <> '' AND ({SQL_LONG.format(c='quantity')}) IS NULL
UNION ALL SELECT feed_date, source_file, line_no, 'bad_amount', amount FROM order_feed
WHERE amount IS NOT NULL AND amount <> '' AND ({SQL_DOUBLE.format(c='amount')}) IS NULL
UNION ALL SELECT feed_date, source_file, line_no, 'status_unknown', status FROM order_feed
WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled')
"""
CONFLICTING_CUSTOMER_ROWS_SQL = """
SELECT feed_date, customer_id, count(*)::BIGINT AS versions,
       string_agg(DISTINCT coalesce(city, '?'), '|' ORDER BY coalesce(city, '?')) AS cities
FROM (SELECT DISTINCT feed_date, customer_id, name, email, city, signup_date FROM customer_feed
      WHERE customer_id IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
"""
CITY_VARIANTS_SQL = """
WITH texts AS (
  SELECT city, max(in_dim) AS in_dim FROM (
    SELECT city, 1 AS in_dim FROM dim_location UNION ALL SELECT city, 0 FROM customer_feed)
  WHERE city IS NOT NULL AND city <> '' GROUP BY city)
SELECT lower(trim(city)) AS normal_city, count(*)::BIGINT AS variants,
       string_agg('"' || city || '"', ',' ORDER BY city COLLATE "binary") AS spellings,
       sum(in_dim)::BIGINT AS in_dimension
FROM texts GROUP BY 1 HAVING count(*) >= 2
"""
AMOUNT_PRICE_MISMATCH_SQL = f"""
WITH o AS (SELECT feed_date, source_file, line_no, order_id, product_id, quantity, amount
           FROM ({typed_orders_sql()}) WHERE quantity IS NOT NULL AND amount IS NOT NULL),
p AS (SELECT product_id, feed_date, source_file, line_no, {SQL_DOUBLE.format(c='price')} AS price
      FROM product_feed WHERE product_id IS NOT NULL),
eff AS (SELECT o.*, (SELECT p.price FROM p WHERE p.price IS NOT NULL AND p.product_id = o.product_id
                     AND p.feed_date <= o.feed_date
                     ORDER BY p.feed_date DESC, p.source_file DESC, p.line_no DESC LIMIT 1) AS feed_price
        FROM o),
priced AS (SELECT e.*, round(coalesce(e.feed_price, d.price)::DECIMAL(28,6) * e.quantity, 2)::DOUBLE AS expected
           FROM eff e LEFT JOIN dim_product d USING (product_id)
           WHERE coalesce(e.feed_price, d.price) IS NOT NULL)
SELECT feed_date, source_file, line_no, order_id, amount, expected FROM priced
WHERE abs(amount - expected) > 0.005
"""
CUSTOMER_DIM_INTEGRITY_SQL = """
WITH cc AS (SELECT customer_id, count(*) FILTER (WHERE is_current) AS n FROM dim_customer GROUP BY 1),
ov AS (SELECT DISTINCT a.customer_id FROM dim_customer a JOIN dim_customer b
         ON a.customer_id = b.customer_id AND a.customer_sk < b.customer_sk
       WHERE greatest(a.effective_start_date, b.effective_start_date)
             <= least(coalesce(a.effective_end_date, DATE '9999-12-31'),
                      coalesce(b.effective_end_date, DATE '9999-12-31')))
SELECT customer_id, 'current_count' AS rule, n::VARCHAR AS detail FROM cc WHERE n <> 1
UNION ALL SELECT customer_id, 'overlap', NULL FROM ov
UNION ALL SELECT DISTINCT customer_id, 'current_has_end', NULL FROM dim_customer
  WHERE is_current AND effective_end_date IS NOT NULL
UNION ALL SELECT DISTINCT customer_id, 'end_before_start', NULL FROM dim_customer
  WHERE effective_end_date < effective_start_date - 1
"""
