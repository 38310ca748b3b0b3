"""Revenue and customer analytics over the star schema and the feeds.

Fact-sized inputs are aggregated to the grain of the dimension key first (per
date_sk, product_sk, customer_sk ...) and only then joined to the dimensions,
so each join sees one row per key instead of one per order, and a hot
customer is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.components import connected_components
from stratum.functions.calendar import date_attributes, date_key
from stratum.functions.money import cents, exact_sum
from stratum.functions.typing import strict_date
from stratum.operators.dimensions import latest_per_key
from stratum.operators.ranking import equal_groups, global_positions
from stratum.plans.retail import DIM_DATE_COLUMNS, as_date
from stratum.plans.sql_rules import SQL_DATE, typed_orders_sql
from stratum.plans.staging import dedup_orders, type_feed_lines
from stratum.sources.tables import Tables


def _rounded(c: str = "_rev"):
    return F.coalesce(cents(F.col(c)), F.lit(0.0))


def revenue_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    per_key = t["fact_orders"].groupBy("date_sk", "product_sk").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("quantity").alias("_units"), exact_sum("total_amount").alias("_rev"))
    joined = (per_key.join(t["dim_date"].select("date_sk", "full_date"), "date_sk")
              .join(t["dim_product"].select("product_sk", "category"), "product_sk"))
    return (joined.groupBy(F.year("full_date").cast("bigint").alias("year"),
                           F.month("full_date").cast("bigint").alias("month"), "category")
            .agg(F.sum("_orders").cast("bigint").alias("orders"), F.sum("_units").cast("bigint").alias("units"),
                 _rounded_sum_of("_rev").alias("revenue")))


def _rounded_sum_of(c: str):
    return F.coalesce(cents(F.sum(c)), F.lit(0.0))


def revenue_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    per_key = t["fact_orders"].groupBy("location_sk", "customer_sk").agg(
        F.count(F.lit(1)).alias("_orders"), exact_sum("total_amount").alias("_rev"))
    joined = (per_key.join(t["dim_customer"].select("customer_sk", "customer_id"), "customer_sk")
              .join(t["dim_location"].select("location_sk", "city", "country"), "location_sk"))
    return joined.groupBy("location_sk", "city", "country").agg(
        F.sum("_orders").cast("bigint").alias("orders"), F.countDistinct("customer_id").alias("customers"),
        _rounded_sum_of("_rev").alias("revenue"))


def revenue_rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by year, quarter and month with every rollup level and a grand total."""
    t = Tables(spark, source_dir)
    per_day = t["fact_orders"].groupBy("date_sk").agg(F.count(F.lit(1)).alias("_orders"),
                                                      exact_sum("total_amount").alias("_rev"))
    joined = per_day.join(t["dim_date"].select("date_sk", "full_date"), "date_sk").select(
        F.year("full_date").cast("bigint").alias("year"), F.quarter("full_date").cast("bigint").alias("quarter"),
        F.month("full_date").cast("bigint").alias("month"), "_orders", "_rev")
    rolled = joined.rollup("year", "quarter", "month").agg(
        F.sum("_orders").cast("bigint").alias("orders"), _rounded_sum_of("_rev").alias("revenue"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return rolled.select(level.alias("level"), "year", "quarter", "month", "orders", "revenue")


def _product_revenue(t: Tables) -> DataFrame:
    per_product = t["fact_orders"].groupBy("product_sk").agg(exact_sum("total_amount").alias("_rev"),
                                                             F.count(F.lit(1)).alias("_orders"))
    return per_product.join(t["dim_product"].select("product_sk", "product_id", "product_name", "category"),
                            "product_sk")


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k highest-revenue products of each category (ties by product_id)."""
    ranked = _product_revenue(Tables(spark, source_dir)).withColumn("revenue", _rounded())
    # One row per product: a category's window holds its catalog share, not its orders.
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
    return (ranked.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
            .select("category", "rank", "product_id", "product_name", "revenue"))


def _customer_revenue(t: Tables) -> DataFrame:
    per_order = t["fact_orders"].groupBy("customer_sk", "order_id").agg(exact_sum("total_amount").alias("_rev"))
    joined = per_order.join(t["dim_customer"].select("customer_sk", "customer_id"), "customer_sk")
    return joined.groupBy("customer_id").agg(F.countDistinct("order_id").alias("orders"),
                                             F.sum("_rev").alias("_rev"))


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the highest lifetime revenue over all their versions."""
    top = (_customer_revenue(Tables(spark, source_dir)).withColumn("revenue", _rounded())
           .orderBy(F.col("revenue").desc(), F.col("customer_id").asc_nulls_last()).limit(k))
    # At most k rows after the top-k.
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "customer_id", "orders", "revenue")


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed day, ordering customers new to the warehouse versus seen before."""
    t = Tables(spark, source_dir)
    known = (t["dim_customer"].join(t["fact_orders"].select("customer_sk").distinct(), "customer_sk", "left_semi")
             .select("customer_id").distinct().withColumn("_known", F.lit(True)))
    daily = t["order_feed"].where(F.col("customer_id").isNotNull()).select("feed_date", "customer_id").distinct()
    first_day = daily.groupBy("customer_id").agg(F.min("feed_date").alias("_first"))
    flagged = daily.join(first_day, "customer_id").join(known, "customer_id", "left")
    returning = F.col("_known").isNotNull() | (F.col("feed_date") > F.col("_first"))
    return flagged.groupBy("feed_date").agg(F.count(F.when(~returning, 1)).alias("new_customers"),
                                            F.count(F.when(returning, 1)).alias("returning_customers"))


def cancellation_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    per_product = t["fact_orders"].groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("_orders"), F.count(F.when(F.col("status") == "cancelled", 1)).alias("_cancelled"))
    joined = per_product.join(t["dim_product"].select("product_sk", "category"), "product_sk")
    return (joined.groupBy("category").agg(F.sum("_orders").cast("bigint").alias("orders"),
                                           F.sum("_cancelled").cast("bigint").alias("cancelled"))
            .withColumn("rate", (F.col("cancelled") / F.col("orders")).cast("double")))


def daily_order_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed day: staged orders, amount, and the trailing seven-day mean of daily amounts."""
    lines = Tables(spark, source_dir)["order_feed"]
    staged = dedup_orders(type_feed_lines(lines, "orders"), per_day=True)
    daily = staged.groupBy("feed_date").agg(F.count(F.lit(1)).alias("orders"), exact_sum("amount").alias("_sum"))
    # One row per feed day.
    w = Window.orderBy(F.unix_date("feed_date")).rangeBetween(-6, 0)
    return daily.select("feed_date", "orders", cents("_sum").alias("amount"),
                        cents(F.avg("_sum").over(w)).alias("avg7"))


def daily_status_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    s = F.col("status")
    per_day = t["fact_orders"].groupBy("date_sk").agg(
        F.count(F.when(s == "completed", 1)).alias("completed"), F.count(F.when(s == "pending", 1)).alias("pending"),
        F.count(F.when(s == "cancelled", 1)).alias("cancelled"),
        F.count(F.when(~s.isin("completed", "pending", "cancelled") | s.isNull(), 1)).alias("other"),
        F.count(F.lit(1)).alias("total"))
    joined = per_day.join(t["dim_date"].select("date_sk", "full_date"), "date_sk")
    cols = ["completed", "pending", "cancelled", "other", "total"]
    return joined.groupBy("full_date").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    keys = t["fact_orders"].select("date_sk", "customer_sk", "order_id").distinct()
    joined = (keys.join(t["dim_date"].select("date_sk", "full_date"), "date_sk")
              .join(t["dim_customer"].select("customer_sk", "customer_id"), "customer_sk"))
    return joined.groupBy(F.year("full_date").cast("bigint").alias("year"),
                          F.month("full_date").cast("bigint").alias("month")).agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("customer_sk").alias("versions"),
        F.countDistinct("order_id").alias("orders"))


def rfm_measures(t: Tables, as_of: dt.date) -> DataFrame:
    per_order = (t["fact_orders"].groupBy("customer_sk", "order_id", "date_sk")
                 .agg(exact_sum("total_amount").alias("_rev")))
    joined = (per_order.join(t["dim_date"].select("date_sk", "full_date"), "date_sk")
              .join(t["dim_customer"].select("customer_sk", "customer_id"), "customer_sk"))
    return joined.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("full_date")).cast("bigint").alias("recency_days"),
        F.countDistinct("order_id").alias("frequency"),
        _rounded_sum_of("_rev").alias("monetary"))


def customer_rfm_scores(spark: SparkSession, source_dir: str, as_of="2026-09-30") -> DataFrame:
    """Recency, frequency and spend scores 1..5 (5 = most recent, most frequent, highest spend)."""
    measures = rfm_measures(Tables(spark, source_dir), as_date(as_of))
    total = measures.select(F.count(F.lit(1))).scalar()
    cid = F.col("customer_id").asc()
    scored = measures
    for score, order in [("r_score", F.col("recency_days").desc()), ("f_score", F.col("frequency").asc()),
                         ("m_score", F.col("monetary").asc())]:
        scored = global_positions(scored, [order, cid], "_p").withColumn(
            score, equal_groups(F.col("_p"), total, 5)).drop("_p")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def full_calendar_extension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension extended to every day between the least and greatest known order dates."""
    t = Tables(spark, source_dir)
    dim = t["dim_date"]
    feed_dates = t["order_feed"].select(strict_date("order_date").alias("d"))
    known = dim.select(F.col("full_date").alias("d")).unionByName(feed_dates).where(F.col("d").isNotNull())
    bounds = known.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    # A calendar range: one row per day, bounded by the span of dates, not by the data size.
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    added = (days.withColumn("date_sk", date_key("d")).join(dim.select("date_sk"), "date_sk", "left_anti")
             .select(*date_attributes("d")))
    return dim.unionByName(added.select(*DIM_DATE_COLUMNS))


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordering customers per month, by the month they signed up."""
    t = Tables(spark, source_dir)
    signups = (t["customer_feed"].select("customer_id", "feed_date", "source_file", "line_no",
                                         strict_date("signup_date").alias("signup_date"))
               .where(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull()))
    cohort = latest_per_key(signups, ["customer_id"], ["feed_date", "source_file", "line_no"]).select(
        "customer_id", F.trunc("signup_date", "month").alias("_cohort"))
    active = (t["order_feed"].select("customer_id", strict_date("order_date").alias("d"))
              .where(F.col("d").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc("d", "month").alias("_month")).distinct())
    joined = active.join(cohort, "customer_id")
    months = ((F.year("_month") - F.year("_cohort")) * 12 + F.month("_month") - F.month("_cohort")).cast("bigint")
    return joined.groupBy("_cohort", "_month").agg(F.countDistinct("customer_id").alias("customers")).select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), F.date_format("_month", "yyyy-MM").alias("order_month"),
        months.alias("months_after"), "customers")


# ---------------------------------------------------------------- approximate aggregates

def approx_daily_active_customers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per feed day, plus one row (feed_date NULL) for all days."""
    lines = Tables(spark, source_dir)["order_feed"]
    return (lines.rollup("feed_date").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
            .select("feed_date", F.col("customers").cast("bigint").alias("customers")))


def order_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of fact amounts per status."""
    fact = Tables(spark, source_dir)["fact_orders"].where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return fact.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "status", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def frequent_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Product ids on more than `share` of the order lines, with their exact line counts.

    Exact counts are cheap here: the per-product count is combined map-side,
    so even a product on a third of all lines costs one partial aggregate per task.
    """
    lines = Tables(spark, source_dir)["order_feed"].where(F.col("product_id").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") > total * F.lit(share))


# ---------------------------------------------------------------- households, segments, forecast

def households_by_shared_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers linked through shared e-mail addresses (trimmed, lower-cased), grouped into households.

    Each customer is linked to the smallest customer id with the same address; households are the
    connected components of these links, however long a chain of addresses is.
    """
    t = Tables(spark, source_dir)
    norm = F.lower(F.trim(F.col("email")))
    owners = (t["dim_customer"].select("customer_id", norm.alias("e"))
              .unionByName(t["customer_feed"].select("customer_id", norm.alias("e")))
              .where(F.col("customer_id").isNotNull() & F.col("e").isNotNull() & (F.col("e") != ""))
              .distinct())
    links = owners.join(owners.groupBy("e").agg(F.min("customer_id").alias("first")), "e")
    households = connected_components(links, "first", "customer_id")
    # the smallest member has no row of its own
    members = households.unionByName(households.select(F.col("component").alias("node"), "component").distinct())
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select(F.col("node").alias("customer_id"),
                                                   F.col("component").alias("household_id"), "size")


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4, as_of="2026-09-30",
                      seed: int = 7) -> DataFrame:
    """Cluster customers by log-scaled recency, frequency and spend into k segments with k-means."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    measures = rfm_measures(Tables(spark, source_dir), as_date(as_of))
    feats = measures.select("customer_id", "recency_days", "frequency", "monetary",
                            F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("_r"),
                            F.log1p("frequency").alias("_f"), F.log1p(F.greatest("monetary", F.lit(0.0))).alias("_m"))
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("customer_id", "recency_days", "frequency", "monetary",
                                          F.col("segment").cast("int").alias("segment"))


def category_revenue_forecast(spark: SparkSession, source_dir: str, horizon_days: int = 7) -> DataFrame:
    """Next week's daily revenue per category: a least-squares trend over the whole history times a
    day-of-week factor. Days without sales count as zero; products without a category are one category."""
    t = Tables(spark, source_dir)
    per_key = t["fact_orders"].groupBy("date_sk", "product_sk").agg(exact_sum("total_amount").alias("_rev"))
    daily = (per_key.join(t["dim_date"].select("date_sk", "full_date"), "date_sk")
             .join(t["dim_product"].select("product_sk", "category"), "product_sk")
             .groupBy("category", "full_date").agg(F.sum("_rev").cast("double").alias("y")))
    first, last = daily.select(F.min("full_date"), F.max("full_date")).first()
    n = (last - first).days + 1 if last else 1
    x = F.datediff("full_date", F.lit(last)).cast("double")
    # the days are x = 1 - n to 0, whether or not a category sold anything
    sx, sxx = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    denom = n * sxx - sx * sx
    by_weekday = daily.groupBy("category", F.dayofweek("full_date").alias("dow")).agg(
        F.sum("y").alias("y"), F.sum(x * F.col("y")).alias("xy"))
    fit = by_weekday.groupBy("category").agg(
        F.sum("y").alias("sy"), F.sum("xy").alias("sxy"),
        F.map_from_entries(F.collect_list(F.struct("dow", "y"))).alias("sold"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    fit = fit.select("category", "sold", slope.alias("b"), ((F.col("sy") - slope * F.lit(sx)) / F.lit(n)).alias("a"))
    future = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("h")) \
        .withColumn("forecast_date", F.date_add(F.lit(last), F.col("h")))
    # past days of the same weekday: the latest is h - 7 * ceil(h / 7), then every seventh
    latest = F.col("h") - 7 * F.ceil(F.col("h") / 7)
    days = F.greatest(F.floor((latest + n - 1) / 7) + 1, F.lit(0))
    expected = days * F.col("a") + F.col("b") * (days * latest - 7 * days * (days - 1) / 2)
    sold = F.coalesce(F.try_element_at("sold", F.dayofweek("forecast_date")), F.lit(0.0))
    factor = F.when(expected > 0, sold / expected).otherwise(1.0)
    trend = F.col("a") + F.col("b") * F.col("h")
    return future.select("category", "forecast_date",
                         F.round(F.greatest(trend * factor, F.lit(0.0)), 2).alias("revenue_forecast"))


# Reference SQL (DuckDB) over the given tables.
REVENUE_BY_MONTH_CATEGORY_SQL = """
SELECT year(d.full_date)::BIGINT AS year, month(d.full_date)::BIGINT AS month, p.category,
       count(*)::BIGINT AS orders, sum(f.quantity)::BIGINT AS units,
       coalesce(round(sum(f.total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS revenue
FROM fact_orders f JOIN dim_date d USING (date_sk) JOIN dim_product p USING (product_sk)
GROUP BY ALL
"""
REVENUE_BY_CITY_SQL = """
SELECT l.location_sk, l.city, l.country, count(*)::BIGINT AS orders, count(DISTINCT c.customer_id)::BIGINT AS customers,
       coalesce(round(sum(f.total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS revenue
FROM fact_orders f JOIN dim_location l USING (location_sk) JOIN dim_customer c USING (customer_sk)
GROUP BY ALL
"""
REVENUE_ROLLUP_CALENDAR_SQL = """
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS level, year, quarter, month, count(*)::BIGINT AS orders,
       coalesce(round(sum(amt), 2)::DOUBLE, 0.0) AS revenue
FROM (SELECT year(d.full_date)::BIGINT AS year, quarter(d.full_date)::BIGINT AS quarter,
             month(d.full_date)::BIGINT AS month, f.total_amount::DECIMAL(28,6) AS amt
      FROM fact_orders f JOIN dim_date d USING (date_sk))
GROUP BY ROLLUP (year, quarter, month)
"""
TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, rank, product_id, product_name, revenue FROM (
  SELECT p.category, p.product_id, p.product_name, r.revenue,
         row_number() OVER (PARTITION BY p.category ORDER BY r.revenue DESC, p.product_id)::BIGINT AS rank
  FROM (SELECT product_sk, coalesce(round(sum(total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS revenue
        FROM fact_orders GROUP BY product_sk) r JOIN dim_product p USING (product_sk))
WHERE rank <= 5
"""
TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::BIGINT AS rank, customer_id, orders, revenue
FROM (SELECT c.customer_id, count(DISTINCT f.order_id)::BIGINT AS orders,
             coalesce(round(sum(f.total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS revenue
      FROM fact_orders f JOIN dim_customer c USING (customer_sk) GROUP BY c.customer_id)
ORDER BY revenue DESC, customer_id LIMIT 100
"""
NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH known AS (SELECT DISTINCT c.customer_id FROM dim_customer c
               WHERE c.customer_sk IN (SELECT customer_sk FROM fact_orders)),
daily AS (SELECT DISTINCT feed_date, customer_id FROM order_feed WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(feed_date) AS first_day FROM daily GROUP BY customer_id)
SELECT d.feed_date,
       count(*) FILTER (WHERE k.customer_id IS NULL AND d.feed_date = f.first_day)::BIGINT AS new_customers,
       count(*) FILTER (WHERE k.customer_id IS NOT NULL OR d.feed_date > f.first_day)::BIGINT AS returning_customers
FROM daily d JOIN firsts f USING (customer_id) LEFT JOIN known k USING (customer_id)
GROUP BY d.feed_date
"""
CANCELLATION_RATE_BY_CATEGORY_SQL = """
SELECT p.category, count(*)::BIGINT AS orders, count(*) FILTER (WHERE f.status = 'cancelled')::BIGINT AS cancelled,
       (count(*) FILTER (WHERE f.status = 'cancelled'))::DOUBLE / count(*) AS rate
FROM fact_orders f JOIN dim_product p USING (product_sk) GROUP BY p.category
"""
DAILY_STATUS_PIVOT_SQL = """
SELECT d.full_date,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled'))::BIGINT AS other,
       count(*)::BIGINT AS total
FROM fact_orders f JOIN dim_date d USING (date_sk) GROUP BY d.full_date
"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT year(d.full_date)::BIGINT AS year, month(d.full_date)::BIGINT AS month,
       count(DISTINCT c.customer_id)::BIGINT AS customers, count(DISTINCT f.customer_sk)::BIGINT AS versions,
       count(DISTINCT f.order_id)::BIGINT AS orders
FROM fact_orders f JOIN dim_date d USING (date_sk) JOIN dim_customer c USING (customer_sk) GROUP BY ALL
"""
FREQUENT_PRODUCTS_SQL = """
SELECT product_id, count(*)::BIGINT AS lines FROM order_feed WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM order_feed WHERE product_id IS NOT NULL)
"""
DAILY_ORDER_TREND_SQL = f"""
WITH staged AS (SELECT DISTINCT feed_date, order_id, customer_id, product_id, order_date, quantity, amount, status
                FROM ({typed_orders_sql()})),
daily AS (SELECT feed_date, count(*)::BIGINT AS orders, sum(amount::DECIMAL(28,6)) AS s FROM staged GROUP BY 1)
SELECT a.feed_date, a.orders, round(a.s, 2)::DOUBLE AS amount,
       round((SELECT avg(b.s) FROM daily b WHERE b.feed_date BETWEEN a.feed_date - 6 AND a.feed_date), 2)::DOUBLE
       AS avg7
FROM daily a
"""
SIGNUP_COHORT_RETENTION_SQL = f"""
WITH signups AS (
  SELECT customer_id, date_trunc('month', s) AS cohort FROM (
    SELECT customer_id, {SQL_DATE.format(c='signup_date')} AS s,
           row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC, source_file DESC, line_no DESC) AS rn
    FROM customer_feed
    WHERE customer_id IS NOT NULL AND ({SQL_DATE.format(c='signup_date')}) IS NOT NULL)
  WHERE rn = 1),
active AS (SELECT DISTINCT customer_id, date_trunc('month', {SQL_DATE.format(c='order_date')}) AS m FROM order_feed
           WHERE customer_id IS NOT NULL AND ({SQL_DATE.format(c='order_date')}) IS NOT NULL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS order_month,
       ((year(m) - year(cohort)) * 12 + month(m) - month(cohort))::BIGINT AS months_after,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM active JOIN signups USING (customer_id) GROUP BY ALL
"""
