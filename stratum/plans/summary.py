"""The run summary: whole-fact totals, the per-status line, the top category and the report text.

Every figure is an aggregate over the fact. Its rows meet the product's category
before they are summed up, so that a few categories are shuffled and not every
task's products. The single summary row is assembled from
one-row aggregates with scalar subqueries; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.money import cents, exact_sum, rounded_sum, with_commas
from stratum.plans.retail import SUMMARY_COLUMNS, as_date, open_warehouse
from stratum.sources.tables import Tables

# Shown in place of a missing label.
MISSING_LABEL = "N/A"
ITEM_SEPARATOR = " | "


def kpi_totals_row(fact: DataFrame) -> DataFrame:
    """One row: order rows, rounded revenue, distinct customer and product keys."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        rounded_sum("total_amount").alias("total_revenue"),
        F.countDistinct("customer_sk").alias("unique_customers"),
        F.countDistinct("product_sk").alias("unique_products"))


def per_status(fact: DataFrame) -> DataFrame:
    """status, cnt, exact revenue per exact status text (NULL a group)."""
    return fact.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"), exact_sum("total_amount").alias("_rev"))


def status_breakdown_rows(fact: DataFrame) -> DataFrame:
    """Per status: cnt, rounded rev, and rank by cnt descending then status ascending, NULL last."""
    groups = per_status(fact)
    # One row per distinct status: the ranking window sees a handful of rows.
    order = Window.orderBy(F.col("cnt").desc(), F.col("status").asc_nulls_last())
    return groups.select("status", "cnt", F.coalesce(cents("_rev"), F.lit(0.0)).alias("rev"),
                         F.row_number().over(order).cast("bigint").alias("rank"))


def status_item(status: Column, cnt: Column, rev: Column) -> Column:
    """'status: N orders (INR X)' with thousands separators."""
    return F.format_string("%s: %s orders (INR %s)", F.coalesce(status, F.lit(MISSING_LABEL)),
                           F.format_number(cnt, 0), with_commas(F.coalesce(rev, F.lit(0)), 2))


def status_line() -> Column:
    """Aggregate of per_status rows: the report line joining every status item, largest count first; '' without rows."""
    items = F.struct((-F.col("cnt")).alias("k1"), F.col("status").isNull().alias("k2"), F.col("status").alias("k3"),
                     status_item(F.col("status"), F.col("cnt"), F.col("_rev")).alias("item"))
    ordered = F.sort_array(F.collect_list(items))
    return F.coalesce(F.array_join(F.transform(ordered, lambda s: s["item"]), ITEM_SEPARATOR), F.lit(""))


def status_line_row(fact: DataFrame) -> DataFrame:
    """One row with the report line of the fact."""
    return per_status(fact).agg(status_line().alias("line"))


def category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Exact revenue per present product category (NULL a group); unmatched fact rows drop out."""
    return (fact.select("product_sk", "total_amount").join(dim_product.select("product_sk", "category"), "product_sk")
            .groupBy("category").agg(exact_sum("total_amount").alias("_rev")))


def top_category_row(fact: DataFrame, dim_product: DataFrame, k: int = 1) -> DataFrame:
    """The category (or k categories) with the highest rounded revenue; ties to the smallest text, NULL last."""
    revenue = category_revenue(fact, dim_product).select("category", F.coalesce(cents("_rev"), F.lit(0.0)).alias("rev"))
    return revenue.orderBy(F.col("rev").desc(), F.col("category").asc_nulls_last()).limit(k)


def summary_row(fact: DataFrame, dim_product: DataFrame, run_date) -> DataFrame:
    """The one summary row of a run date over the whole fact (cumulative, cancelled included)."""
    top = top_category_row(fact, dim_product).select(F.struct("category", "rev")).scalar()
    top_label, top_rev = top["category"], top["rev"]
    line = status_line_row(fact).select("line").scalar()
    return kpi_totals_row(fact).select(
        F.lit(run_date).cast("date").alias("run_date"),
        "total_orders", "total_revenue", "unique_customers", "unique_products",
        F.coalesce(top_label, F.lit(MISSING_LABEL)).alias("top_category"),
        F.coalesce(top_rev, F.lit(0.0)).alias("top_category_rev"),
        F.coalesce(line, F.lit("")).alias("status_breakdown"),
        F.localtimestamp().alias("created_at"))


def replace_summary(run_summary: DataFrame, fact: DataFrame, dim_product: DataFrame, run_date) -> DataFrame:
    """The whole new run summary: other dates unchanged, the row of run_date replaced."""
    run_date = as_date(run_date)
    others = run_summary.where(~F.col("run_date").eqNullSafe(F.lit(run_date)))
    return others.select(*SUMMARY_COLUMNS).unionByName(summary_row(fact, dim_product, run_date))


def report_text(run_summary: DataFrame) -> DataFrame:
    """The plain-text report body of each summary row."""
    def number(c):
        return F.format_number(F.coalesce(F.col(c), F.lit(0)), 0)

    def money(c):
        return with_commas(F.coalesce(F.col(c), F.lit(0.0)), 2)

    def text(c):
        return F.coalesce(F.col(c), F.lit(MISSING_LABEL))
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("Success report task complete for "),
                 F.coalesce(F.date_format("run_date", "yyyy-MM-dd"), F.lit(MISSING_LABEL))),
        F.concat(F.lit("  Total orders    : "), number("total_orders")),
        F.concat(F.lit("  Total revenue   : INR "), money("total_revenue")),
        F.concat(F.lit("  Unique customers: "), number("unique_customers")),
        F.concat(F.lit("  Top category    : "), text("top_category"), F.lit(" (INR "), money("top_category_rev"),
                 F.lit(")")))
    return run_summary.select("run_date", report.alias("report"))


# ---------------------------------------------------------------- jobs over a folder of tables

def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_totals_row(Tables(spark, source_dir)["fact_orders"])


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_breakdown_rows(Tables(spark, source_dir)["fact_orders"])


def status_summary_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_line_row(Tables(spark, source_dir)["fact_orders"])


def top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return top_category_row(t["fact_orders"], t["dim_product"])


def daily_summary(spark: SparkSession, source_dir: str, run_date: dt.date | str | None = None,
                  root: str | None = None) -> DataFrame:
    """The whole stored run summary after replacing the row of run_date (default: the day after the last row)."""
    t = open_warehouse(spark, source_dir, root)
    if run_date is None:
        last = t["run_summary"].agg(F.max("run_date")).first()[0]
        run_date = (last or dt.date.today()) + dt.timedelta(days=1)
    t.replace({"run_summary": replace_summary(t["run_summary"], t["fact_orders"], t["dim_product"], run_date)})
    return t["run_summary"]


def summary_report_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_text(Tables(spark, source_dir)["run_summary"])


# Reference SQL (DuckDB) for the whole-fact totals, over a view named fact_orders.
KPI_TOTALS_SQL = """
SELECT count(*)::BIGINT AS total_orders,
       coalesce(round(sum(total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS total_revenue,
       count(DISTINCT customer_sk)::BIGINT AS unique_customers,
       count(DISTINCT product_sk)::BIGINT AS unique_products
FROM fact_orders
"""
STATUS_BREAKDOWN_SQL = """
SELECT status, cnt, rev, row_number() OVER (ORDER BY cnt DESC, status ASC NULLS LAST)::BIGINT AS rank
FROM (SELECT status, count(*)::BIGINT AS cnt,
             coalesce(round(sum(total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS rev
      FROM fact_orders GROUP BY status)
"""
STATUS_SUMMARY_LINE_SQL = """
SELECT coalesce(string_agg(coalesce(status, 'N/A') || ': ' || format('{:,}', cnt) || ' orders (INR '
                           || format('{:,.2f}', rev) || ')', ' | ' ORDER BY cnt DESC, status ASC NULLS LAST), '')
       AS line
FROM (SELECT status, count(*) AS cnt, coalesce(round(sum(total_amount::DECIMAL(28,6)), 2)::DOUBLE, 0.0) AS rev
      FROM fact_orders GROUP BY status)
"""
TOP_CATEGORY_SQL = """
SELECT p.category, round(sum(f.total_amount::DECIMAL(28,6)), 2)::DOUBLE AS rev
FROM fact_orders f JOIN dim_product p USING (product_sk)
GROUP BY p.category ORDER BY rev DESC, p.category ASC NULLS LAST LIMIT 1
"""
SUMMARY_REPORT_TEXT_SQL = """
SELECT run_date,
       'Success report task complete for ' || coalesce(strftime(run_date, '%Y-%m-%d'), 'N/A') || chr(10) ||
       '  Total orders    : ' || format('{:,}', coalesce(total_orders, 0)) || chr(10) ||
       '  Total revenue   : INR ' || format('{:,.2f}', coalesce(total_revenue, 0.0)) || chr(10) ||
       '  Unique customers: ' || format('{:,}', coalesce(unique_customers, 0)) || chr(10) ||
       '  Top category    : ' || coalesce(top_category, 'N/A') || ' (INR '
       || format('{:,.2f}', coalesce(top_category_rev, 0.0)) || ')' AS report
FROM run_summary
"""
