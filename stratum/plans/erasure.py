"""Erasing names and e-mail addresses of customers who have not been active for long.

Sales stay: surrogate keys, cities and the fact are untouched, so that every total is the same as before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.records import pack_json, unpack_json
from stratum.plans.retail import FEED_COLUMNS, as_date, open_warehouse
from stratum.sources.store import Warehouse

INACTIVE_DAYS = 90
#: The fields to erase in each stored table that holds customers' details.
PERSONAL = {"dim_customer": ["customer_name", "email"], "published_dim_customer": ["customer_name", "email"],
            "raw_customers": ["name", "email"], "stg_customers": ["name", "email"]}


def inactive_customers(dim_customer: DataFrame, fact: DataFrame, dim_date: DataFrame, before: dt.date) -> DataFrame:
    """Ids of customers whose latest version start and latest order date are both earlier than `before`."""
    ordered = fact.select("customer_sk", "date_sk").distinct().join(dim_date.select("date_sk", "full_date"), "date_sk") \
        .groupBy("customer_sk").agg(F.max("full_date").alias("ordered"))
    active = F.max(F.greatest("effective_start_date", "ordered"))
    return dim_customer.join(ordered, "customer_sk", "left").groupBy("customer_id").agg(active.alias("last")).where(
        F.col("last") < F.lit(before)).select("customer_id")


def _erased(rows: DataFrame, customers: DataFrame, fields: list[str]) -> DataFrame:
    """The rows with NULL in `fields` where customer_id is among the customers."""
    marked = rows.join(customers.withColumn("_erase", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in fields else F.col(c) for c in rows.columns])


def _erased_records(raw: DataFrame, customers: DataFrame, fields: list[str]) -> DataFrame:
    """The same for raw records, whose fields are packed in JSON."""
    columns = FEED_COLUMNS["customers"]
    kept = [c for c in raw.columns if c != "raw_data"]
    fields_apart = raw.select(*kept, unpack_json("raw_data", columns).alias("_r")).select(*kept, "_r.*")
    return _erased(fields_apart, customers, fields).select(*kept, pack_json(columns).alias("raw_data")).select(raw.columns)


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Erase the customers' names and e-mail addresses from every stored table, in one commit.

    Quarantined lines hold neither. Older table versions still do: those that this warehouse object wrote are removed,
    and the folders of the others are returned, to be deleted by whoever keeps the storage.
    """
    names = [name for name in PERSONAL if name == "dim_customer" or warehouse.parts(name)]
    older = [path for name in names for path in warehouse.committed_paths(name)]
    run_id = warehouse.new_run_id()
    paths = {}
    for name in names:
        erase = _erased_records if name == "raw_customers" else _erased
        parts = [None] if name == "dim_customer" else list(warehouse.parts(name))
        written = {part: warehouse.write_version(
            f"{name}/{part or 'all'}", erase(warehouse.read(name, only=None if part is None else [part]), customers, PERSONAL[name]),
            run_id) for part in parts}
        paths[name] = written
    warehouse.commit(run_id, None, paths, completed=False)
    removed = warehouse.remove_replaced()
    return [path for path in older if path not in removed]


def erase_inactive_customers(spark: SparkSession, source_dir: str, as_of=dt.date(2026, 9, 30), days: int = INACTIVE_DAYS,
                             root: str | None = None) -> DataFrame:
    """The customer dimension after erasing everyone not active in the `days` days before as_of."""
    warehouse = open_warehouse(spark, source_dir, root)
    before = as_date(as_of) - dt.timedelta(days=days)
    inactive = inactive_customers(warehouse["dim_customer"], warehouse["fact_orders"], warehouse["dim_date"], before)
    erase_customers(warehouse, inactive)
    return warehouse["dim_customer"]


# Reference SQL (DuckDB) over the given tables, for the default date and number of days.
ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH inactive AS (
  SELECT c.customer_id, TRUE AS erase FROM dim_customer c LEFT JOIN fact_orders f USING (customer_sk) LEFT JOIN dim_date d USING (date_sk)
  GROUP BY c.customer_id
  HAVING greatest(max(c.effective_start_date), max(d.full_date)) < DATE '2026-09-30' - {INACTIVE_DAYS})
SELECT customer_sk, customer_id, CASE WHEN i.erase IS NULL THEN customer_name END AS customer_name,
       CASE WHEN i.erase IS NULL THEN email END AS email, city, effective_start_date, effective_end_date, is_current
FROM dim_customer LEFT JOIN inactive i USING (customer_id)
"""
