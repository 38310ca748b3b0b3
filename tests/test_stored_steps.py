"""Single steps of the daily load write their tables, and a second run replaces them."""

import pytest
from pyspark.sql import functions as F

from shop_days import DAYS, open_shop
from stratum.plans import staging
from tables import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    line = (DAYS[0], "f.csv", 1)
    return write_tables(spark, str(tmp_path_factory.mktemp("steps")), {
        "customer_feed": [(*line, "C1", "Ann", "a@x.in", "Pune", "2023-02-30")],
        "product_feed": [(*line, "P1", "Lamp", "Home", "N/A"), (DAYS[1], "g.csv", 1, "P1", "Lamp", "Light", "5.00")],
        "order_feed": [(*line, "O1", "C1", "P1", "2024-03-01", "x", "5.00", "completed"),
                       (DAYS[1], "g.csv", 7, "O1", "C1", "P1", "2024/03/01", "1", "5.00", "completed")],
        "dim_product": [(4, "P1", "Lamp", "Old", 1.0)], "fact_orders": [(1, "O0", 1, 4, 20240301, 1, 2, 10.0, "completed")]})


def test_all_days_are_stored_by_day(spark, folder, tmp_path):
    staged = staging.stage_orders_all_days(spark, folder, str(tmp_path))
    assert staged.count() == 2
    assert len(list(tmp_path.glob("stg_orders_by_day/*/feed_date=*"))) == 2
    bad = open_shop(spark, tmp_path, folder)["quarantine_orders_by_day"].select("line_no", "column_name", "value").collect()
    assert sorted(map(tuple, bad)) == [(1, "quantity", "x"), (7, "order_date", "2024/03/01")]


def test_rows_of_stored_parts_are_written_without_a_shuffle(spark, folder, tmp_path):
    warehouse = open_shop(spark, tmp_path, folder)
    old = spark.range(6).select("id", (F.col("id") % 2).alias("part")).repartition(3)
    warehouse.commit("a", None, {"t": warehouse.write_parts("t", old, "a", "part")})
    kept = warehouse.read("t").where("id > 1").withColumn("part", F.col("id") % 2)
    new = spark.range(10, 12).select("id", F.lit(1).alias("part"))
    found = warehouse.write_parts("t", new, "b", "part", gathered=kept)
    assert sorted(found) == [0, 1]
    assert sorted(r.id for r in spark.read.parquet(found[1]).collect()) == [3, 5, 10, 11]
    assert sorted(r.id for r in spark.read.parquet(found[0]).collect()) == [2, 4]


def test_tables_are_stored_with_the_denser_compression(spark, folder, tmp_path):
    warehouse = open_shop(spark, tmp_path, folder)
    rows = spark.range(3).selectExpr("id", "id AS part")
    warehouse.write_version("whole", rows, "a")
    warehouse.write_parts("cut", rows, "a", "part")
    files = [p.name for p in tmp_path.rglob("part-*.parquet")]
    assert len(files) > 3 and all(name.endswith(".zstd.parquet") for name in files)
