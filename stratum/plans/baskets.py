"""What is bought together, and what customers may want next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.ranking import global_positions
from stratum.session import new_work_dir
from stratum.sources.tables import Tables

TOP_PAIRS = 100
TASK_PAIRS = 1_000_000  # so many pairs of products are counted in one task, on average
RECOMMENDATIONS = 10
#: Purchases after which a customer's own taste counts as much as what everybody buys.
TASTE_PURCHASES = 10


# ---------------------------------------------------------------- product pairs

def pair_counts(baskets: DataFrame) -> DataFrame:
    """For every two products, the number of baskets that hold both. baskets: basket and product, no row twice.

    Baskets are dealt to tasks by the number of pairs in them, since a task holds the counts of its pairs in memory.
    """
    sizes = baskets.groupBy("basket").agg(F.count("*").alias("n"))
    pairs = sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = max(-(-pairs // TASK_PAIRS), baskets.sparkSession.sparkContext.defaultParallelism)
    baskets = baskets.repartition(tasks, "basket")
    other = baskets.select("basket", F.col("product").alias("product_b"))
    return (baskets.withColumnRenamed("product", "product_a").join(other, "basket").where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))


def top_pairs(baskets: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The k pairs of products with most common baskets, exactly; ties by product_a, then product_b.

    Two products share at most as many baskets as the rarer one is in. So the pairs among the most frequent
    products are counted first; products in fewer baskets than the k-th of these pairs can't be in the result, which
    leaves few products of a large basket to pair.
    """
    order = [F.desc("baskets"), F.asc("product_a"), F.asc("product_b")]
    counts = baskets.groupBy("product").agg(F.count("*").alias("n"))
    frequent = counts.orderBy(F.desc("n"), "product").limit(2 * int(k ** 0.5) + 8)  # these have over k pairs
    found = pair_counts(baskets.join(frequent.select("product"), "product")).orderBy(*order).limit(k)
    pairs, least = found.agg(F.count("*"), F.min("baskets")).first()
    likely = counts.where(F.col("n") >= (least if pairs == k else 1)).select("product")
    return pair_counts(baskets.join(likely, "product")).orderBy(*order).limit(k)


def product_pairs_same_basket(spark: SparkSession, source_dir: str, k: int = TOP_PAIRS) -> DataFrame:
    """Product pairs most often bought by one customer on one day, over all orders whatever their status.

    Numbers stand for customers and products until the pairs are found, as they take less memory than the ids. Products
    are numbered in the order of their ids, so ties are broken alike.
    """
    t = Tables(spark, source_dir)
    names = global_positions(t["dim_product"].select("product_id").where("product_id IS NOT NULL").distinct(), [F.asc("product_id")], "product")
    products = t["dim_product"].select("product_sk", "product_id").join(names, "product_id").select("product_sk", "product")
    customers = t["dim_customer"].select(
        "customer_sk", F.min("customer_sk").over(Window.partitionBy("customer_id")).alias("customer"))
    bought = (t["fact_orders"].select("customer_sk", "product_sk", "date_sk").distinct()
              .join(t["dim_date"].select("date_sk", "full_date"), "date_sk")
              .join(customers, "customer_sk").join(products, "product_sk"))
    folder = f"{new_work_dir(spark, 'baskets')}/baskets"
    bought.select(F.struct("customer", "full_date").alias("basket"), "product").distinct().write.parquet(folder)
    pairs = top_pairs(spark.read.parquet(folder), k)
    for side in ("product_a", "product_b"):
        pairs = pairs.join(names.select(F.col("product").alias(side), F.col("product_id").alias(f"{side}_id")), side)
    return pairs.select(F.col("product_a_id").alias("product_a"), F.col("product_b_id").alias("product_b"), "baskets").orderBy(
        F.desc("baskets"), "product_a", "product_b")


# ---------------------------------------------------------------- recommendations

def recommend(purchases: DataFrame, products: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """For each customer the n products with the highest score that the customer has not bought yet.

    purchases: customer_id and product_id, no row twice; products: product_id and category. A product scores by
    its share of all customers' purchases within its category, times the customer's own share of purchases there, and
    by its share of all purchases; the more a customer has bought, the more the first part counts.

    Within a category, and over all products, scores follow the number of buyers. So the best ones of a customer are
    among the first of each of these lists, as many as the customer has bought from it and n more.
    """
    category = F.coalesce("category", F.lit("")).alias("category")
    buyers = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    known = products.select("product_id", category).join(buyers, "product_id", "left").fillna(0, ["buyers"])
    # the catalogue may be large, so its two lists are numbered over many tasks
    order = [F.desc("buyers"), F.asc("product_id")]
    listed = global_positions(global_positions(known, order, "overall"), [F.asc("category"), *order], "position")
    categories = listed.groupBy("category").agg((F.min("position") - 1).alias("before"), F.sum("buyers").alias("of_category"))
    ranked = listed.join(categories, "category").crossJoin(F.broadcast(categories.agg(F.sum("of_category").alias("of_all")))).select(
        *known.columns, (F.col("position") - F.col("before")).alias("place"), "overall",
        (F.col("buyers") / F.greatest("of_category", F.lit(1))).alias("in_category"),
        (F.col("buyers") / F.greatest("of_all", F.lit(1))).alias("in_all"))
    tastes = purchases.join(known.select("product_id", "category"), "product_id").groupBy("customer_id", "category").agg(
        F.count("*").alias("bought"))
    totals = tastes.groupBy("customer_id").agg(F.sum("bought").alias("total"))

    def first(count: str):
        return F.explode(F.sequence(F.lit(1).cast("long"), F.col(count) + n))
    own = tastes.select("customer_id", "category", first("bought").alias("place")).join(ranked, ["category", "place"])
    popular = totals.select("customer_id", first("total").alias("overall")).join(ranked, "overall")
    likely = own.select("customer_id", *ranked.columns).unionByName(popular.select("customer_id", *ranked.columns)) \
        .dropDuplicates(["customer_id", "product_id"]).join(purchases, ["customer_id", "product_id"], "left_anti")
    score = (F.coalesce("bought", F.lit(0)) * F.col("in_category") + TASTE_PURCHASES * F.col("in_all")) / (
        F.col("total") + TASTE_PURCHASES)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("product_id"))
    return (likely.join(tastes, ["customer_id", "category"], "left").join(totals, "customer_id")
            .withColumn("score", score).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= n)
            .select("customer_id", "rank", "product_id", "score"))


def recommend_products(spark: SparkSession, source_dir: str, n: int = RECOMMENDATIONS) -> DataFrame:
    """Products that each customer has not bought yet, learned from all customers' orders."""
    t = Tables(spark, source_dir)
    purchases = (t["fact_orders"].select("customer_sk", "product_sk").distinct()
                 .join(t["dim_customer"].select("customer_sk", "customer_id"), "customer_sk")
                 .join(t["dim_product"].select("product_sk", "product_id"), "product_sk")
                 .select("customer_id", "product_id").distinct())
    folder = f"{new_work_dir(spark, 'purchases')}/purchases"
    purchases.write.parquet(folder)
    return recommend(spark.read.parquet(folder), t["dim_product"], n)


# Reference SQL (DuckDB) over the given tables.
PRODUCT_PAIRS_SQL = f"""
WITH baskets AS (SELECT DISTINCT customer_id, full_date, product_id FROM fact_orders JOIN dim_customer USING (customer_sk)
                 JOIN dim_date USING (date_sk) JOIN dim_product USING (product_sk))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS baskets
FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.full_date = b.full_date AND a.product_id < b.product_id
GROUP BY ALL ORDER BY baskets DESC, product_a, product_b LIMIT {TOP_PAIRS}
"""
