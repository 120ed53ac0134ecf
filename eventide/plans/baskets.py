"""Products bought together, from the items of paid orders.

Pairs are counted order by order. An order of very many products has too many pairs to list,
so such orders are compared by product: products that lie in the same large orders share all
their counts there, and only the first few of them can be among anyone's best partners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.relational import broadcast_if_bounded, equi_join
from eventide.plans.catalog import SOLD_ITEMS_SQL, numbered_items
from eventide.plans.orders import payment_matches_of
from eventide.session import run_dir, use_utc
from eventide.sources.tables import read_table

#: Products of an order up to which its pairs are listed.
LISTED_PRODUCTS = 1_000
PLACES = 10


def listed_pairs(baskets: DataFrame) -> DataFrame:
    """In how many orders each ordered pair of products lies, for orders of bounded size."""
    products = baskets.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"))
    first = products.select("products", F.posexplode("products").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("listed"))
    both_ways = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    return counts.select(F.explode(both_ways).alias("pair"), "listed").select("pair.*", "listed")


def first_partners(memberships: DataFrame, places: int) -> DataFrame:
    """Partners that can be a product's best ones by large orders alone.

    ``memberships`` has each product with ``large``, the sorted list of its large orders.
    Products with equal lists form a class, named by its first product. A class needs one
    partner more than there are places, as a product is no partner of its own.
    """
    of_class = Window.partitionBy("large").orderBy("product_id")
    leaders = (memberships.withColumn("nth", F.row_number().over(of_class))
               .where(F.col("nth") <= places + 1))
    classes = leaders.where("nth = 1").select(
        F.col("product_id").alias("class"), "large", F.explode("large").alias("order_id"))
    others = classes.select(F.col("large").alias("other_large"), F.col("class").alias("other"), "order_id")
    shared = (classes.join(others, "order_id").groupBy("class", "other")
              .agg(F.count(F.lit(1)).alias("shared"), F.first("large").alias("large"),
                   F.first("other_large").alias("other_large")))
    partners = shared.join(leaders.select(F.col("large").alias("other_large"),
                                          F.col("product_id").alias("other_product_id")), "other_large")
    best = Window.partitionBy("class").orderBy(F.desc("shared"), "other_product_id")
    kept = (partners.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= places + 1)
            .select("large", "other_product_id"))
    return (memberships.join(kept, "large").where("product_id <> other_product_id")
            .select("product_id", "other_product_id", F.lit(0).cast("bigint").alias("listed")))


def pair_counts(baskets: DataFrame, listed_products: int = LISTED_PRODUCTS,
                places: int = PLACES) -> DataFrame:
    """``orders_together`` of product pairs, with at least the best ``places`` of each product.

    ``baskets`` holds each product of an order once. ``listed_products`` changes the way
    pairs are counted, not the counts.
    """
    large = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
             .where(F.col("products") > listed_products).select("order_id"))
    if large.isEmpty():
        return listed_pairs(baskets).withColumnRenamed("listed", "orders_together")
    large = broadcast_if_bounded(large)
    memberships = (baskets.join(large, "order_id", "left_semi").groupBy("product_id")
                   .agg(F.array_sort(F.collect_set("order_id")).alias("large")))
    found = (listed_pairs(baskets.join(large, "order_id", "left_anti"))
             .unionByName(first_partners(memberships, places))
             .groupBy("product_id", "other_product_id").agg(F.max("listed").alias("listed")))
    others = memberships.select(F.col("product_id").alias("other_product_id"),
                                F.col("large").alias("other_large"))
    shared = F.coalesce(F.size(F.array_intersect("large", "other_large")), F.lit(0))
    return (found.join(memberships, "product_id", "left").join(others, "other_product_id", "left")
            .select("product_id", "other_product_id",
                    (F.col("listed") + F.when(F.col("large").isNull() | F.col("other_large").isNull(), 0)
                     .otherwise(shared)).alias("orders_together")))


def best_partners(baskets: DataFrame, listed_products: int = LISTED_PRODUCTS,
                  places: int = PLACES) -> DataFrame:
    """The ``places`` products that most often lie in the same orders as each product.

    Ties go to the first product id in code-point order.
    """
    together = pair_counts(baskets, listed_products, places)
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    ranked = together.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places)
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return equi_join(ranked, sold, ["product_id"]).select(
        "product_id", "place", "other_product_id", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("share"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others most often bought in the same paid orders.

    The products of each order are written once, as several steps start from them.
    """
    use_utc(spark)
    items = numbered_items(read_table(spark, data_dir, "order_item_lines")).where("product_id <> ''")
    paid = payment_matches_of(read_table(spark, data_dir, "order_lines")).select("order_id")
    path = f"{run_dir(spark, 'products_bought_together')}/baskets"
    (items.join(paid, "order_id", "left_semi").select("order_id", "product_id").distinct()
     .write.parquet(path))
    return best_partners(spark.read.parquet(path))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
BOUGHT_TOGETHER_SQL = SOLD_ITEMS_SQL + """,
basket AS (SELECT DISTINCT order_id, product_id FROM sold JOIN paid USING (order_id)
           WHERE product_id <> ''),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
          FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
          GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id
         ORDER BY orders_together DESC, other_product_id) AS place,
       other_product_id, orders_together,
       orders_together / (SELECT count(*) FROM basket b WHERE b.product_id = p.product_id) AS share
FROM pairs p QUALIFY place <= 10
"""
