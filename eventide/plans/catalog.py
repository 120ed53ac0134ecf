"""Catalogue and order-item jobs: latest products, product lookup, item joins,
reconciliation and per-product totals.

The product catalogue is small and bounded (a fixed number of products plus
reloads), so after reducing it to one line per product it is shipped to every task
behind a row-count check; everything else is a shuffle join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import parse as P
from eventide.functions.records import ARRIVAL_ORDER, parse_items, parse_orders
from eventide.operators.relational import earliest_by, equi_join, latest_by, lookup
from eventide.plans.orders import (CREATION_OUTCOMES_SQL, ORDERS_PARSED_SQL, creations,
                                   parsed_orders, payment_matches_of)
from eventide.session import use_utc
from eventide.sources.tables import distinct_messages, read_table

# Text given to an item whose product is not in the catalogue ("no value yet").
NO_PRODUCT_TEXT = "暂时没有值"
TIES = ["topic_partition", "msg_offset"]


def latest_products(products: DataFrame) -> DataFrame:
    """One catalogue row per product id: the most recently loaded one."""
    return latest_by(products, ["product_id"], ["loaded_seq"], ["line", "loaded_seq"])


def products_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded catalogue line of every product."""
    return latest_products(read_table(spark, data_dir, "products")).select(
        "product_id", "line", "loaded_seq")


def items_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item message with its product's catalogue line, or a default text.

    The product key is field 2 of the message, exact. The reduced catalogue has one
    row per product, so every item yields exactly one row.
    """
    items = distinct_messages(read_table(spark, data_dir, "order_item_lines"))
    dim = latest_products(read_table(spark, data_dir, "products"))
    key = P.field(P.fields("value"), 2)
    return lookup(items, key, dim, "product_id", "line", "product_line",
                  NO_PRODUCT_TEXT).select(*TIES, "value", "product_line")


def valid_items(order_item_lines: DataFrame) -> DataFrame:
    return parse_items(distinct_messages(order_item_lines)).where("valid")


def items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items joined to the creations of their orders (inner equi-join on order id)."""
    use_utc(spark)
    items = valid_items(read_table(spark, data_dir, "order_item_lines")).select(
        F.col("topic_partition").alias("item_partition"),
        F.col("msg_offset").alias("item_offset"), "order_id", "product_id", "qty", "amount")
    made = creations(read_table(spark, data_dir, "order_lines")).select(
        "order_id", F.col("event_time").alias("created_time"),
        F.col("topic_partition").alias("create_partition"),
        F.col("msg_offset").alias("create_offset"))
    return equi_join(items, made, ["order_id"]).select(
        "item_partition", "item_offset", "order_id", "product_id", "qty", "amount",
        "created_time", "create_partition", "create_offset")


def items_orders_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id: item messages, creations and payments, from either side."""
    use_utc(spark)
    items = distinct_messages(read_table(spark, data_dir, "order_item_lines"))
    oid = P.trimmed(P.fields("value"), 1)
    left = (items.select(oid.alias("order_id")).where(F.col("order_id") != "")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("items")))
    right = (parsed_orders(read_table(spark, data_dir, "order_lines"))
             .groupBy("order_id")
             .agg(F.count_if(F.col("status") == "1").alias("creations"),
                  F.count_if(F.col("status") == "2").alias("payments")))
    return equi_join(left, right, ["order_id"], "full").select(
        "order_id", "items", "creations", "payments")


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: items, quantity sum and amount sum, minimum and maximum."""
    items = valid_items(read_table(spark, data_dir, "order_item_lines")).where(
        F.col("product_id") != "")
    return (items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum(F.col("qty").cast("bigint")).alias("qty_sum"),
                 F.sum("amount").alias("amount_sum"), F.min("amount").alias("amount_min"),
                 F.max("amount").alias("amount_max")))


def numbered_items(order_item_lines: DataFrame) -> DataFrame:
    """Valid items, one per item number: an item sent again counts as first received."""
    items = parse_items(order_item_lines).where("valid").withColumn(
        "item_no", P.trimmed(P.fields("value"), 0))
    return earliest_by(items, ["item_no"], ARRIVAL_ORDER,
                       ["order_id", "product_id", "qty", "amount"])


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with the ``category`` of their product, or a default text."""
    dim = latest_products(products).withColumn("category", P.trimmed(P.fields("line"), 2))
    return lookup(items, F.col("product_id"), dim, "product_id", "category", "category",
                  NO_PRODUCT_TEXT)


def category_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and product category: orders, items, units and revenue of paid orders.

    An item sent again under the same number counts once, as first received. The day of
    an order is that of its earliest payment.
    """
    use_utc(spark)
    sold = numbered_items(read_table(spark, data_dir, "order_item_lines"))
    paid = (payment_matches_of(read_table(spark, data_dir, "order_lines")).groupBy("order_id")
            .agg(P.utc_day(F.min("paid_time")).alias("day")))
    named = with_category(equi_join(sold, paid, ["order_id"]),
                          read_table(spark, data_dir, "products"))
    return named.groupBy("day", "category").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
        F.sum(F.col("qty").cast("bigint")).alias("units"), F.sum("amount").alias("revenue"))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per order: creation, payment, last status and price, items, categories.

    An order is known from its messages, its items or both. Messages and items are reduced
    to one row per order, partly before they are shuffled, and only then joined.
    """
    use_utc(spark)
    lines = read_table(spark, data_dir, "order_lines")
    arrival = F.struct(*ARRIVAL_ORDER)
    # Copies of a message change neither a minimum nor a last value, so they may stay.
    messages = parse_orders(lines).where("valid").groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "1", F.col("event_time"))).alias("created_time"),
        F.max_by("status", arrival).alias("status"),
        F.max_by("price", F.when(F.col("price").isNotNull(), arrival)).alias("price"))
    paid = payment_matches_of(lines).groupBy("order_id").agg(F.min("paid_time").alias("paid_time"))
    items = numbered_items(read_table(spark, data_dir, "order_item_lines")).where("order_id <> ''")
    bought = with_category(items, read_table(spark, data_dir, "products")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("qty").cast("bigint")).alias("units"),
        F.sum("amount").alias("item_amount"),
        F.array_sort(F.collect_set("category")).alias("categories"))
    facts = equi_join(equi_join(messages, paid, ["order_id"], "left"), bought, ["order_id"], "full")
    none = {"items": "0L", "units": "0L", "item_amount": "CAST(0 AS DECIMAL(28, 2))",
            "categories": "CAST(array() AS ARRAY<STRING>)"}
    return facts.select("order_id", "created_time", "paid_time", "status", "price",
                        *[F.coalesce(c, F.expr(empty)).alias(c) for c, empty in none.items()])


# Reference SQL (DuckDB) over the raw tables, used by the tests.
PRODUCTS_LATEST_SQL = """
SELECT product_id, arg_max(line, loaded_seq) AS line, max(loaded_seq) AS loaded_seq
FROM products GROUP BY 1
"""

ITEMS_PRODUCT_LOOKUP_SQL = """
WITH msg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM order_item_lines),
p AS (SELECT product_id, arg_max(line, loaded_seq) AS line FROM products GROUP BY 1)
SELECT m.topic_partition, m.msg_offset, m.value,
       coalesce(p.line, '暂时没有值') AS product_line
FROM msg m LEFT JOIN p ON p.product_id = string_split(m.value, ',')[3]
"""

ITEMS_CTES = r"""
imsg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM order_item_lines),
isp AS (SELECT *, string_split(value, ',') AS f FROM imsg),
items AS (
  SELECT topic_partition, msg_offset, trim(f[2]) AS order_id, trim(f[3]) AS product_id,
         CAST(trim(f[4]) AS INTEGER) AS qty, CAST(trim(f[5]) AS DECIMAL(18,2)) AS amount
  FROM isp
  WHERE len(f) >= 5 AND regexp_full_match(trim(f[4]), '[+-]?\d+')
    AND TRY_CAST(trim(f[4]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(f[5]), '[+-]?(\d+\.?\d*|\.\d+)')
    AND TRY_CAST(trim(f[5]) AS DECIMAL(18,2)) IS NOT NULL)
"""

ITEMS_PARSED_SQL = "WITH " + ITEMS_CTES

ITEM_TOTALS_SQL = ITEMS_PARSED_SQL + """
SELECT product_id, count(*) AS items, sum(qty) AS qty_sum,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max
FROM items WHERE product_id <> '' GROUP BY 1
"""

ITEMS_WITH_ORDERS_SQL = ORDERS_PARSED_SQL + ", " + ITEMS_CTES + """
SELECT i.topic_partition AS item_partition, i.msg_offset AS item_offset, i.order_id,
       i.product_id, i.qty, i.amount, o.event_time AS created_time,
       o.topic_partition AS create_partition, o.msg_offset AS create_offset
FROM items i JOIN orders o ON o.order_id = i.order_id AND o.status = '1'
"""

ITEMS_ORDERS_FULL_JOIN_SQL = ORDERS_PARSED_SQL + """,
imsg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM order_item_lines),
l AS (SELECT trim(string_split(value, ',')[2]) AS order_id, count(*) AS items FROM imsg
      WHERE trim(string_split(value, ',')[2]) <> '' GROUP BY 1),
r AS (SELECT order_id, count(*) FILTER (WHERE status = '1') AS creations,
             count(*) FILTER (WHERE status = '2') AS payments FROM orders GROUP BY 1)
SELECT coalesce(l.order_id, r.order_id) AS order_id, l.items, r.creations, r.payments
FROM l FULL JOIN r ON l.order_id = r.order_id
"""

SOLD_ITEMS_SQL = CREATION_OUTCOMES_SQL + ", " + ITEMS_CTES + """,
numbered AS (
  SELECT i.*, trim(string_split(m.value, ',')[1]) AS item_no, m.broker_ts
  FROM items i JOIN imsg m USING (topic_partition, msg_offset)),
sold AS (
  SELECT DISTINCT ON (item_no) * FROM numbered
  ORDER BY item_no, broker_ts, topic_partition, msg_offset),
paid AS (SELECT order_id, min(paid_time) AS paid_time FROM outcome WHERE matched GROUP BY 1),
dim AS (
  SELECT product_id, trim(string_split(arg_max(line, loaded_seq), ',')[3]) AS category
  FROM products GROUP BY 1)
"""

CATEGORY_SALES_DAILY_SQL = SOLD_ITEMS_SQL + """
SELECT CAST(paid_time AS DATE) AS day, coalesce(category, '暂时没有值') AS category,
       count(DISTINCT order_id) AS orders, count(*) AS items, sum(qty) AS units,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM sold JOIN paid USING (order_id) LEFT JOIN dim USING (product_id)
GROUP BY 1, 2
"""

ORDER_FACTS_SQL = SOLD_ITEMS_SQL + """,
ids AS (SELECT order_id FROM orders UNION SELECT order_id FROM sold WHERE order_id <> ''),
bought AS (
  SELECT order_id, count(*) AS items, sum(qty) AS units, sum(amount) AS item_amount,
         list_sort(list(DISTINCT coalesce(category, '暂时没有值'))) AS categories
  FROM sold LEFT JOIN dim USING (product_id) GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY broker_ts, topic_partition, msg_offset) AS n FROM orders)
SELECT order_id,
       (SELECT min(event_time) FROM orders o WHERE o.order_id = ids.order_id AND status = '1')
         AS created_time,
       paid_time,
       (SELECT max_by(status, n) FROM ranked r WHERE r.order_id = ids.order_id) AS status,
       (SELECT max_by(price, n) FROM ranked r WHERE r.order_id = ids.order_id
          AND price IS NOT NULL) AS price,
       coalesce(items, 0) AS items, coalesce(units, 0) AS units,
       CAST(coalesce(item_amount, 0) AS DECIMAL(28,2)) AS item_amount,
       coalesce(categories, []) AS categories
FROM ids LEFT JOIN paid USING (order_id) LEFT JOIN bought USING (order_id)
"""
