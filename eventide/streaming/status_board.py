"""A live board of order statuses on top of a change log.

Spark's state store keeps the messages of every order as an aggregate, each with the time of
the batch that brought it. For every order with new messages the log gets what these change:
moves that are new with weight 1, moves that no longer stand with weight -1. Messages may
land in any order and repeatedly. All of this is column work; no order costs a call of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.records import ARRIVAL_ORDER, parse_orders
from eventide.plans.orders import ORDERS_PARSED_SQL
from eventide.session import run_dir, use_utc
from eventide.sinks.stores import path_exists
from eventide.streaming import landed

CHANGES = "order_id string, moved_us bigint, status string, is_add boolean, weight int"
WRITES = "batch bigint, attempt string"


def moves(messages: Column) -> Column:
    """The moves of one order, its messages given in order: the message's place, the status, and
    whether the order takes the status on or leaves it."""
    def place(m: Column) -> list[Column]:
        return [m[c].alias(c) for c in ARRIVAL_ORDER]

    moved = F.filter(messages, lambda m, i: ~m["status"].eqNullSafe(F.get(messages, i - 1)["status"]))
    taken = F.transform(moved, lambda m: F.struct(
        *place(m), m["status"].alias("status"), F.lit(True).alias("is_add")))
    left = F.transform(moved, lambda m, i: F.struct(
        *place(m), F.get(moved, i - 1)["status"].alias("status"), F.lit(False).alias("is_add")))
    return F.concat(taken, F.filter(left, lambda m: m["status"].isNotNull()))


def log_changes(orders: DataFrame) -> DataFrame:
    """What the newest messages of each order change in its moves.

    ``messages`` has a struct per message and time it was ``seen``; a message that was
    delivered again counts from the first time on.
    """
    def same(a: Column, b: Column) -> Column:
        return F.struct(*[a[c] for c in ARRIVAL_ORDER]).eqNullSafe(F.struct(*[b[c] for c in ARRIVAL_ORDER]))

    newest = F.array_max(F.transform("messages", lambda m: m["seen"]))
    ordered = orders.select("order_id", newest.alias("newest"), F.array_sort("messages").alias("messages"))
    known = ordered.withColumn("messages", F.filter(
        "messages", lambda m, i: (i == 0) | ~same(m, F.get("messages", i - 1))))
    judged = known.select(
        "order_id", moves(F.col("messages")).alias("after"),
        moves(F.filter("messages", lambda m: m["seen"] < F.col("newest"))).alias("before"))

    def weighed(some: str, less: str, weight: int) -> Column:
        return F.transform(F.array_except(some, less), lambda m: F.struct(
            F.unix_micros(m["broker_ts"]).alias("moved_us"), m["status"].alias("status"),
            m["is_add"].alias("is_add"), F.lit(weight).alias("weight")))

    changes = F.concat(weighed("after", "before", 1), weighed("before", "after", -1))
    return judged.select("order_id", F.inline(changes))


def board_of(log: DataFrame) -> DataFrame:
    """Per hour and status: orders that moved in and out, and those standing at its end."""
    hour = F.date_trunc("hour", F.timestamp_micros("moved_us"))
    weight = F.col("weight")
    moved = log.groupBy(hour.alias("hour_start"), "status").agg(
        F.sum(F.when(F.col("is_add"), weight).otherwise(0)).alias("moved_in"),
        F.sum(F.when(F.col("is_add"), 0).otherwise(weight)).alias("moved_out"))
    so_far = Window.partitionBy("status").orderBy("hour_start")
    return moved.where("moved_in > 0 OR moved_out > 0").withColumn(
        "standing", F.sum(F.col("moved_in") - F.col("moved_out")).over(so_far))


def order_status_board_stream(spark: SparkSession, data_dir: str, base: str | None = None
                              ) -> DataFrame:
    """Orders that moved into and out of each status by hour, and those standing in it."""
    use_utc(spark)
    base = base or run_dir(spark, "order_status_board_stream")
    orders = parse_orders(landed.topic_stream(spark, data_dir, "order_lines")).where("valid")
    # Within a batch the current time is one value, also when the batch is repeated.
    seen = orders.select("order_id", *ARRIVAL_ORDER, "status", F.current_timestamp().alias("seen"))
    message = F.struct(*ARRIVAL_ORDER, "status", "seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        """Append the changes; they count once the list of writes names them."""
        attempt = uuid.uuid4().hex
        log_changes(batch).write.parquet(f"{base}/changes/batch={batch_id}/attempt={attempt}")
        (batch.sparkSession.createDataFrame([(batch_id, attempt)], WRITES).coalesce(1)
         .write.mode("append").parquet(f"{base}/writes"))

    (seen.groupBy("order_id").agg(F.collect_set(message).alias("messages"))
     .writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", f"{base}/progress").trigger(availableNow=True)
     .start().awaitTermination())
    if not path_exists(spark, f"{base}/writes"):
        return board_of(spark.createDataFrame([], CHANGES))
    valid = spark.read.parquet(f"{base}/writes").groupBy("batch").agg(F.max("attempt").alias("attempt"))
    log = spark.read.schema(f"{CHANGES}, {WRITES}").parquet(f"{base}/changes")
    return board_of(log.join(F.broadcast(valid), ["batch", "attempt"]))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
STATUS_BOARD_SQL = ORDERS_PARSED_SQL + """,
seq AS (SELECT *, lag(status) OVER (PARTITION BY order_id
                                    ORDER BY broker_ts, topic_partition, msg_offset) AS old FROM orders),
moved AS (
  SELECT date_trunc('hour', broker_ts) AS hour_start, status, 1 AS i, 0 AS o
  FROM seq WHERE old IS DISTINCT FROM status
  UNION ALL
  SELECT date_trunc('hour', broker_ts), old, 0, 1 FROM seq WHERE old <> status),
hours AS (SELECT hour_start, status, sum(i) AS moved_in, sum(o) AS moved_out FROM moved GROUP BY 1, 2)
SELECT *, sum(moved_in - moved_out) OVER (PARTITION BY status ORDER BY hour_start) AS standing FROM hours
"""
