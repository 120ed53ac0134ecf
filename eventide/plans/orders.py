"""Order topic jobs: payment matching, timeouts, funnel, latency, series and hygiene.

Order events are ``order_id,status,time,price`` messages; status ``1`` is a
creation and ``2`` a payment. A creation is paid when the first later payment of
the same order comes less than 15 minutes after it. Matching is done per order in
15-minute time buckets (:func:`eventide.operators.patterns.followed_by`), so no
order, however busy, is handled by one task alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import utc_day
from eventide.functions.records import ARRIVAL_ORDER, parse_orders
from eventide.operators import patterns, scans
from eventide.operators.changelog import retract_log
from eventide.operators.relational import earliest_by
from eventide.session import run_dir, use_utc
from eventide.sinks import outbox, stores
from eventide.sources.tables import distinct_messages, read_table

PAY_WITHIN_SECONDS = 900
TIES = ["topic_partition", "msg_offset"]


def parsed_orders(order_lines: DataFrame) -> DataFrame:
    """Valid order events, one row per message."""
    return distinct_messages(parse_orders(order_lines).where("valid"))


def creations(order_lines: DataFrame) -> DataFrame:
    return parsed_orders(order_lines).where(F.col("status") == "1")


def match_creations(order_lines: DataFrame, within_seconds: float = PAY_WITHIN_SECONDS
                    ) -> DataFrame:
    """Every creation with ``matched`` and the struct ``pay`` of its payment."""
    return match_parsed(parsed_orders(order_lines), within_seconds)


def match_parsed(parsed: DataFrame, within_seconds: float = PAY_WITHIN_SECONDS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """``match_creations`` over already parsed, valid order events.

    ``keep`` names further columns of the creation.
    """
    orders = parsed.select("order_id", "status", "event_time", "price", *TIES, *keep)
    starts = orders.where(F.col("status") == "1")
    ends = orders.where(F.col("status") == "2")
    return patterns.followed_by(starts, ends, ["order_id"], "event_time", TIES,
                                within_seconds, carry_cols=["price"], name="pay")


def payment_matches_of(order_lines: DataFrame) -> DataFrame:
    m = match_creations(order_lines).where("matched")
    return m.select(
        "order_id", F.col("event_time").alias("created_time"),
        F.col("topic_partition").alias("create_partition"),
        F.col("msg_offset").alias("create_offset"),
        F.col("pay.event_time").alias("paid_time"), F.col("pay.price").alias("price"),
        F.col("pay.topic_partition").alias("pay_partition"),
        F.col("pay.msg_offset").alias("pay_offset"))


def payment_timeouts_of(order_lines: DataFrame,
                        within_seconds: float = PAY_WITHIN_SECONDS) -> DataFrame:
    m = match_creations(order_lines, within_seconds).where(~F.col("matched"))
    return m.select(
        "order_id", F.col("event_time").alias("created_time"), "price",
        F.col("topic_partition").alias("create_partition"),
        F.col("msg_offset").alias("create_offset"),
        (F.col("event_time") + F.expr(f"make_dt_interval(0, 0, 0, {within_seconds})"))
        .alias("timeout_time"))


def payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order creation, the first later payment of the order within 15 minutes."""
    use_utc(spark)
    return payment_matches_of(read_table(spark, data_dir, "order_lines"))


def payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations with no payment within 15 minutes, with the time the deadline passed."""
    use_utc(spark)
    return payment_timeouts_of(read_table(spark, data_dir, "order_lines"))


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day: creations, paid within 15 minutes, timed out, paid share
    and paid revenue (payment prices summed as two-decimal money)."""
    use_utc(spark)
    m = match_creations(read_table(spark, data_dir, "order_lines"))
    paid_price = F.when(F.col("matched"), F.col("pay.price").try_cast("decimal(18,2)"))
    return (m.groupBy(utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("creations"),
                 F.count_if(F.col("matched")).alias("paid"),
                 F.count_if(~F.col("matched")).alias("timed_out"),
                 F.sum(paid_price).cast("decimal(18,2)").alias("paid_revenue"))
            .select("day", "creations", "paid", "timed_out",
                    (F.col("paid") / F.col("creations")).alias("paid_share"),
                    "paid_revenue"))


def pay_latency_quantiles(spark: SparkSession, data_dir: str,
                          accuracy: int = 10_000) -> DataFrame:
    """Per creation day: matches and approximate median and 95th percentile of the
    seconds from creation to payment. ``accuracy`` bounds the rank error at
    ``1 / accuracy`` of the day's matches; the sketch is merged map-side."""
    use_utc(spark)
    m = payment_matches_of(read_table(spark, data_dir, "order_lines"))
    latency = (F.unix_micros("paid_time") - F.unix_micros("created_time")) / F.lit(1e6)
    return (m.groupBy(utc_day("created_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.percentile_approx(latency, [0.5, 0.95], accuracy).alias("_q"))
            .select("day", "matches", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p95_seconds")))


def hourly_creations_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations per UTC hour, from the first creation's hour to the last's, zeros kept.

    The hour grid has one row per hour of the covered span, so its size follows the
    time span, not the number of orders.
    """
    use_utc(spark)
    c = creations(read_table(spark, data_dir, "order_lines"))
    hour = F.date_trunc("hour", "event_time")
    counts = c.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("creations"))
    grid = (c.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR")))
                    .alias("hour_start")))
    return (grid.join(counts, "hour_start", "left")
            .select("hour_start", F.coalesce("creations", F.lit(0)).cast("bigint")
                    .alias("creations")))


def replicate_shards(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Copy every order creation to each of ``shards`` numbered shards."""
    use_utc(spark)
    c = creations(read_table(spark, data_dir, "order_lines"))
    return c.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                    *TIES, "order_id", "event_time")


def status_kv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest status of every order in a key-value store (``SET order status``
    in arrival order); replaying the same messages leaves the store unchanged.
    Returns the store's pairs."""
    o = parsed_orders(read_table(spark, data_dir, "order_lines"))
    pairs = o.select(F.col("order_id").alias("key"), F.col("status").alias("value"),
                     F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("arrival"))
    return stores.kv_upsert(pairs, run_dir(spark, "order_status_kv_upsert"), "key", "value",
                            ["arrival"])


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's status history as a retract change log, in arrival order: the
    first message adds its status; each later one retracts the previous status and
    adds its own (a repeated status still gives its pair)."""
    o = parsed_orders(read_table(spark, data_dir, "order_lines")).select(
        "order_id", "status", *ARRIVAL_ORDER)
    return retract_log(o, ["order_id"], ARRIVAL_ORDER,
                       F.date_trunc("hour", "broker_ts"), ["status"])


def alert_value() -> Column:
    """A timeout as a message value ``order_id,created_time,timeout_time``."""
    times = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS") for c in ("created_time", "timeout_time")]
    return F.concat_ws(",", "order_id", *times)


def alerts_to_topic(spark: SparkSession, data_dir: str, base: str | None = None,
                    broker: dict[str, str] | None = None, topic: str = "order_alerts") -> DataFrame:
    """Publish unpaid-order timeouts as text messages to an output topic.

    ``broker`` holds the options of Spark's Kafka writer; without it the topic is a folder of
    message files below ``base``. Called again with the same ``base``, only what was not sent
    is sent. Returns the message values, each timeout once.
    """
    use_utc(spark)
    base = base or run_dir(spark, "order_alerts_to_topic")
    keys = ["create_partition", "create_offset"]
    timeouts = payment_timeouts_of(read_table(spark, data_dir, "order_lines"))
    outbox.deliver(timeouts.select(*keys, alert_value().alias("value")), keys, f"{base}/outbox",
                   outbox.sender(topic, broker, f"{base}/{topic}"))
    return spark.read.parquet(f"{base}/outbox/stored").select("value")


def lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per distinct payload text: the earliest arrival of it."""
    lines = read_table(spark, data_dir, "order_lines")
    first = earliest_by(lines, ["value"], ARRIVAL_ORDER, ["broker_ts", *TIES])
    return first.select(*TIES, "broker_ts", "value")


def offset_gaps(spark: SparkSession, data_dir: str,
                offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Offsets missing between the first and last message of each topic partition.

    Each offset is paired with the next present offset of its partition (a scan split
    into offset ranges, so a large partition is not one task); only the holes are
    expanded, so the output, not the partition size, sets the work.
    """
    lines = read_table(spark, data_dir, "order_lines")
    present = lines.select(*TIES).distinct()
    bucket = F.floor(F.col("msg_offset") / F.lit(offsets_per_bucket)).cast("bigint")
    nxt = scans.neighbour(present, ["topic_partition"], ["msg_offset"], bucket,
                          ["msg_offset"], name="next", following=True)
    holes = nxt.where(F.col("next.msg_offset") > F.col("msg_offset") + F.lit(1))
    return holes.select(
        "topic_partition",
        F.explode(F.sequence(F.col("msg_offset") + F.lit(1),
                             F.col("next.msg_offset") - F.lit(1))).alias("missing_offset"))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
ORDERS_PARSED_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM order_lines),
sp AS (SELECT *, string_split(value, ',') AS f FROM msg),
typed AS (
  SELECT topic_partition, msg_offset, broker_ts, value, len(f) AS nf,
         trim(f[1]) AS order_id, trim(f[2]) AS status, trim(f[3]) AS ttxt,
         TRY_CAST(trim(f[4]) AS DOUBLE) AS price
  FROM sp),
orders AS (
  SELECT topic_partition, msg_offset, broker_ts, order_id, status, price,
         try_strptime(ttxt, '%Y-%m-%d %H:%M:%S.%g') AS event_time
  FROM typed
  WHERE nf >= 4 AND order_id <> ''
    AND regexp_full_match(ttxt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
    AND try_strptime(ttxt, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)
"""

CREATION_OUTCOMES_SQL = ORDERS_PARSED_SQL + r""",
cr AS (SELECT * FROM orders WHERE status = '1'),
firstpay AS (
  SELECT cp, co, b.t AS paid_time, b.pr AS pay_price, b.p AS pp, b.o AS po
  FROM (SELECT c.topic_partition AS cp, c.msg_offset AS co,
               arg_min({'t': p.event_time, 'pr': p.price, 'p': p.topic_partition,
                        'o': p.msg_offset}, (p.event_time, p.topic_partition, p.msg_offset)) AS b
        FROM cr c JOIN orders p ON p.order_id = c.order_id AND p.status = '2'
         AND (p.event_time, p.topic_partition, p.msg_offset)
             > (c.event_time, c.topic_partition, c.msg_offset)
        GROUP BY 1, 2)),
outcome AS (
  SELECT c.*, f.paid_time, f.pay_price, f.pp, f.po,
         coalesce(epoch_us(f.paid_time) - epoch_us(c.event_time) < 900000000, false) AS matched
  FROM cr c LEFT JOIN firstpay f ON f.cp = c.topic_partition AND f.co = c.msg_offset)
"""

PAYMENT_MATCHES_SQL = CREATION_OUTCOMES_SQL + """
SELECT order_id, event_time AS created_time, topic_partition AS create_partition,
       msg_offset AS create_offset, paid_time, pay_price AS price,
       pp AS pay_partition, po AS pay_offset
FROM outcome WHERE matched
"""

PAYMENT_TIMEOUTS_SQL = CREATION_OUTCOMES_SQL + """
SELECT order_id, event_time AS created_time, price, topic_partition AS create_partition,
       msg_offset AS create_offset, event_time + INTERVAL 15 MINUTE AS timeout_time
FROM outcome WHERE NOT matched
"""

FUNNEL_DAILY_SQL = CREATION_OUTCOMES_SQL + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS creations,
       count(*) FILTER (WHERE matched) AS paid,
       count(*) FILTER (WHERE NOT matched) AS timed_out,
       (count(*) FILTER (WHERE matched)) / count(*) AS paid_share,
       CAST(sum(CASE WHEN matched THEN CAST(pay_price AS DECIMAL(18,2)) END)
            AS DECIMAL(18,2)) AS paid_revenue
FROM outcome GROUP BY 1
"""

HOURLY_CREATIONS_DENSE_SQL = ORDERS_PARSED_SQL + """,
cr AS (SELECT date_trunc('hour', event_time) AS h FROM orders WHERE status = '1'),
grid AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start
         FROM cr)
SELECT g.hour_start, count(cr.h) AS creations
FROM grid g LEFT JOIN cr ON cr.h = g.hour_start GROUP BY 1
"""

REPLICATE_SHARDS_SQL = ORDERS_PARSED_SQL + """
SELECT s.shard, o.topic_partition, o.msg_offset, o.order_id, o.event_time
FROM orders o, (SELECT unnest(range(4)) AS shard) s WHERE o.status = '1'
"""

LATEST_STATUS_SQL = ORDERS_PARSED_SQL + """
SELECT order_id AS key, arg_max(status, (broker_ts, topic_partition, msg_offset)) AS value
FROM orders GROUP BY 1
"""

LINES_DEDUP_SQL = """
SELECT arg_min(topic_partition, (broker_ts, topic_partition, msg_offset)) AS topic_partition,
       arg_min(msg_offset, (broker_ts, topic_partition, msg_offset)) AS msg_offset,
       min(broker_ts) AS broker_ts, value
FROM order_lines GROUP BY value
"""

OFFSET_GAPS_SQL = """
WITH r AS (SELECT topic_partition, min(msg_offset) AS lo, max(msg_offset) AS hi
           FROM order_lines GROUP BY 1),
allo AS (SELECT topic_partition, unnest(range(lo, hi + 1)) AS missing_offset FROM r)
SELECT a.topic_partition, a.missing_offset FROM allo a
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.topic_partition = a.topic_partition
                  AND o.msg_offset = a.missing_offset)
"""

ALERT_MESSAGES_SQL = CREATION_OUTCOMES_SQL + """
SELECT order_id || ',' || strftime(event_time, '%Y-%m-%d %H:%M:%S.%g') || ','
       || strftime(event_time + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S.%g') AS value
FROM outcome WHERE NOT matched
"""

STATUS_CHANGES_SQL = ORDERS_PARSED_SQL + """,
v AS (SELECT order_id, status,
             CAST(row_number() OVER w AS INTEGER) AS version, lag(status) OVER w AS prev
      FROM orders WINDOW w AS (PARTITION BY order_id
                               ORDER BY broker_ts, topic_partition, msg_offset))
SELECT order_id, version, true AS is_add, status FROM v
UNION ALL
SELECT order_id, version, false, prev FROM v WHERE version > 1
"""
