"""Continuous forms of the jobs, each restartable from its checkpoint folder.

Every ``*_stream`` function reads a topic table of the data folder as a stream of
landed files, processes what has landed and returns the job's output table. Called again
with the same ``base`` folder, it goes on where the last call stopped. The
library functions taking a streaming DataFrame and a base folder (``*_job``)
are what a deployment wires to its own source (for example the Kafka source of
:mod:`eventide.sources.kafka`) and its own trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of
from eventide.functions.records import (ARRIVAL_ORDER, TOPIC_KEY, parse_ads, parse_logins,
                                       parse_orders, parse_sensors)
from eventide.operators import lateness, scans
from eventide.operators.patterns import followed_by_any_counts
from eventide.plans import ads as ads_plans
from eventide.plans import logins as login_plans
from eventide.plans import logs as log_plans
from eventide.plans import orders as order_plans
from eventide.plans import sensors as sensor_plans
from eventide.session import run_dir, use_utc
from eventide.sinks import outbox
from eventide.sinks.stores import path_exists
from eventide.streaming import landed
from eventide.streaming.revisions import SLICE, WATERMARK, RevisedStream

ALERT_COLUMNS = ("username string, ip string, url string, login_time timestamp, "
                 "topic_partition int, msg_offset bigint, prev_ip string, "
                 "prev_login_time timestamp")
OUTCOME_COLUMNS = ("outcome string, order_id string, created_time timestamp, "
                   "create_partition int, create_offset bigint, paid_time timestamp, "
                   "pay_offset bigint, deadline timestamp")
ALARM_COUNT_COLUMNS = ("sensor_mac string, device_mac string, temperature int, "
                       "reading_time timestamp, topic_partition int, msg_offset bigint, "
                       "match_count bigint")
RUNNING_COLUMNS = ("sensor_mac string, topic_partition int, msg_offset bigint, temperature int, "
                   "n bigint, running_sum bigint")


# IP-change alerts --------------------------------------------------------------

def ip_change_job(base: str) -> RevisedStream:
    """Logins from another IP than the user's last login, with a 5 s disorder bound."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        return {"alerts": login_plans.ip_change_alerts_of(job.on_time(rows), keep=[SLICE])}

    job = RevisedStream(
        base, lambda lines: parse_logins(lines).where("valid").drop("value", "valid"), "login_time",
        compute, {"alerts": ALERT_COLUMNS}, delay_seconds=5,
        reach_seconds=login_plans.IP_CHANGE_WITHIN_SECONDS)
    return job


def login_ip_change_stream(spark: SparkSession, data_dir: str,
                           base: str | None = None) -> DataFrame:
    """IP-change alerts over the login topic with a 5 s disorder bound."""
    use_utc(spark)
    job = ip_change_job(base or run_dir(spark, "login_ip_change_stream"))
    job.run(landed.topic_stream(spark, data_dir, "login_lines"))
    return job.result(spark, "alerts").drop(SLICE)


# Order payments and timeouts ---------------------------------------------------

def order_timeout_job(base: str) -> RevisedStream:
    """Creations paid within 15 minutes and those that were not, as two outputs."""
    within = order_plans.PAY_WITHIN_SECONDS

    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        m = order_plans.match_parsed(job.on_time(rows), keep=[SLICE])
        deadline = F.col("event_time") + F.expr(f"make_dt_interval(0, 0, 0, {within})")
        outcomes = m.select(
            F.when(F.col("matched"), F.lit("paid")).otherwise(F.lit("timeout")).alias("outcome"),
            "order_id", F.col("event_time").alias("created_time"),
            F.col("topic_partition").alias("create_partition"),
            F.col("msg_offset").alias("create_offset"),
            F.col("pay.event_time").alias("paid_time"),
            F.col("pay.msg_offset").alias("pay_offset"), deadline.alias("deadline"), SLICE)
        return {name: outcomes.where(F.col("outcome") == name) for name in ("paid", "timeout")}

    job = RevisedStream(
        base, lambda lines: parse_orders(lines).where("valid").drop("value", "valid"), "event_time",
        compute, {"paid": OUTCOME_COLUMNS, "timeout": OUTCOME_COLUMNS}, delay_seconds=5,
        reach_seconds=within)
    return job


def order_timeout_stream(spark: SparkSession, data_dir: str,
                         base: str | None = None) -> DataFrame:
    """Creations matched to payments within 15 minutes on the order topic: paid
    orders and timed-out orders go to two output tables; both are returned."""
    use_utc(spark)
    job = order_timeout_job(base or run_dir(spark, "order_timeout_stream"))
    job.run(landed.topic_stream(spark, data_dir, "order_lines"))
    return job.result(spark, "paid").unionByName(job.result(spark, "timeout")).drop(SLICE)


# Overheat alarm counts ---------------------------------------------------------

def overheat_job(base: str) -> RevisedStream:
    """Alarm counts of hot readings; event times must ascend."""
    def parse(lines: DataFrame) -> DataFrame:
        return parse_sensors(lines).where("valid").select(
            "sensor_mac", "device_mac", "temp", "read_time", *ARRIVAL_ORDER)

    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        hot = job.on_time(rows).where(F.col("temp") >= sensor_plans.HOT_DEGREES)
        counts = followed_by_any_counts(hot, ["sensor_mac"], "read_time", TOPIC_KEY,
                                        sensor_plans.OVERHEAT_WITHIN_SECONDS, steps=3)
        return {"alarms": counts.select(
            "sensor_mac", "device_mac", F.col("temp").alias("temperature"),
            F.col("read_time").alias("reading_time"), *TOPIC_KEY, "match_count", SLICE)}

    job = RevisedStream(base, parse, "read_time", compute, {"alarms": ALARM_COUNT_COLUMNS},
                        reach_seconds=sensor_plans.OVERHEAT_WITHIN_SECONDS)
    return job


def sensor_overheat_stream(spark: SparkSession, data_dir: str,
                           base: str | None = None) -> DataFrame:
    """Overheat alarm counts from the sensor topic; event times must ascend."""
    use_utc(spark)
    job = overheat_job(base or run_dir(spark, "sensor_overheat_stream"))
    job.run(landed.topic_stream(spark, data_dir, "sensor_readings"))
    return job.result(spark, "alarms").drop(SLICE)


# One feed of all alerts --------------------------------------------------------

def alert_feed_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                      broker: dict[str, str] | None = None, topic: str = "alerts") -> DataFrame:
    """Alerts of logins, unpaid orders and hot sensors as one feed of messages.

    Progress, state and messages are kept below ``base``; called again with it, the job goes on
    where it stopped. Messages are sent to ``topic`` on the broker whose options are given, or
    to a folder of that name. A timeout is sent once an order event after its deadline has
    been seen; until then the returned feed lists it as if no more input came.
    """
    use_utc(spark)
    base = base or run_dir(spark, "alert_feed_stream")
    logins, orders, heat = (ip_change_job(f"{base}/logins"), order_timeout_job(f"{base}/orders"),
                            overheat_job(f"{base}/sensors"))
    for job, table in ((logins, "login_lines"), (orders, "order_lines"), (heat, "sensor_readings")):
        job.run(landed.topic_stream(spark, data_dir, table))

    def messages(alerts: DataFrame, kind: str, subject: str, time: str, part: str, place: str) -> DataFrame:
        text = F.concat_ws(",", F.lit(kind), subject, F.date_format(time, "yyyy-MM-dd HH:mm:ss.SSS"))
        return alerts.select(F.lit(kind).alias("alert_type"), F.col(subject).alias("subject"),
                             F.col(time).alias("alert_time"), F.col(part).alias("topic_partition"),
                             F.col(place).alias("msg_offset"), text.alias("message"))

    unpaid = messages(orders.result(spark, "timeout"), "unpaid_order", "order_id", "deadline",
                      "create_partition", "create_offset")
    others = messages(logins.result(spark, "alerts"), "ip_change", "username", "login_time",
                      *TOPIC_KEY).unionByName(
        messages(heat.result(spark, "alarms"), "overheat", "sensor_mac", "reading_time", *TOPIC_KEY))
    settled = others
    if path_exists(spark, f"{orders.base}/revisions"):
        newest = orders.newest_event(spark).first().newest
        passed = F.lit(newest) - F.expr(f"make_dt_interval(0, 0, 0, {orders.delay_seconds})")
        settled = others.unionByName(unpaid.where(F.col("alert_time") < passed))
    outbox.deliver(settled.withColumnRenamed("message", "value"),
                   ["alert_type", *TOPIC_KEY], f"{base}/outbox",
                   outbox.sender(topic, broker, f"{base}/{topic}"))
    return others.unionByName(unpaid)


# Per-key running aggregates ----------------------------------------------------

def sensor_running_job(base: str) -> RevisedStream:
    """Count and sum of each sensor's temperatures so far, within each slice."""
    def parse(lines: DataFrame) -> DataFrame:
        return parse_sensors(lines).where("temp IS NOT NULL AND sensor_mac IS NOT NULL").select(
            "sensor_mac", "temp", *ARRIVAL_ORDER)

    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        within = scans.running(
            rows, ["sensor_mac", SLICE], ARRIVAL_ORDER,
            bucket_of("broker_ts", sensor_plans.SCAN_BUCKET_SECONDS),
            {"n": ("count", F.lit(1)), "running_sum": ("sum", F.col("temp").cast("bigint"))})
        return {"readings": within.select("sensor_mac", *TOPIC_KEY, F.col("temp").alias("temperature"),
                                          "n", "running_sum", SLICE)}

    return RevisedStream(base, parse, "broker_ts", compute, {"readings": RUNNING_COLUMNS})


def sensor_running_stream(spark: SparkSession, data_dir: str,
                          base: str | None = None) -> DataFrame:
    """Per-sensor running count, sum and mean of temperature on the sensor topic.

    What earlier slices add to a slice is summed on reading, from one row per sensor and
    slice, so older readings that land later correct all that follow.
    """
    use_utc(spark)
    job = sensor_running_job(base or run_dir(spark, "sensor_running_stream"))
    job.run(landed.topic_stream(spark, data_dir, "sensor_readings"))
    within = job.result(spark, "readings")
    totals = within.groupBy("sensor_mac", SLICE).agg(
        F.max("n").alias("n"), F.max_by("running_sum", "n").alias("running_sum"))
    earlier = (Window.partitionBy("sensor_mac").orderBy(SLICE)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = totals.select("sensor_mac", SLICE, *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("n", "running_sum")])
    n, total = F.col("n") + F.col("_n"), F.col("running_sum") + F.col("_running_sum")
    return within.join(carried, ["sensor_mac", SLICE]).select(
        "sensor_mac", *TOPIC_KEY, "temperature", n.alias("n"), total.alias("running_sum"),
        (total / n).alias("running_avg"))


def running_word_count_stream(spark: SparkSession, data_dir: str, word: str = "hello",
                              base: str | None = None) -> DataFrame:
    """Running word count over log lines that mention ``word``, in file order.

    Lines may land in any order, so a count is only known for the lines landed so far. The
    stream appends its words with their places; counts are taken over all of them when the
    result is read, which corrects them when earlier lines arrive later.
    """
    base = base or run_dir(spark, "running_word_count_stream")
    words = log_plans.words_of(landed.topic_stream(spark, data_dir, "app_log_lines"), word)
    (words.writeStream.format("parquet").option("path", f"{base}/words")
     .option("checkpointLocation", f"{base}/progress").trigger(availableNow=True)
     .start().awaitTermination())
    stored = spark.read.schema(words.schema).parquet(f"{base}/words")
    return log_plans.running_counts_of(stored.distinct())


# Ad windows with allowed lateness and hourly distinct devices ------------------

def parse_views(lines: DataFrame) -> DataFrame:
    return parse_ads(lines).where("valid").drop("valid")


def ad_window_job(base: str) -> RevisedStream:
    """Parts of 10-second ad window counts per slice, and the views too late for theirs."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        judged = rows.withColumn("w", lateness.window_of("event_time", ads_plans.WINDOW_SECONDS))
        judged = judged.withColumn("status", lateness.lateness_status(
            F.col("w.end"), F.col(WATERMARK), ads_plans.ALLOWED_LATENESS_SECONDS))
        late = F.col("status") == lateness.LATE
        counts = judged.where(~late).groupBy(
            "ad_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), SLICE
        ).agg(F.count(F.lit(1)).alias("views"),
              F.count_if(F.col("status") == lateness.ALLOWED).alias("allowed_views"))
        return {"counts": counts, "late": judged.where(late).select(*ads_plans.RAW_COLUMNS, SLICE)}

    return RevisedStream(base, parse_views, "event_time", compute,
                         {"counts": WINDOW_COUNT_COLUMNS, "late": RAW_VIEW_COLUMNS},
                         delay_seconds=ads_plans.WATERMARK_DELAY_SECONDS)


WINDOW_COUNT_COLUMNS = ("ad_id int, window_start timestamp, window_end timestamp, "
                        "views bigint, allowed_views bigint")
RAW_VIEW_COLUMNS = "topic_partition int, msg_offset bigint, broker_ts timestamp, value string"
DEVICE_COLUMNS = ("ad_id int, hour_start timestamp, hour_end timestamp, device_id string, "
                  "views bigint")


def ad_window_stream(spark: SparkSession, data_dir: str,
                     base: str | None = None) -> DataFrame:
    """Streaming 10-second ad window counts with allowed lateness; late views go to a
    side table. Returns the window counts as they stand."""
    use_utc(spark)
    job = ad_window_job(base or run_dir(spark, "ad_window_stream"))
    job.run(landed.topic_stream(spark, data_dir, "ad_lines"))
    return job.result(spark, "counts").groupBy("ad_id", "window_start", "window_end").agg(
        F.sum("views").alias("views"), F.sum("allowed_views").alias("allowed_views"))


def ad_hourly_job(base: str) -> RevisedStream:
    """The devices that viewed each ad in each hour, per slice, with a one-minute watermark."""
    def compute(rows: DataFrame) -> dict[str, DataFrame]:
        hours = rows.withColumn("h", F.window("event_time", "1 hour"))
        kept = hours.where(F.col(WATERMARK).isNull() | (F.col("h.end") > F.col(WATERMARK)))
        return {"devices": kept.groupBy(
            "ad_id", F.col("h.start").alias("hour_start"), F.col("h.end").alias("hour_end"),
            "device_id", SLICE).agg(F.count(F.lit(1)).alias("views"))}

    return RevisedStream(base, parse_views, "event_time", compute, {"devices": DEVICE_COLUMNS},
                         delay_seconds=60)


def ad_hourly_distinct_stream(spark: SparkSession, data_dir: str,
                              base: str | None = None) -> DataFrame:
    """Streaming distinct devices per ad and hour with a one-minute watermark."""
    use_utc(spark)
    job = ad_hourly_job(base or run_dir(spark, "ad_hourly_distinct_stream"))
    job.run(landed.topic_stream(spark, data_dir, "ad_lines"))
    hour = ["ad_id", "hour_start", "hour_end"]
    devices = job.result(spark, "devices").groupBy(*hour, "device_id").agg(F.sum("views").alias("views"))
    return devices.groupBy(*hour).agg(F.count(F.lit(1)).alias("devices"), F.sum("views").alias("views"))


# Plain Structured Streaming jobs -----------------------------------------------

FEED_COLUMNS = ["topic_partition", "msg_offset", "broker_ts", "order_id", "status",
                "event_time", "price"]


def feed_ingest_job(source: DataFrame, base: str):
    """Typed order table and quarantine from a stream of order messages.

    Topic partitions may land in any order and far apart in time, so the keys of all
    messages taken stay in the state: a message is never late, and a replayed copy is
    dropped whenever it comes. Both outputs are exactly-once file sinks with their checkpoints.
    """
    once = source.dropDuplicates(TOPIC_KEY)
    parsed = parse_orders(once)
    typed = (parsed.where("valid").select(*FEED_COLUMNS).writeStream.format("parquet")
             .option("path", f"{base}/typed").option("checkpointLocation", f"{base}/ck_typed")
             .outputMode("append"))
    bad = (parsed.where(~F.col("valid")).select(*TOPIC_KEY, "broker_ts", "value")
           .writeStream.format("parquet").option("path", f"{base}/quarantine")
           .option("checkpointLocation", f"{base}/ck_quarantine").outputMode("append"))
    return typed, bad


def order_feed_ingest(spark: SparkSession, data_dir: str,
                      base: str | None = None) -> DataFrame:
    """Ingest the order topic into a typed table, quarantining bad messages."""
    use_utc(spark)
    base = base or run_dir(spark, "order_feed_ingest")
    typed, bad = feed_ingest_job(landed.topic_stream(spark, data_dir, "order_lines"), base)
    for w in (typed, bad):
        w.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{base}/typed").select(*FEED_COLUMNS)


def login_append_job(source: DataFrame, base: str, view: str = "logins_stream"):
    """SQL selection over the parsed login stream registered as a view; append only."""
    spark = source.sparkSession
    once = source.dropDuplicates(TOPIC_KEY)
    parse_logins(once).where("valid").createOrReplaceTempView(view)
    selected = spark.sql(
        f"SELECT topic_partition, msg_offset, username, ip, login_time FROM {view} "
        "WHERE url = '/login'")
    return (selected.writeStream.format("parquet").option("path", f"{base}/out")
            .option("checkpointLocation", f"{base}/ck").outputMode("append"))


def login_append_stream(spark: SparkSession, data_dir: str,
                        base: str | None = None) -> DataFrame:
    """Logins to ``/login`` selected by SQL over the login stream, appended."""
    use_utc(spark)
    base = base or run_dir(spark, "login_append_stream")
    w = login_append_job(landed.topic_stream(spark, data_dir, "login_lines"), base)
    w.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{base}/out").select(
        "topic_partition", "msg_offset", "username", "ip", "login_time")


# Reference SQL (DuckDB) over the raw tables, used by the tests: the batch results
# over the rows that are not late by the shared watermark.
_LOGINS_ON_TIME = """,
on_time AS (
  SELECT * FROM (
    SELECT *, max(login_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM logins)
  WHERE seen IS NULL OR login_time >= seen - INTERVAL 5 SECOND)
"""

IP_CHANGE_STREAM_SQL = login_plans.LOGINS_PARSED_SQL + _LOGINS_ON_TIME + """,
seq AS (
  SELECT *, lag(ip) OVER w AS prev_ip, lag(login_time) OVER w AS prev_login_time
  FROM on_time WINDOW w AS (PARTITION BY username ORDER BY login_time, topic_partition, msg_offset))
SELECT username, ip, url, login_time, topic_partition, msg_offset, prev_ip, prev_login_time
FROM seq WHERE prev_ip IS NOT NULL AND prev_ip <> ip
 AND epoch_us(login_time) - epoch_us(prev_login_time) < 120000000
"""

ORDER_TIMEOUT_STREAM_SQL = order_plans.ORDERS_PARSED_SQL + """,
on_time AS (
  SELECT * FROM (
    SELECT *, max(event_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM orders)
  WHERE seen IS NULL OR event_time >= seen - INTERVAL 5 SECOND),
cr AS (SELECT * FROM on_time WHERE status = '1'),
firstpay AS (
  SELECT cp, co, b.t AS paid_time, b.o AS po
  FROM (SELECT c.topic_partition AS cp, c.msg_offset AS co,
               arg_min({'t': p.event_time, 'o': p.msg_offset},
                       (p.event_time, p.topic_partition, p.msg_offset)) AS b
        FROM cr c JOIN on_time p ON p.order_id = c.order_id AND p.status = '2'
         AND (p.event_time, p.topic_partition, p.msg_offset)
             > (c.event_time, c.topic_partition, c.msg_offset)
        GROUP BY 1, 2)),
outcome AS (
  SELECT c.*, f.paid_time, f.po,
         coalesce(epoch_us(f.paid_time) - epoch_us(c.event_time) < 900000000, false) AS matched
  FROM cr c LEFT JOIN firstpay f ON f.cp = c.topic_partition AND f.co = c.msg_offset)
SELECT CASE WHEN matched THEN 'paid' ELSE 'timeout' END AS outcome, order_id,
       event_time AS created_time, topic_partition AS create_partition,
       msg_offset AS create_offset, CASE WHEN matched THEN paid_time END AS paid_time,
       CASE WHEN matched THEN po END AS pay_offset,
       event_time + INTERVAL 15 MINUTE AS deadline
FROM outcome
"""

OVERHEAT_STREAM_SQL = sensor_plans.READINGS_TYPED_SQL + """,
on_time AS (
  SELECT * FROM (
    SELECT *, max(read_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM valid_rows)
  WHERE seen IS NULL OR read_time >= seen),
hot AS (SELECT * FROM on_time WHERE temp >= 40),
counted AS (
  SELECT c.*, (SELECT count(*) FROM hot x WHERE x.sensor_mac = c.sensor_mac
         AND (x.read_time, x.topic_partition, x.msg_offset)
             < (c.read_time, c.topic_partition, c.msg_offset)
         AND epoch_us(c.read_time) - epoch_us(x.read_time) < 180000000) AS m
  FROM hot c)
SELECT sensor_mac, device_mac, temp AS temperature, read_time AS reading_time,
       topic_partition, msg_offset, m * (m - 1) // 2 AS match_count
FROM counted WHERE m >= 2
"""

SENSOR_RUNNING_STREAM_SQL = sensor_plans.RUNNING_SQL + """
SELECT sensor_mac, topic_partition, msg_offset, temperature, n, running_sum,
       running_sum / n AS running_avg FROM run
"""

AD_HOURLY_DISTINCT_STREAM_SQL = ads_plans.ADS_PARSED_SQL + """,
kept AS (
  SELECT * FROM (
    SELECT *, max(event_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS hw
    FROM views)
  WHERE hw IS NULL OR date_trunc('hour', event_time) + INTERVAL 1 HOUR > hw)
SELECT ad_id, date_trunc('hour', event_time) AS hour_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS hour_end,
       count(DISTINCT device_id) AS devices, count(*) AS views
FROM kept GROUP BY 1, 2, 3
"""

FEED_INGEST_SQL = order_plans.ORDERS_PARSED_SQL + """
SELECT topic_partition, msg_offset, broker_ts, order_id, status, event_time, price FROM orders
"""

LOGIN_APPEND_STREAM_SQL = login_plans.LOGINS_PARSED_SQL + """
SELECT topic_partition, msg_offset, username, ip, login_time FROM logins WHERE url = '/login'
"""

ALERT_FEED_SQL = f"""
SELECT *, alert_type || ',' || subject || ',' || strftime(alert_time, '%Y-%m-%d %H:%M:%S.%g') AS message
FROM (
  SELECT 'ip_change' AS alert_type, username AS subject, login_time AS alert_time, topic_partition,
         msg_offset FROM ({IP_CHANGE_STREAM_SQL})
  UNION ALL
  SELECT 'unpaid_order', order_id, deadline, create_partition, create_offset
  FROM ({ORDER_TIMEOUT_STREAM_SQL}) WHERE outcome = 'timeout'
  UNION ALL
  SELECT 'overheat', sensor_mac, reading_time, topic_partition, msg_offset FROM ({OVERHEAT_STREAM_SQL}))
"""
