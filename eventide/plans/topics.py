"""Health of the message topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import utc_day
from eventide.functions.records import (TOPIC_KEY, parse_ads, parse_items, parse_logins,
                                       parse_orders, parse_sensors)
from eventide.plans.ads import ADS_PARSED_SQL
from eventide.plans.catalog import ITEMS_PARSED_SQL
from eventide.plans.logins import LOGINS_PARSED_SQL
from eventide.plans.orders import ORDERS_PARSED_SQL
from eventide.plans.sensors import READINGS_TYPED_SQL
from eventide.session import use_utc
from eventide.sources.tables import read_table

READING_FIELDS = ["sensor_mac", "device_mac", "temperature", "dampness", "pressure",
                  "reading_time"]
PARSERS = {"sensor_readings": parse_sensors, "login_lines": parse_logins,
           "order_lines": parse_orders, "order_item_lines": parse_items, "ad_lines": parse_ads}


def topic_quality(rows: DataFrame, topic: str) -> DataFrame:
    """Per UTC day of one topic: messages, replays, retries and invalid messages.

    A retry repeats the payload of an earlier offset. Each payload of a partition has one
    first message, so the retries of a day are its messages less its first messages, and
    no group of equal payloads has to be looked at as a whole.
    """
    payload = READING_FIELDS if topic == "sensor_readings" else ["value"]
    valid = F.col("valid")
    if topic == "order_item_lines":
        valid = valid & (F.col("product_id") != "")
    filled = F.lit(True) if topic == "sensor_readings" else F.coalesce(F.col("value") != "",
                                                                       F.lit(False))
    messages = (PARSERS[topic](rows)
                .select(*TOPIC_KEY, utc_day("broker_ts").alias("day"), *payload,
                        filled.alias("filled"), valid.alias("valid"))
                .groupBy(*TOPIC_KEY, "day", *payload, "filled", "valid")
                .agg(F.count(F.lit(1)).alias("copies")))
    firsts = (messages.where("filled").groupBy("topic_partition", *payload)
              .agg(F.min(F.struct("msg_offset", "day")).alias("first"))
              .groupBy(F.col("first.day").alias("day")).agg(F.count(F.lit(1)).alias("firsts")))
    daily = messages.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("copies") - 1).alias("replays"),
        F.count_if("filled").alias("filled"), F.count_if(~F.col("valid")).alias("invalid"))
    return daily.join(firsts, "day", "left").select(
        F.lit(topic).alias("topic"), "day", "messages", "replays",
        (F.col("filled") - F.coalesce("firsts", F.lit(0))).alias("retries"), "invalid")


def quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health report of all message topics."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, [
        topic_quality(read_table(spark, data_dir, topic), topic) for topic in PARSERS])


# Reference SQL (DuckDB) over the raw tables, used by the tests: one part per topic, with
# the query that finds its valid messages.
_TOPIC_SQL = """
SELECT '{topic}' AS topic, day, count(*) AS messages, sum(copies - 1) AS replays,
       count(*) FILTER (WHERE filled AND seen > 1) AS retries,
       count(*) FILTER (WHERE good IS NULL) AS invalid
FROM (SELECT *, row_number() OVER (PARTITION BY topic_partition, {payload} ORDER BY msg_offset) AS seen
      FROM (SELECT topic_partition, msg_offset, CAST(broker_ts AS DATE) AS day, {payload},
                   {filled} AS filled, count(*) AS copies FROM {topic} GROUP BY ALL))
LEFT JOIN ({valid}) USING (topic_partition, msg_offset) GROUP BY day
"""
_GOOD = "SELECT topic_partition, msg_offset, true AS good FROM "
QUALITY_DAILY_SQL = " UNION ALL ".join(
    _TOPIC_SQL.format(topic=topic, valid=parsed + _GOOD + rows, payload=payload, filled=filled)
    for topic, parsed, rows, payload, filled in (
        ("sensor_readings", READINGS_TYPED_SQL, "valid_rows", ", ".join(READING_FIELDS), "true"),
        ("login_lines", LOGINS_PARSED_SQL, "logins", "value", "coalesce(value, '') <> ''"),
        ("order_lines", ORDERS_PARSED_SQL, "orders", "value", "coalesce(value, '') <> ''"),
        ("order_item_lines", ITEMS_PARSED_SQL, "items WHERE product_id <> ''", "value",
         "coalesce(value, '') <> ''"),
        ("ad_lines", ADS_PARSED_SQL, "views", "value", "coalesce(value, '') <> ''")))
