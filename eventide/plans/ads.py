"""Ad-view topic jobs: parsing, shared watermark, 10-second windows with lateness,
late-row side output and repair, and hourly distinct devices.

An ad view is ``ad_id,device_id,epoch_ms``. Three ads are hot; every per-ad result
here is an aggregate (map-side combined) or a per-row computation, so hot ads do
not concentrate work. The watermark is shared by all ads and computed by the
keyless bucketed scan in :mod:`eventide.operators.lateness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import ARRIVAL_ORDER, parse_ads
from eventide.operators import lateness
from eventide.operators.relational import earliest_by
from eventide.operators.windows import window_collect
from eventide.session import run_dir, use_utc
from eventide.sinks.files import write_routed
from eventide.sources.tables import distinct_messages, read_table

TIES = ["topic_partition", "msg_offset"]
RAW_COLUMNS = ["topic_partition", "msg_offset", "broker_ts", "value"]
WINDOW_SECONDS = 10
WATERMARK_DELAY_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 2


def parsed_views(ad_lines: DataFrame) -> DataFrame:
    """Valid ad views, one row per message."""
    return distinct_messages(parse_ads(ad_lines).where("valid"))


def lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ad messages; valid rows to a typed table, invalid ones to quarantine."""
    use_utc(spark)
    parsed = parse_ads(distinct_messages(read_table(spark, data_dir, "ad_lines")))
    out = run_dir(spark, "ad_lines_parse")
    typed, _ = write_routed(parsed, out,
                            typed_cols=[*TIES, "valid", "ad_id", "device_id", "event_time"],
                            raw_cols=RAW_COLUMNS)
    return typed


def event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the shared watermark at its arrival (largest earlier event time
    less 10 s) and whether the view is behind it."""
    use_utc(spark)
    v = parsed_views(read_table(spark, data_dir, "ad_lines"))
    wm = lateness.arrival_watermark(v, "event_time", ARRIVAL_ORDER, WATERMARK_DELAY_SECONDS)
    behind = F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
    return wm.select(*TIES, "ad_id", "device_id", "event_time", "watermark",
                     behind.alias("behind"))


def classified_views(ad_lines: DataFrame) -> DataFrame:
    """Parsed views with ``watermark``, ``window`` and lateness ``status``."""
    return lateness.classify(parsed_views(ad_lines), "event_time", ARRIVAL_ORDER,
                             WINDOW_SECONDS, WATERMARK_DELAY_SECONDS,
                             ALLOWED_LATENESS_SECONDS)


def window_lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view as on time, allowed late or too late for its 10-second window."""
    use_utc(spark)
    c = classified_views(read_table(spark, data_dir, "ad_lines"))
    return c.select(*TIES, "ad_id", "event_time", F.col("window.start").alias("window_start"),
                    "watermark", "status")


def window_counts_allowed_of(ad_lines: DataFrame) -> DataFrame:
    c = classified_views(ad_lines).where(F.col("status") != lateness.LATE)
    return (c.groupBy("ad_id", "window")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_if(F.col("status") == lateness.ALLOWED).alias("allowed_views"))
            .select("ad_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "views", "allowed_views"))


def window_counts_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per ad and 10-second window, with up to 2 s of allowed lateness;
    too-late views are left out."""
    use_utc(spark)
    return window_counts_allowed_of(read_table(spark, data_dir, "ad_lines"))


def late_rows_of(ad_lines: DataFrame) -> DataFrame:
    c = classified_views(ad_lines).where(F.col("status") == lateness.LATE)
    return c.select(*RAW_COLUMNS)


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views too late for their window, unchanged, written to a side table."""
    use_utc(spark)
    late = late_rows_of(read_table(spark, data_dir, "ad_lines"))
    out = run_dir(spark, "ad_late_side_output")
    late.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts with the late side output merged back: accepted and late views
    per ad and window, adding up to every parsed view."""
    use_utc(spark)
    c = classified_views(read_table(spark, data_dir, "ad_lines"))
    return (c.groupBy("ad_id", F.col("window.start").alias("window_start"))
            .agg(F.count_if(F.col("status") != lateness.LATE).alias("accepted_views"),
                 F.count_if(F.col("status") == lateness.LATE).alias("late_views")))


SKETCH_BITS = 14


def window_collect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad's view times per 10-second window: count, first, last, sorted times."""
    use_utc(spark)
    v = parsed_views(read_table(spark, data_dir, "ad_lines"))
    return window_collect(v, "ad_id", "event_time", WINDOW_SECONDS)


def _hours(v: DataFrame) -> DataFrame:
    return v.withColumn("hour", F.window("event_time", "1 hour"))


def hourly_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and views per ad and event-time hour.

    The distinct count is planned as two aggregations (by ad, hour and device, then
    by ad and hour), each with a map-side step, so a hot ad is not one task.
    """
    use_utc(spark)
    v = _hours(parsed_views(read_table(spark, data_dir, "ad_lines")))
    return (v.groupBy("ad_id", "hour")
            .agg(F.count_distinct("device_id").alias("devices"),
                 F.count(F.lit(1)).alias("views"))
            .select("ad_id", F.col("hour.start").alias("hour_start"),
                    F.col("hour.end").alias("hour_end"), "devices", "views"))


def hourly_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per ad and hour, with exact views.

    Every (ad, hour) gets one sketch, merged map-side. Small groups are counted exactly
    by the sketch itself; the standard error of large ones is below 1%.
    """
    use_utc(spark)
    v = _hours(parsed_views(read_table(spark, data_dir, "ad_lines")))
    sketch = F.hll_sketch_agg("device_id", F.lit(SKETCH_BITS))
    return (v.groupBy("ad_id", "hour")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.hll_sketch_estimate(sketch).cast("double").alias("devices_estimate"))
            .select("ad_id", F.col("hour.start").alias("hour_start"),
                    F.col("hour.end").alias("hour_end"), "views", "devices_estimate"))


def hourly_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First view of each device per ad and event-time hour."""
    use_utc(spark)
    v = _hours(parsed_views(read_table(spark, data_dir, "ad_lines")))
    v = v.withColumn("hour_end", F.col("hour.end"))
    first = earliest_by(v, ["ad_id", "device_id", "hour_end"], ["event_time", *TIES],
                        ["event_time", *TIES])
    return first.select("ad_id", "device_id", "hour_end", "event_time", *TIES)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
ADS_PARSED_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM ad_lines),
sp AS (SELECT *, string_split(value, ',') AS f FROM msg),
typed AS (
  SELECT topic_partition, msg_offset, broker_ts, value, len(f) AS nf,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?\d+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS ad_id,
         trim(f[2]) AS device_id,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?\d+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS ms
  FROM sp),
checked AS (
  SELECT *, coalesce(nf >= 3 AND ad_id IS NOT NULL AND ms IS NOT NULL AND device_id <> '', false)
            AS valid FROM typed),
parsed AS (
  SELECT topic_partition, msg_offset, broker_ts, value, valid,
         CASE WHEN valid THEN ad_id END AS ad_id, CASE WHEN valid THEN device_id END AS device_id,
         CASE WHEN valid THEN make_timestamp(ms * 1000) END AS event_time
  FROM checked),
views AS (SELECT * FROM parsed WHERE valid),
wm AS (
  SELECT *, max(event_time) OVER (ORDER BY broker_ts, topic_partition, msg_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM views),
cls AS (
  SELECT *, make_timestamp((epoch_ms(event_time) // 10000) * 10000000) AS window_start,
         make_timestamp((epoch_ms(event_time) // 10000) * 10000000 + 10000000) AS window_end,
         CASE WHEN watermark IS NULL OR epoch_us(watermark)
                   < (epoch_ms(event_time) // 10000) * 10000000 + 10000000 - 1000 THEN 'on_time'
              WHEN epoch_us(watermark)
                   < (epoch_ms(event_time) // 10000) * 10000000 + 10000000 - 1000 + 2000000
                   THEN 'allowed'
              ELSE 'late' END AS status
  FROM wm)
"""

LINES_PARSE_SQL = ADS_PARSED_SQL + """
SELECT topic_partition, msg_offset, valid, ad_id, device_id, event_time FROM parsed
"""

EVENT_WATERMARK_SQL = ADS_PARSED_SQL + """
SELECT topic_partition, msg_offset, ad_id, device_id, event_time, watermark,
       coalesce(event_time < watermark, false) AS behind FROM wm
"""

WINDOW_LATENESS_CLASSES_SQL = ADS_PARSED_SQL + """
SELECT topic_partition, msg_offset, ad_id, event_time, window_start, watermark, status FROM cls
"""

WINDOW_COUNTS_ALLOWED_SQL = ADS_PARSED_SQL + """
SELECT ad_id, window_start, window_end, count(*) AS views,
       count(*) FILTER (WHERE status = 'allowed') AS allowed_views
FROM cls WHERE status <> 'late' GROUP BY 1, 2, 3
"""

LATE_SIDE_OUTPUT_SQL = ADS_PARSED_SQL + """
SELECT topic_partition, msg_offset, broker_ts, value FROM cls WHERE status = 'late'
"""

WINDOW_REPAIR_SQL = ADS_PARSED_SQL + """
SELECT ad_id, window_start, count(*) FILTER (WHERE status <> 'late') AS accepted_views,
       count(*) FILTER (WHERE status = 'late') AS late_views
FROM cls GROUP BY 1, 2
"""

WINDOW_COLLECT_SQL = ADS_PARSED_SQL + """
SELECT ad_id, make_timestamp((epoch_ms(event_time) // 10000) * 10000000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 10000) * 10000000 + 10000000) AS window_end,
       count(*) AS views, min(event_time) AS first_time, max(event_time) AS last_time,
       list_sort(list(event_time)) AS times
FROM views GROUP BY 1, 2, 3
"""

HOURLY_DISTINCT_DEVICES_SQL = ADS_PARSED_SQL + """
SELECT ad_id, date_trunc('hour', event_time) AS hour_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS hour_end,
       count(DISTINCT device_id) AS devices, count(*) AS views
FROM views GROUP BY 1, 2, 3
"""

HOURLY_FIRST_SEEN_SQL = ADS_PARSED_SQL + """
SELECT ad_id, device_id, hour_end, b.t AS event_time, b.p AS topic_partition, b.o AS msg_offset
FROM (SELECT ad_id, device_id, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS hour_end,
             arg_min({'t': event_time, 'p': topic_partition, 'o': msg_offset},
                     (event_time, topic_partition, msg_offset)) AS b
      FROM views GROUP BY 1, 2, 3)
"""
