"""Login topic jobs: parsing with quarantine, IP-change alerts and daily rollups.

A login message is ``ip,username,url,time``. The IP-change alert flags a login whose
directly preceding login of the same user (by login time, then partition and
offset) came from another IP less than 120 seconds earlier. The previous login is
found with a scan split by user and ten-minute buckets, so a service account that
logs in far more often than anyone else does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of, utc_day
from eventide.functions.records import parse_logins
from eventide.operators import patterns, scans
from eventide.session import run_dir, use_utc
from eventide.sinks.files import write_routed
from eventide.sources.tables import distinct_messages, read_table

IP_CHANGE_WITHIN_SECONDS = 120
SESSION_GAP_SECONDS = 1800
SCAN_BUCKET_SECONDS = 600
TIES = ["topic_partition", "msg_offset"]
PARSED_COLUMNS = ["topic_partition", "msg_offset", "broker_ts", "valid", "ip", "username",
                  "url", "login_time"]


def parsed_logins(login_lines: DataFrame) -> DataFrame:
    """Valid logins, one row per message."""
    return distinct_messages(parse_logins(login_lines).where("valid"))


def ip_change_alerts_of(logins: DataFrame,
                        within_seconds: float = IP_CHANGE_WITHIN_SECONDS,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Alerts over already parsed, valid logins; ``keep`` names further columns of the login."""
    hits = patterns.next_changed(
        logins.select("username", "ip", "url", "login_time", *TIES, *keep),
        ["username"], "login_time", TIES, "ip", within_seconds)
    return hits.select("username", "ip", "url", "login_time", *TIES,
                       F.col("prev.ip").alias("prev_ip"),
                       F.col("prev.login_time").alias("prev_login_time"), *keep)


def ip_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins directly following the same user's login from another IP within 120 s."""
    use_utc(spark)
    return ip_change_alerts_of(parsed_logins(read_table(spark, data_dir, "login_lines")))


def ip_change_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day with an alert: alerts, logins and distinct IPs that day."""
    use_utc(spark)
    logins = parsed_logins(read_table(spark, data_dir, "login_lines"))
    alerts = (ip_change_alerts_of(logins)
              .groupBy("username", utc_day("login_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("alerts")))
    daily = (logins.groupBy("username", utc_day("login_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("logins"),
                  F.count_distinct("ip").alias("distinct_ips")))
    return (alerts.join(daily, ["username", "day"], "inner")
            .select("username", "day", "alerts", "logins", "distinct_ips"))


def parse_with_quarantine(login_lines: DataFrame) -> DataFrame:
    """One row per message with ``valid`` and the parsed fields (null when invalid)."""
    return parse_logins(distinct_messages(login_lines))


def lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse login messages; valid rows go to a typed table, the others, unchanged,
    to a quarantine table. Returns the per-message parse result read back."""
    use_utc(spark)
    parsed = parse_with_quarantine(read_table(spark, data_dir, "login_lines"))
    out = run_dir(spark, "login_lines_parse")
    typed, _ = write_routed(parsed, out, typed_cols=PARSED_COLUMNS,
                            raw_cols=["topic_partition", "msg_offset", "broker_ts", "value"])
    return typed


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logins per user and UTC day (each login paired with a one and summed)."""
    use_utc(spark)
    logins = parsed_logins(read_table(spark, data_dir, "login_lines"))
    return (logins.groupBy("username", utc_day("login_time").alias("day"))
            .agg(F.sum(F.lit(1)).cast("bigint").alias("logins")))


def distinct_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed login messages dropped: distinct rows over all columns."""
    return read_table(spark, data_dir, "login_lines").distinct()


def topic_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw login and order lines merged into one stream of lines, every row kept."""
    a = read_table(spark, data_dir, "login_lines").select("value")
    b = read_table(spark, data_dir, "order_lines").select("value")
    return a.unionByName(b)


def sessions_of(logins: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions over already parsed, valid logins: a gap of ``gap_seconds`` ends one.

    The starts are counted with a scan in time buckets, so a user who never pauses is
    still spread over tasks, whatever the length of the session.
    """
    order = ["login_time", *TIES]
    bucket = bucket_of("login_time", SCAN_BUCKET_SECONDS)
    rows = scans.neighbour(logins.select("username", "ip", *order), ["username"], order, bucket,
                           ["login_time"])
    gap = F.unix_micros("login_time") - F.unix_micros("prev.login_time")
    begins = F.coalesce((gap >= gap_seconds * 1_000_000).cast("bigint"), F.lit(1))
    numbered = scans.running(rows.withColumn("begins", begins), ["username"], order, bucket,
                             {"session": ("sum", F.col("begins"))})
    return numbered.groupBy("username", "session").agg(
        F.min("login_time").alias("session_start"), F.max("login_time").alias("session_end"),
        F.count(F.lit(1)).alias("logins"), F.count_distinct("ip").alias("ips")).drop("session")


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's logins grouped into sessions that end after 30 minutes without one."""
    use_utc(spark)
    return sessions_of(parsed_logins(read_table(spark, data_dir, "login_lines")))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
LOGINS_PARSED_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM login_lines),
sp AS (SELECT *, string_split(value, ',') AS f FROM msg),
typed AS (
  SELECT topic_partition, msg_offset, broker_ts, value, len(f) AS nf, trim(f[1]) AS ip,
         trim(f[2]) AS username, trim(f[3]) AS url, trim(f[4]) AS ttxt FROM sp),
checked AS (
  SELECT *, coalesce(nf >= 4 AND ip <> '' AND username <> ''
           AND regexp_full_match(ttxt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
           AND try_strptime(ttxt, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL, false) AS valid
  FROM typed),
parsed AS (
  SELECT topic_partition, msg_offset, broker_ts, valid,
         CASE WHEN valid THEN ip END AS ip, CASE WHEN valid THEN username END AS username,
         CASE WHEN valid THEN url END AS url,
         CASE WHEN valid THEN try_strptime(ttxt, '%Y-%m-%d %H:%M:%S.%g') END AS login_time
  FROM checked),
logins AS (SELECT * FROM parsed WHERE valid)
"""

LINES_PARSE_SQL = LOGINS_PARSED_SQL + "SELECT * FROM parsed"

IP_CHANGE_ALERTS_SQL = LOGINS_PARSED_SQL + """,
seq AS (
  SELECT *, lag(ip) OVER w AS prev_ip, lag(login_time) OVER w AS prev_login_time
  FROM logins WINDOW w AS (PARTITION BY username ORDER BY login_time, topic_partition, msg_offset)),
alerts AS (
  SELECT username, ip, url, login_time, topic_partition, msg_offset, prev_ip, prev_login_time
  FROM seq WHERE prev_ip IS NOT NULL AND prev_ip <> ip
   AND epoch_us(login_time) - epoch_us(prev_login_time) < 120000000)
"""

IP_CHANGE_ALERT_ROWS_SQL = IP_CHANGE_ALERTS_SQL + "SELECT * FROM alerts"

IP_CHANGE_DAILY_USERS_SQL = IP_CHANGE_ALERTS_SQL + """,
a AS (SELECT username, CAST(login_time AS DATE) AS day, count(*) AS alerts FROM alerts GROUP BY 1, 2),
d AS (SELECT username, CAST(login_time AS DATE) AS day, count(*) AS logins,
             count(DISTINCT ip) AS distinct_ips FROM logins GROUP BY 1, 2)
SELECT a.username, a.day, a.alerts, d.logins, d.distinct_ips
FROM a JOIN d USING (username, day)
"""

DAILY_COUNTS_SQL = LOGINS_PARSED_SQL + """
SELECT username, CAST(login_time AS DATE) AS day, count(*) AS logins FROM logins GROUP BY 1, 2
"""

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM login_lines"

TOPIC_UNION_SQL = """
SELECT value FROM login_lines UNION ALL SELECT value FROM order_lines
"""

SESSIONS_SQL = LOGINS_PARSED_SQL + """,
steps AS (
  SELECT *, lag(login_time) OVER (PARTITION BY username
                                  ORDER BY login_time, topic_partition, msg_offset) AS before
  FROM logins),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR login_time - before >= INTERVAL 30 MINUTE)
            OVER (PARTITION BY username ORDER BY login_time, topic_partition, msg_offset) AS no
  FROM steps)
SELECT username, min(login_time) AS session_start, max(login_time) AS session_end,
       count(*) AS logins, count(DISTINCT ip) AS ips
FROM numbered GROUP BY username, no
"""
