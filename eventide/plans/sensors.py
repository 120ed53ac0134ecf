"""Sensor topic jobs: typing, running aggregates, windows, overheat alarms and layout.

One sensor holds a large share of all readings, so every per-sensor ordered
computation here uses the scans of :mod:`eventide.operators.scans`, which split each
sensor into time buckets; plain aggregates rely on Spark's map-side partial
aggregation, which is insensitive to a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of, utc_day
from eventide.functions.records import ARRIVAL_ORDER, parse_sensors
from eventide.operators import patterns, scans
from eventide.operators.folds import fold_groups
from eventide.operators.layout import bucket_layout, range_layout, rebalance
from eventide.operators.relational import earliest_by
from eventide.operators.windows import sliding_maxima
from eventide.session import run_dir, use_utc
from eventide.sinks.files import write_routed
from eventide.sources.tables import distinct_messages, read_table

TIES = ["topic_partition", "msg_offset"]
RAW_COLUMNS = ["topic_partition", "msg_offset", "broker_ts", "sensor_mac", "device_mac",
               "temperature", "dampness", "pressure", "reading_time"]
HOT_DEGREES = 40
OVERHEAT_WITHIN_SECONDS = 180
# Widths of the arrival-time buckets that split a sensor in running scans: coarse
# for ordinary sensors, fine for sensors with more than HOT_SENSOR_ROWS readings.
SCAN_BUCKET_SECONDS = 600
HOT_SCAN_BUCKET_SECONDS = 5
HOT_SENSOR_ROWS = 5_000_000


def typed_readings(sensor_readings: DataFrame) -> DataFrame:
    """One row per message with ``temp`` (int), ``read_time`` and ``valid``."""
    return parse_sensors(distinct_messages(sensor_readings))


def with_temperature(sensor_readings: DataFrame) -> DataFrame:
    """Readings with an integer temperature and a sensor (the time is not needed)."""
    return distinct_messages(parse_sensors(sensor_readings).where(
        F.col("temp").isNotNull() & F.col("sensor_mac").isNotNull()))


def valid_readings(sensor_readings: DataFrame, least_degrees: int | None = None) -> DataFrame:
    """Readings with a sensor, an integer temperature and a reading time.

    With ``least_degrees`` only readings that hot, filtered before anything is shuffled.
    """
    valid = parse_sensors(sensor_readings).where("valid")
    if least_degrees is not None:
        valid = valid.where(F.col("temp") >= least_degrees)
    return distinct_messages(valid)


def readings_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every reading; valid rows go to a typed table and invalid ones, unchanged,
    to a quarantine table. Returns the per-message result read back."""
    use_utc(spark)
    t = typed_readings(read_table(spark, data_dir, "sensor_readings"))
    v = F.col("valid")
    parsed = t.select(
        *RAW_COLUMNS, "valid",
        F.when(v, F.col("temp")).alias("temp_int"),
        F.when(v, F.col("read_time")).alias("reading_ts"),
        F.when(v, F.col("dampness_pct")).alias("dampness_pct"),
        F.when(v, F.col("pressure_val")).alias("pressure_num"))
    out = run_dir(spark, "sensor_readings_parse")
    typed, _ = write_routed(
        parsed, out,
        typed_cols=["topic_partition", "msg_offset", "valid", "sensor_mac", "device_mac",
                    "temp_int", "reading_ts", "dampness_pct", "pressure_num"],
        raw_cols=RAW_COLUMNS)
    return typed.select(
        "topic_partition", "msg_offset", "valid", "sensor_mac", "device_mac",
        F.col("temp_int").alias("temperature"), F.col("reading_ts").alias("reading_time"),
        "dampness_pct", F.col("pressure_num").alias("pressure"))


def running_stats(sensor_readings: DataFrame, hot_rows: int = HOT_SENSOR_ROWS) -> DataFrame:
    """Per sensor in arrival order: position ``n`` and 64-bit ``running_sum``.

    Sensors with more than ``hot_rows`` readings are split into 5-second buckets,
    the others into 10-minute buckets.
    """
    r = with_temperature(sensor_readings).select(
        "sensor_mac", "topic_partition", "msg_offset", "broker_ts", "temp")
    r = scans.adaptive_bucket(r, ["sensor_mac"], "broker_ts", SCAN_BUCKET_SECONDS,
                              HOT_SCAN_BUCKET_SECONDS, hot_rows,
                              counted=sensor_readings.select("sensor_mac").where(
                                  F.col("sensor_mac").isNotNull()))
    return scans.running(
        r, ["sensor_mac"], ARRIVAL_ORDER, F.col("_bucket"),
        {"n": ("count", F.lit(1)), "running_sum": ("sum", F.col("temp").cast("bigint"))}
    ).drop("_bucket")


def _running_avg(spark: SparkSession, data_dir: str, min_n: int) -> DataFrame:
    use_utc(spark)
    s = running_stats(read_table(spark, data_dir, "sensor_readings"))
    return (s.where(F.col("n") >= min_n)
            .select("sensor_mac", "topic_partition", "msg_offset",
                    F.col("temp").alias("temperature"), "n",
                    (F.col("running_sum") / F.col("n")).alias("running_avg")))


def running_avg_min2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean temperature per sensor, from each sensor's second reading on."""
    return _running_avg(spark, data_dir, 2)


def running_avg_min3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean temperature per sensor, from each sensor's third reading on."""
    return _running_avg(spark, data_dir, 3)


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 64-bit sum of temperature per sensor, on every reading."""
    use_utc(spark)
    s = running_stats(read_table(spark, data_dir, "sensor_readings"))
    return s.select("sensor_mac", "topic_partition", "msg_offset",
                    F.col("temp").alias("temperature"), "n", "running_sum")


def count_window_avg(spark: SparkSession, data_dir: str, size: int = 3,
                     truncate: bool = True) -> DataFrame:
    """Per sensor, the mean of each run of ``size`` consecutive readings in arrival
    order; with ``truncate`` the sum is divided with integer division toward zero.
    An incomplete last run is not emitted."""
    use_utc(spark)
    s = running_stats(read_table(spark, data_dir, "sensor_readings"))
    w = s.withColumn("window_no", F.floor((F.col("n") - F.lit(1)) / F.lit(size))
                     .cast("bigint") + F.lit(1))
    last = F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    g = (w.groupBy("sensor_mac", "window_no")
         .agg(F.count(F.lit(1)).alias("_c"), F.sum(F.col("temp").cast("bigint")).alias("_s"),
              last.alias("_last"))
         .where(F.col("_c") == F.lit(size)))
    avg = (F.expr(f"_s div {size}").cast("double") if truncate
           else F.col("_s") / F.lit(size))
    return g.select("sensor_mac", "window_no",
                    F.col("_last.topic_partition").alias("last_partition"),
                    F.col("_last.msg_offset").alias("last_offset"), avg.alias("avg_div"))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: readings, and sum, min and max temperature."""
    use_utc(spark)
    v = valid_readings(read_table(spark, data_dir, "sensor_readings"))
    return (v.groupBy("sensor_mac", F.window("read_time", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("temp").cast("bigint")).alias("temp_sum"),
                 F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max")))


def peak_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's hottest reading; ties go to the earliest time, then partition
    and offset."""
    use_utc(spark)
    v = valid_readings(read_table(spark, data_dir, "sensor_readings"))
    best = earliest_by(v, ["sensor_mac"],
                       [-F.col("temp"), F.col("read_time"), F.col("topic_partition"),
                        F.col("msg_offset")],
                       ["device_mac", "temp", "read_time", "topic_partition", "msg_offset"])
    return best.select("sensor_mac", "device_mac", F.col("temp").alias("temperature"),
                       F.col("read_time").alias("reading_time"), "topic_partition",
                       "msg_offset")


def tumbling_sum(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Sum of temperatures in tumbling windows of arrival (broker) time, all sensors
    as one key."""
    use_utc(spark)
    r = (typed_readings(read_table(spark, data_dir, "sensor_readings"))
         .where(F.col("temp").isNotNull()))
    win = F.window("broker_ts", f"{seconds} seconds")
    return (r.groupBy(win.alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("temp").cast("bigint")).alias("temperature_sum"))
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "readings", "temperature_sum"))


def hot_readings(sensor_readings: DataFrame) -> DataFrame:
    return valid_readings(sensor_readings, HOT_DEGREES).select(
        "sensor_mac", "device_mac", "temp", "read_time", *TIES)


def overheat_alarm_counts_of(sensor_readings: DataFrame) -> DataFrame:
    hot = hot_readings(sensor_readings)
    c = patterns.followed_by_any_counts(hot, ["sensor_mac"], "read_time", TIES,
                                        OVERHEAT_WITHIN_SECONDS, steps=3)
    return c.select("sensor_mac", "device_mac", F.col("temp").alias("temperature"),
                    F.col("read_time").alias("reading_time"), *TIES, "match_count")


def overheat_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hot reading that completes overheat triples: how many it completes."""
    use_utc(spark)
    return overheat_alarm_counts_of(read_table(spark, data_dir, "sensor_readings"))


def overheat_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered triple of a sensor's hot readings spanning less than 3 minutes."""
    use_utc(spark)
    hot = hot_readings(read_table(spark, data_dir, "sensor_readings"))
    t = patterns.followed_by_any(hot, ["sensor_mac"], "read_time", TIES,
                                 OVERHEAT_WITHIN_SECONDS, ["device_mac", "temp"])
    return t.select(
        "sensor_mac", F.col("third.device_mac").alias("device_mac"),
        F.col("third.temp").alias("temperature"),
        F.col("third.read_time").alias("reading_time"),
        F.col("first.topic_partition").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"),
        F.col("second.topic_partition").alias("second_partition"),
        F.col("second.msg_offset").alias("second_offset"),
        F.col("third.topic_partition").alias("third_partition"),
        F.col("third.msg_offset").alias("third_offset"))


def overheat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping overheat alarms of a sensor merged into incidents of any length.

    No alarm is listed. Two neighbouring hot readings lie in a common alarm exactly if they and
    the reading before or after them span less than three minutes, so an incident is a run of
    such neighbours. Runs are found in time buckets, with the readings near a bucket's ends
    copied into it, and joined over the buckets of a sensor; there are at most a few runs per
    three minutes, however many readings a sensor has.
    """
    use_utc(spark)
    hot = hot_readings(read_table(spark, data_dir, "sensor_readings")).select(
        "sensor_mac", "temp", "read_time", F.unix_seconds("read_time").alias("at"), *TIES)
    width, within = SCAN_BUCKET_SECONDS, OVERHEAT_WITHIN_SECONDS
    copied = hot.select("*", F.explode(F.expr(
        f"sequence(floor((at - {within}) / {width}), floor((at + {within}) / {width}))")).alias("bucket"))
    in_bucket = Window.partitionBy("sensor_mac", "bucket")
    by_order = in_bucket.orderBy("at", *TIES)
    too_old = in_bucket.orderBy("at").rangeBetween(Window.unboundedPreceding, -within)

    def near(first: int, last: int) -> Column:
        span = F.lead("at", last).over(by_order) - F.lag("at", -first).over(by_order)
        return F.coalesce(span < within, F.lit(False))

    earlier = F.row_number().over(by_order) - 1 - F.count(F.lit(1)).over(too_old)
    placed = copied.select(
        "*", earlier.cast("bigint").alias("earlier"), (near(-2, 0) | near(-1, 1)).alias("goes_on"),
        (near(-1, 1) | near(0, 2)).alias("followed"))
    own = placed.where(f"bucket = floor(at / {width}) AND (goes_on OR followed)")
    runs = (own.withColumn("run", F.count_if(~F.col("goes_on")).over(by_order))
            .groupBy("sensor_mac", "bucket", "run")
            .agg(F.min("read_time").alias("start_time"), F.max("read_time").alias("end_time"),
                 F.sum(F.expr("earlier * (earlier - 1) div 2")).alias("alarms"),
                 F.count(F.lit(1)).alias("hot_readings"),
                 F.max(F.struct("temp", (-F.col("at")).alias("before"))).alias("peak")))
    across = Window.partitionBy("sensor_mac").orderBy("bucket", "run")
    incident = F.count_if(F.col("run") > 0).over(across)
    return (runs.withColumn("incident", incident).groupBy("sensor_mac", "incident")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("alarms").alias("alarms"), F.sum("hot_readings").alias("hot_readings"),
                 F.max("peak").alias("peak"))
            .select("sensor_mac", "start_time", "end_time", "alarms", "hot_readings",
                    F.col("peak.temp").alias("temp_max"),
                    F.timestamp_seconds(-F.col("peak.before")).alias("peak_time")))


def device_overheat_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway and UTC day: overheat alarms and the sensors that raised them."""
    use_utc(spark)
    c = overheat_alarm_counts_of(read_table(spark, data_dir, "sensor_readings"))
    return (c.groupBy("device_mac", utc_day("reading_time").alias("day"))
            .agg(F.sum("match_count").alias("alarms"),
                 F.count_distinct("sensor_mac").alias("sensors")))


def hot_rebalance(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """Readings at 40 degrees or more, unchanged, dealt round-robin over ``tasks``."""
    r = read_table(spark, data_dir, "sensor_readings")
    hot = r.where(F.trim("temperature").try_cast("int") >= F.lit(HOT_DEGREES))
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rebalance(hot, n)


def layout_by_key(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Write readings in one folder per sensor bucket and return them with ``bucket``."""
    r = read_table(spark, data_dir, "sensor_readings")
    out = run_dir(spark, "sensor_layout_by_key")
    return bucket_layout(r, "sensor_mac", buckets, out)


def archive_by_range(spark: SparkSession, data_dir: str, rows_per_file: int = 20_000) -> DataFrame:
    """Write all readings sorted by sensor and time, in numbered files of limited size, and
    return them with their ``file_no``."""
    r = read_table(spark, data_dir, "sensor_readings")
    return range_layout(r, ["sensor_mac", "reading_time"], ["topic_partition", "msg_offset"],
                        rows_per_file, run_dir(spark, "sensor_archive_by_range"))


def larger_rise(earlier: Column, later: Column) -> Column:
    """The largest rise over two neighbouring stretches of readings.

    A stretch knows its lowest reading (the last of equals), its highest one (the first of
    equals) and the pair with the largest rise. Of equal rises the one that ends first counts,
    then the one that begins last.
    """
    across = F.struct((later.high.temp - earlier.low.temp).alias("rise"), earlier.low.alias("begin"),
                      later.high.alias("end"))
    ends_first = (across.rise == later.best.rise) & (across.end.place < later.best.end.place)
    second = F.when((across.rise > later.best.rise) | ends_first, across).otherwise(later.best)
    return F.struct(
        F.when(later.low.temp <= earlier.low.temp, later.low).otherwise(earlier.low).alias("low"),
        F.when(later.high.temp > earlier.high.temp, later.high).otherwise(earlier.high).alias("high"),
        F.when(second.rise > earlier.best.rise, second).otherwise(earlier.best).alias("best"))


def single_reading(place: Column) -> Column:
    """A stretch of one reading, without a rise."""
    reading = F.struct(place.alias("place"), F.col("read_time").alias("time"), F.col("temp").alias("temp"))
    best = F.struct(F.lit(0).alias("rise"), reading.alias("begin"), reading.alias("end"))
    return F.struct(reading.alias("low"), reading.alias("high"), best.alias("best"))


def largest_rise(spark: SparkSession, data_dir: str,
                 start: Callable[[Column], Column] = single_reading,
                 merge: Callable[[Column, Column], Column] = larger_rise) -> DataFrame:
    """Each sensor's largest temperature rise of a UTC day, between any two readings.

    ``start`` and ``merge`` (see :func:`eventide.operators.folds.fold_groups`) may be replaced
    by others with a ``best`` pair, for example the largest fall.
    """
    use_utc(spark)
    readings = valid_readings(read_table(spark, data_dir, "sensor_readings")).select(
        "sensor_mac", utc_day("read_time").alias("day"), "read_time", "temp", *TIES)
    best = fold_groups(readings, ["sensor_mac", "day"], ["read_time", *TIES],
                       bucket_of("read_time", SCAN_BUCKET_SECONDS), start, merge).select(
        "sensor_mac", "day", "folded.best.*")
    return best.where("rise > 0").select(
        "sensor_mac", "day", "rise", F.col("begin.time").alias("low_time"),
        F.col("begin.temp").alias("low_temp"), F.col("end.time").alias("high_time"),
        F.col("end.temp").alias("high_temp"))


def connect_logs_and_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two differently typed inputs, each mapped by its own function, then merged:
    log text gets the suffix ``abc``; integer temperatures are scaled by ten."""
    logs = read_table(spark, data_dir, "app_log_lines").select(
        F.lit("logs").alias("side"), F.concat("value", F.lit("abc")).alias("text_value"),
        F.lit(None).cast("bigint").alias("int_value"))
    temps = (read_table(spark, data_dir, "sensor_readings")
             .select(F.trim("temperature").try_cast("int").alias("t"))
             .where(F.col("t").isNotNull())
             .select(F.lit("temps").alias("side"), F.lit(None).cast("string")
                     .alias("text_value"), (F.col("t").cast("bigint") * 10).alias("int_value")))
    return logs.unionByName(temps)


def sliding_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the highest temperature in 1-minute windows sliding by 10 seconds.

    Repeated messages cannot change a maximum.
    """
    use_utc(spark)
    v = parse_sensors(read_table(spark, data_dir, "sensor_readings")).where("valid")
    readings = v.select("sensor_mac", F.unix_seconds("read_time").alias("read_s"), "temp")
    return sliding_maxima(readings, "sensor_mac", "read_s", "temp", 60, 10, "temp_max")


# Reference SQL (DuckDB) over the raw tables, used by the tests.
READINGS_TYPED_SQL = r"""
WITH msg AS (SELECT DISTINCT ON (topic_partition, msg_offset) * FROM sensor_readings),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(temperature), '[+-]?\d+')
         THEN TRY_CAST(trim(temperature) AS INTEGER) END AS temp,
    CASE WHEN regexp_full_match(trim(reading_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S') END AS read_time,
    CASE WHEN regexp_full_match(regexp_replace(trim(dampness), '%$', ''), '[+-]?\d+')
         THEN TRY_CAST(regexp_replace(trim(dampness), '%$', '') AS INTEGER) END AS damp,
    TRY_CAST(trim(pressure) AS DOUBLE) AS pres
  FROM msg),
checked AS (SELECT *, coalesce(sensor_mac IS NOT NULL AND temp IS NOT NULL
                               AND read_time IS NOT NULL, false) AS valid FROM typed),
withtemp AS (SELECT * FROM typed WHERE temp IS NOT NULL AND sensor_mac IS NOT NULL),
valid_rows AS (SELECT * FROM checked WHERE valid)
"""

READINGS_PARSE_SQL = READINGS_TYPED_SQL + """
SELECT topic_partition, msg_offset, valid, sensor_mac, device_mac,
       CASE WHEN valid THEN temp END AS temperature,
       CASE WHEN valid THEN read_time END AS reading_time,
       CASE WHEN valid THEN damp END AS dampness_pct,
       CASE WHEN valid THEN pres END AS pressure
FROM checked
"""

RUNNING_SQL = READINGS_TYPED_SQL + """,
run AS (
  SELECT sensor_mac, topic_partition, msg_offset, temp AS temperature,
         count(*) OVER w AS n, sum(temp) OVER w AS running_sum
  FROM withtemp
  WINDOW w AS (PARTITION BY sensor_mac ORDER BY broker_ts, topic_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

RUNNING_AVG_MIN2_SQL = RUNNING_SQL + """
SELECT sensor_mac, topic_partition, msg_offset, temperature, n, running_sum / n AS running_avg
FROM run WHERE n >= 2
"""

RUNNING_AVG_MIN3_SQL = RUNNING_SQL + """
SELECT sensor_mac, topic_partition, msg_offset, temperature, n, running_sum / n AS running_avg
FROM run WHERE n >= 3
"""

RUNNING_SUM_SQL = RUNNING_SQL + """
SELECT sensor_mac, topic_partition, msg_offset, temperature, n, running_sum FROM run
"""

COUNT_WINDOW_AVG_SQL = READINGS_TYPED_SQL + """,
num AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_mac
            ORDER BY broker_ts, topic_partition, msg_offset) AS n FROM withtemp)
SELECT sensor_mac, (n - 1) // 3 + 1 AS window_no,
       arg_max(topic_partition, n) AS last_partition, arg_max(msg_offset, n) AS last_offset,
       CAST(trunc(sum(temp) / 3) AS DOUBLE) AS avg_div
FROM num GROUP BY 1, 2 HAVING count(*) = 3
"""

HOURLY_STATS_SQL = READINGS_TYPED_SQL + """
SELECT sensor_mac, date_trunc('hour', read_time) AS hour_start, count(*) AS readings,
       sum(temp) AS temp_sum, min(temp) AS temp_min, max(temp) AS temp_max
FROM valid_rows GROUP BY 1, 2
"""

PEAK_READING_SQL = READINGS_TYPED_SQL + """
SELECT sensor_mac, b.d AS device_mac, b.t AS temperature, b.r AS reading_time,
       b.p AS topic_partition, b.o AS msg_offset
FROM (SELECT sensor_mac,
             arg_min({'d': device_mac, 't': temp, 'r': read_time, 'p': topic_partition,
                      'o': msg_offset}, (-temp, read_time, topic_partition, msg_offset)) AS b
      FROM valid_rows GROUP BY 1)
"""

TUMBLING_SUM_SQL = READINGS_TYPED_SQL + """
SELECT to_timestamp(floor(epoch_ms(broker_ts) / 5000) * 5) AS window_start,
       to_timestamp(floor(epoch_ms(broker_ts) / 5000) * 5 + 5) AS window_end,
       count(*) AS readings, sum(temp) AS temperature_sum
FROM typed WHERE temp IS NOT NULL GROUP BY 1, 2
"""

HOT_SQL = READINGS_TYPED_SQL + """,
hot AS (SELECT sensor_mac, device_mac, temp, read_time, topic_partition, msg_offset
        FROM valid_rows WHERE temp >= 40),
counted AS (
  SELECT c.*, (SELECT count(*) FROM hot x WHERE x.sensor_mac = c.sensor_mac
         AND (x.read_time, x.topic_partition, x.msg_offset)
             < (c.read_time, c.topic_partition, c.msg_offset)
         AND epoch_us(c.read_time) - epoch_us(x.read_time) < 180000000) AS m
  FROM hot c)
"""

OVERHEAT_ALARM_COUNTS_SQL = HOT_SQL + """
SELECT sensor_mac, device_mac, temp AS temperature, read_time AS reading_time,
       topic_partition, msg_offset, m * (m - 1) // 2 AS match_count
FROM counted WHERE m >= 2
"""

OVERHEAT_ALARMS_SQL = HOT_SQL + """
SELECT c.sensor_mac, c.device_mac, c.temp AS temperature, c.read_time AS reading_time,
       a.topic_partition AS first_partition, a.msg_offset AS first_offset,
       b.topic_partition AS second_partition, b.msg_offset AS second_offset,
       c.topic_partition AS third_partition, c.msg_offset AS third_offset
FROM hot c JOIN hot b ON b.sensor_mac = c.sensor_mac
 AND (b.read_time, b.topic_partition, b.msg_offset) < (c.read_time, c.topic_partition, c.msg_offset)
JOIN hot a ON a.sensor_mac = c.sensor_mac
 AND (a.read_time, a.topic_partition, a.msg_offset) < (b.read_time, b.topic_partition, b.msg_offset)
WHERE epoch_us(c.read_time) - epoch_us(a.read_time) < 180000000
"""

OVERHEAT_INCIDENTS_SQL = HOT_SQL + """,
alarms AS (
  SELECT c.sensor_mac, a.read_time AS begins, c.read_time AS ends,
         [(x.read_time, x.topic_partition, x.msg_offset, x.temp) FOR x IN [a, b, c]] AS readings
  FROM hot c JOIN hot b ON b.sensor_mac = c.sensor_mac
   AND (b.read_time, b.topic_partition, b.msg_offset) < (c.read_time, c.topic_partition, c.msg_offset)
   AND epoch_us(c.read_time) - epoch_us(b.read_time) < 180000000
  JOIN hot a ON a.sensor_mac = c.sensor_mac
   AND (a.read_time, a.topic_partition, a.msg_offset) < (b.read_time, b.topic_partition, b.msg_offset)
   AND epoch_us(c.read_time) - epoch_us(a.read_time) < 180000000),
flagged AS (
  SELECT *, coalesce(begins > max(ends) OVER (PARTITION BY sensor_mac ORDER BY begins, ends
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM alarms),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_mac ORDER BY begins, ends
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident FROM flagged),
spans AS (SELECT sensor_mac, incident, min(begins) AS start_time, max(ends) AS end_time,
                 count(*) AS alarms FROM numbered GROUP BY 1, 2),
members AS (SELECT DISTINCT sensor_mac, incident, unnest(readings) AS r FROM numbered)
SELECT sensor_mac, start_time, end_time, any_value(alarms) AS alarms, count(*) AS hot_readings,
       max(r[4]) AS temp_max, arg_min(r[1], (-r[4], r[1])) AS peak_time
FROM spans JOIN members USING (sensor_mac, incident) GROUP BY 1, 2, 3
"""

DEVICE_OVERHEAT_DAILY_SQL = HOT_SQL + """
SELECT device_mac, CAST(read_time AS DATE) AS day, sum(m * (m - 1) // 2) AS alarms,
       count(DISTINCT sensor_mac) AS sensors
FROM counted WHERE m >= 2 GROUP BY 1, 2
"""

CONNECT_LOGS_AND_TEMPERATURES_SQL = r"""
SELECT 'logs' AS side, value || 'abc' AS text_value, CAST(NULL AS BIGINT) AS int_value
FROM app_log_lines
UNION ALL
SELECT 'temps', NULL, CAST(trim(temperature) AS BIGINT) * 10 FROM sensor_readings
WHERE regexp_full_match(trim(temperature), '[+-]?\d+')
  AND TRY_CAST(trim(temperature) AS INTEGER) IS NOT NULL
"""

HOT_REBALANCE_SQL = r"""
SELECT * FROM sensor_readings
WHERE regexp_full_match(trim(temperature), '[+-]?\d+')
  AND TRY_CAST(trim(temperature) AS INTEGER) >= 40
"""

SLIDING_PEAKS_SQL = READINGS_TYPED_SQL + """,
hits AS (
  SELECT sensor_mac, temp, unnest(range(epoch(read_time)::BIGINT // 10 * 10 - 50,
                                        epoch(read_time)::BIGINT + 1, 10)) AS s
  FROM valid_rows)
SELECT sensor_mac, make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 60) * 1000000) AS window_end, max(temp) AS temp_max
FROM hits GROUP BY sensor_mac, s
"""

LARGEST_RISE_SQL = READINGS_TYPED_SQL + """,
r AS (SELECT *, CAST(read_time AS DATE) AS day FROM valid_rows),
lows AS (SELECT *, min(temp) OVER (PARTITION BY sensor_mac, day
                                   ORDER BY read_time, topic_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low FROM r),
best AS (SELECT * FROM lows WHERE temp > low
         QUALIFY row_number() OVER (PARTITION BY sensor_mac, day ORDER BY temp - low DESC,
                                    read_time, topic_partition, msg_offset) = 1)
SELECT sensor_mac, day, temp - low AS rise,
       (SELECT max(e.read_time) FROM r e
        WHERE e.sensor_mac = b.sensor_mac AND e.day = b.day AND e.temp = b.low
          AND (e.read_time, e.topic_partition, e.msg_offset)
              < (b.read_time, b.topic_partition, b.msg_offset)) AS low_time,
       low AS low_temp, read_time AS high_time, temp AS high_temp
FROM best b
"""
