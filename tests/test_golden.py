"""Small hand-built inputs with known answers, including the boundary cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of, fields_dropping_trailing
from eventide.functions.records import parse_members
from eventide.operators import lateness, patterns, scans
from eventide.operators.relational import latest_by, lookup
from eventide.sinks.files import delimited_line

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_split_keeps_leading_and_inner_empty_words(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",)], "value string")
    got = [r[0] for r in df.select(fields_dropping_trailing("value", " ")).collect()]
    assert got == [["", "a", "", "b"], [""], []]


def test_running_mean_from_second_row(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([3, 5, 7, 4, 2])],
                               "k int, seq int, v int")
    r = scans.running(df, ["k"], ["seq"], F.floor(F.col("seq") / 2),
                      {"n": ("count", F.lit(1)), "s": ("sum", F.col("v"))})
    got = [row.s / row.n for row in r.where("n >= 2").orderBy("seq").collect()]
    assert got == [4.0, 5.0, 4.75, 4.2]


def test_running_mean_from_third_row_counts_equal_values(spark):
    rows = [(1, 3), (2, 3), (1, 3), (1, 3), (1, 5), (1, 3), (1, 3)]
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)],
                               "k int, seq int, v int")
    r = scans.running(df, ["k"], ["seq"], F.col("seq"),
                      {"n": ("count", F.lit(1)), "s": ("sum", F.col("v"))})
    got = [(row.k, round(row.s / row.n, 6)) for row in
           r.where("n >= 3").orderBy("seq").collect()]
    assert got == [(1, 3.0), (1, 3.5), (1, 3.4), (1, round(20 / 6, 6))]


def test_running_sum_on_every_row(spark):
    df = spark.createDataFrame([(1, i, 3) for i in range(8)], "k int, seq int, v int")
    r = scans.running(df, ["k"], ["seq"], F.floor(F.col("seq") / 3),
                      {"s": ("sum", F.col("v"))})
    assert [x.s for x in r.orderBy("seq").collect()] == [3, 6, 9, 12, 15, 18, 21, 24]


def test_count_window_mean_uses_integer_division(spark):
    vals = [1, 2, 2, -1, -2, -4, 9]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)],
                               "k string, seq int, v int")
    r = scans.running(df, ["k"], ["seq"], F.lit(0), {"n": ("count", F.lit(1))})
    g = (r.withColumn("w", F.floor((F.col("n") - 1) / 3))
         .groupBy("w").agg(F.count(F.lit(1)).alias("c"), F.sum("v").alias("s"))
         .where("c = 3").orderBy("w"))
    assert [float(x) for x in (row.s for row in g.collect())] == [5.0, -7.0]
    got = [row[0] for row in g.select(F.expr("s div 3").cast("double")).collect()]
    assert got == [1.0, -2.0]


def _logins(spark, rows):
    return spark.createDataFrame(
        [("u", ip, at(t), 0, i) for i, (ip, t) in enumerate(rows)],
        "username string, ip string, login_time timestamp, topic_partition int, "
        "msg_offset bigint")


def test_ip_change_within_bound_is_strict(spark):
    df = _logins(spark, [("A", 0), ("A", 10), ("B", 20), ("C", 140), ("A", 150)])
    hits = patterns.next_changed(df, ["username"], "login_time",
                                 ["topic_partition", "msg_offset"], "ip", 120,
                                 bucket_seconds=30)
    got = sorted((r.ip, r.login_time) for r in hits.collect())
    assert got == [("A", at(150)), ("B", at(20))]


def _orders(spark, rows):
    return spark.createDataFrame(
        [("o", st, at(t), 1.0, 0, i) for i, (st, t) in enumerate(rows)],
        "order_id string, status string, event_time timestamp, price double, "
        "topic_partition int, msg_offset bigint")


def _match(spark, rows):
    df = _orders(spark, rows)
    m = patterns.followed_by(df.where("status = '1'"), df.where("status = '2'"),
                             ["order_id"], "event_time", ["topic_partition", "msg_offset"],
                             900, ["price"], name="pay")
    return sorted((r.event_time, r.matched, r.pay.event_time if r.pay else None)
                  for r in m.collect())


def test_followed_by_skips_other_statuses(spark):
    assert _match(spark, [("1", 0), ("3", 10), ("2", 20), ("2", 30)]) == [
        (at(0), True, at(20))]


def test_two_creations_share_one_payment(spark):
    assert _match(spark, [("1", 0), ("1", 5), ("2", 20)]) == [
        (at(0), True, at(20)), (at(5), True, at(20))]


def test_payment_exactly_at_bound_times_out(spark):
    assert _match(spark, [("1", 0), ("2", 900)]) == [(at(0), False, None)]


def _hot(spark, rows):
    return spark.createDataFrame(
        [("s", "d", temp, at(t), 0, i) for i, (temp, t) in enumerate(rows)],
        "sensor_mac string, device_mac string, temp int, read_time timestamp, "
        "topic_partition int, msg_offset bigint").where("temp >= 40")


def test_overheat_counts_and_triples(spark):
    df = _hot(spark, [(40, 0), (39, 10), (41, 20), (42, 30), (43, 40)])
    ties = ["topic_partition", "msg_offset"]
    counts = patterns.followed_by_any_counts(df, ["sensor_mac"], "read_time", ties, 180)
    assert sorted((r.temp, r.match_count) for r in counts.collect()) == [(42, 1), (43, 3)]
    triples = patterns.followed_by_any(df, ["sensor_mac"], "read_time", ties, 180,
                                       ["temp"])
    assert sorted(r.third.temp for r in triples.collect()) == [42, 43, 43, 43]


def test_overheat_span_of_exactly_three_minutes_does_not_match(spark):
    df = _hot(spark, [(40, 0), (41, 90), (42, 180)])
    ties = ["topic_partition", "msg_offset"]
    assert patterns.followed_by_any(df, ["sensor_mac"], "read_time", ties, 180,
                                    ["temp"]).count() == 0


def test_lateness_classes(spark):
    times = [101, 112, 100, 114, 100.5, 103]
    df = spark.createDataFrame(
        [(at(i), i, 0, T0 + dt.timedelta(seconds=t)) for i, t in enumerate(times)],
        "broker_ts timestamp, msg_offset bigint, topic_partition int, ev timestamp")
    c = lateness.classify(df, "ev", ["broker_ts", "topic_partition", "msg_offset"],
                          3, 10, 2)
    got = {r.msg_offset: r.status for r in c.collect()}
    assert got == {0: "on_time", 1: "on_time", 2: "allowed", 3: "on_time", 4: "late",
                   5: "on_time"}
    side = lateness.classify(df, "ev", ["broker_ts", "topic_partition", "msg_offset"],
                             3, 10, 0)
    assert sorted(r.msg_offset for r in side.where("status = 'late'").collect()) == [2, 4]


def test_hourly_distinct_devices(spark):
    df = spark.createDataFrame([("a", at(0)), ("a", at(10)), ("b", at(3599)),
                                ("a", at(3600))], "dev string, ts timestamp")
    g = df.groupBy(F.window("ts", "1 hour").end.alias("e")).agg(
        F.count_distinct("dev").alias("n"))
    assert sorted((r.e, r.n) for r in g.collect()) == [(at(3600), 2), (at(7200), 1)]


def test_lookup_takes_latest_product_and_default(spark):
    products = spark.createDataFrame([("p1", "p1,old", 1), ("p1", "p1,new", 2)],
                                     "product_id string, line string, loaded_seq long")
    dim = latest_by(products, ["product_id"], ["loaded_seq"], ["line"])
    items = spark.createDataFrame([("x,y,p1",), ("x,y,p9",)], "value string")
    out = lookup(items, F.get(F.split("value", ","), 2), dim, "product_id", "line", "pl",
                 "none")
    assert sorted((r.value, r.pl) for r in out.collect()) == [("x,y,p1", "p1,new"),
                                                              ("x,y,p9", "none")]


def test_member_csv_rows(spark):
    lines = ["id,name,age\r", "1,a,28\r", "2,b,x\r", "3,c\r", "4,d,\r", "5,e,30,z\r"]
    df = spark.createDataFrame([("m.csv", i + 1, v) for i, v in enumerate(lines)],
                               "file_name string, line_no long, value string")
    got = sorted((r.id, r.age) for r in parse_members(df).where("valid").collect())
    assert got == [(1, 28), (4, None), (5, 30)]


def test_delimited_line_has_no_quoting_and_empty_nulls(spark):
    df = spark.createDataFrame([(1, " a ", None)], "a int, b string, c string")
    assert df.select(delimited_line(["a", "b", "c"], "===")).first()[0] == "1=== a ==="


def test_bucket_of_is_epoch_aligned(spark):
    df = spark.createDataFrame([(at(0),), (at(599),), (at(600),)], "t timestamp")
    b = [r[0] for r in df.select(bucket_of("t", 600)).collect()]
    assert b[0] == b[1] and b[2] == b[0] + 1
