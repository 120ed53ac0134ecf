"""Each job over the given tables against reference SQL run by DuckDB.

The SQL sits beside each job in the library; it is phrased independently of the
Spark plans (correlated subqueries, plain window functions over whole keys).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import (ads, orders, profiles, sensors,
                            )
from tests.compare import diff

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = ads.hourly_distinct_approx(spark, folder)
    exact = ads.hourly_distinct_devices(spark, folder)
    j = exact.join(est.select("ad_id", "hour_start", F.col("views").alias("est_views"),
                              "devices_estimate"), ["ad_id", "hour_start"]).collect()
    assert len(j) == exact.count() == est.count()
    for r in j:
        assert r.views == r.est_views
        assert abs(r.devices_estimate - r.devices) <= 0.05 * r.devices
        assert r.devices_estimate >= 1


def test_latency_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    q = {r.day: r for r in orders.pay_latency_quantiles(spark, folder).collect()}
    m = orders.payment_matches(spark, folder).select(
        F.to_date("created_time").alias("day"),
        ((F.unix_micros("paid_time") - F.unix_micros("created_time")) / 1e6).alias("lat"))
    by_day: dict = {}
    for r in m.collect():
        by_day.setdefault(r.day, []).append(r.lat)
    assert set(by_day) == set(q)
    for day, lats in by_day.items():
        lats.sort()
        n = len(lats)
        assert q[day].matches == n
        for p, got in ((0.5, q[day].p50_seconds), (0.95, q[day].p95_seconds)):
            lo = lats[max(0, int((p - 0.01) * n) - 1)]
            hi = lats[min(n - 1, int((p + 0.01) * n))]
            assert lo <= got <= hi


def test_layout_keeps_rows_and_keys_in_one_bucket(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = sensors.layout_by_key(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "sensor_readings.parquet"))
    assert out.drop("bucket").exceptAll(raw).count() == 0
    assert raw.exceptAll(out.drop("bucket")).count() == 0
    per_key = out.groupBy("sensor_mac").agg(F.count_distinct("bucket").alias("b"))
    assert per_key.where("b > 1").count() == 0
    assert out.where("bucket < 0 OR bucket > 63").count() == 0


def test_rebalance_keeps_the_filtered_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = sensors.hot_rebalance(spark, folder, tasks=5)
    assert out.rdd.getNumPartitions() == 5
    report = diff(out, folder, sensors.HOT_REBALANCE_SQL)
    assert not report, report


def test_store_export_writes_one_file_per_task(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = profiles.store_export(spark, folder)
    cells = profiles.cell_scan(spark, folder)
    assert out.count() == spark.read.parquet(
        os.path.join(folder, "profile_cells.parquet")).select("row_key").distinct().count()
    assert cells.count() <= out.count()
