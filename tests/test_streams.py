"""Stream jobs over several runs: whatever part of a topic lands first, and whatever is
delivered again, the results equal one run over the whole table."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.plans import ads
from eventide.streaming import archive, jobs, landed
from eventide.streaming.revisions import SLICE, Slices
from tests.compare import diff


def land(spark, table_df, folder, parts: int):
    """Write ``table_df`` as ``parts`` files in arrival order; return their paths."""
    ordered = table_df.withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("broker_ts", "topic_partition",
                                                    "msg_offset")))
    staged = os.path.join(tempfile.mkdtemp(prefix="stage-", dir="/tmp"), "parts")
    ordered.write.partitionBy("_part").parquet(staged)
    files = []
    for i in range(1, parts + 1):
        src = os.path.join(staged, f"_part={i}")
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        part_files = [f for f in os.listdir(src) if f.endswith(".parquet")]
        spark.read.parquet(*[os.path.join(src, f) for f in part_files]).coalesce(1) \
            .write.parquet(target + ".dir")
        inner = [f for f in os.listdir(target + ".dir") if f.endswith(".parquet")][0]
        os.replace(os.path.join(target + ".dir", inner), target)
        files.append(target)
    return files


@pytest.fixture
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_login_append_stream_restart(spark, sf, tmp_path):
    table = spark.read.parquet(os.path.join(sf, "login_lines.parquet"))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    incoming = tempfile.mkdtemp(prefix="incoming-", dir="/tmp")
    files = land(spark, table, incoming, 3)
    base = str(tmp_path / "append")
    for i, f in enumerate(files):
        os.replace(f, os.path.join(landing, os.path.basename(f)))
        src = landed.folder_stream(spark, landing, table.schema)
        jobs.login_append_job(src, base).trigger(availableNow=True).start() \
            .awaitTermination()
    got = spark.read.parquet(f"{base}/out").select(
        "topic_partition", "msg_offset", "username", "ip", "login_time")
    assert not diff(got, sf, jobs.LOGIN_APPEND_STREAM_SQL)


def parts_of(table, folder, conditions, name):
    """One data folder per condition, each with the rows of ``table`` that meet it."""
    folders = [str(folder / f"part{i}") for i in range(len(conditions))]
    for path, condition in zip(folders, conditions):
        table.where(condition).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return folders


#: Half of the topic partitions, then the odd and the even offsets of the others, then a replay.
APART = ["topic_partition % 2 = 1", "topic_partition % 2 = 0 AND msg_offset % 2 = 1",
         "topic_partition % 2 = 0 AND msg_offset % 2 = 0", "topic_partition % 2 = 1"]


@pytest.mark.parametrize("stream, table, sql", [
    (jobs.login_ip_change_stream, "login_lines", jobs.IP_CHANGE_STREAM_SQL),
    (jobs.order_timeout_stream, "order_lines", jobs.ORDER_TIMEOUT_STREAM_SQL),
    (jobs.sensor_overheat_stream, "sensor_readings", jobs.OVERHEAT_STREAM_SQL),
    (jobs.sensor_running_stream, "sensor_readings", jobs.SENSOR_RUNNING_STREAM_SQL),
    (jobs.ad_window_stream, "ad_lines", ads.WINDOW_COUNTS_ALLOWED_SQL),
    (jobs.ad_hourly_distinct_stream, "ad_lines", jobs.AD_HOURLY_DISTINCT_STREAM_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_streams_equal_one_run_however_messages_land(spark, sf, tmp_path, stream, table, sql):
    rows = spark.read.parquet(os.path.join(sf, f"{table}.parquet"))
    for folder in parts_of(rows, tmp_path, APART, table):
        got = stream(spark, folder, base=str(tmp_path / "job"))
    assert not diff(got, sf, sql)


def test_late_views_are_corrected_too(spark, sf, tmp_path):
    rows = spark.read.parquet(os.path.join(sf, "ad_lines.parquet"))
    job = jobs.ad_window_job(str(tmp_path / "job"))
    for folder in parts_of(rows, tmp_path, APART, "ad_lines"):
        job.run(landed.topic_stream(spark, folder, "ad_lines"))
    assert not diff(job.result(spark, "late").drop(SLICE), sf, ads.LATE_SIDE_OUTPUT_SQL)


def test_a_run_that_fails_half_way_is_made_good(spark, sf, tmp_path):
    job = jobs.order_timeout_job(str(tmp_path / "job"))
    whole = job.compute

    def broken(rows):
        paid = whole(rows)["paid"]
        return {"paid": paid, "timeout": paid.withColumn("outcome", F.raise_error(F.lit("stopped")))}

    job.compute = broken
    with pytest.raises(StreamingQueryException):
        job.run(landed.topic_stream(spark, sf, "order_lines"))
    assert job.result(spark, "paid").count() == 0
    job.compute = whole
    job.run(landed.topic_stream(spark, sf, "order_lines"))
    both = job.result(spark, "paid").unionByName(job.result(spark, "timeout"))
    assert not diff(both.drop(SLICE), sf, jobs.ORDER_TIMEOUT_STREAM_SQL)


def test_archive_takes_each_message_once_in_any_order(spark, sf, tmp_path):
    topic = archive.Archive(str(tmp_path / "archive"))
    rows = spark.read.parquet(os.path.join(sf, "login_lines.parquet"))
    sizes = []
    for folder in parts_of(rows, tmp_path, APART, "login_lines"):
        topic.run(landed.topic_stream(spark, folder, "login_lines"))
        sizes.append(topic.ledger(spark).count())
    # A batch repeated after its commit, and one that stopped before it.
    topic.take(rows, 3)
    rows.withColumn("value", F.lit("half")).write.parquet(f"{topic.base}/messages/attempt=b000000009-x")
    assert topic.messages(spark).exceptAll(rows.distinct()).count() == 0
    assert topic.messages(spark).count() == rows.distinct().count()
    assert sizes[1] > sizes[2] == sizes[3]
    assert not diff(topic.ledger(spark), sf, f"SELECT * FROM ({archive.LEDGER_SQL}) WHERE topic = 'login_lines'")


def test_only_slices_that_can_change_are_revised():
    day = Slices(np.arange(6), np.arange(10, 70, 10), np.array([False] * 5 + [True]))
    revised, read = day.to_revise(delay=1, reach=5)
    assert revised.tolist() == [False] * 4 + [True] * 2
    assert read.tolist() == [False] * 3 + [True] * 3
    # A new maximum is carried on until a later slice exceeds it.
    jump = Slices(np.arange(6), np.array([10, 45, 30, 40, 50, 60]), np.arange(6) == 1)
    assert jump.to_revise(delay=1, reach=None)[0].tolist() == [False, True, True, True, True, False]


def test_reading_an_order_stream_between_runs_changes_nothing(spark, sf, tmp_path):
    table = spark.read.parquet(os.path.join(sf, "order_lines.parquet"))
    middle = "timestamp'2026-03-05 12:00:00'"
    folders = parts_of(table, tmp_path, [f"broker_ts < {middle}", f"broker_ts >= {middle}"],
                       "order_lines")
    for folder in folders:
        got = jobs.order_timeout_stream(spark, folder, base=str(tmp_path / "orders"))
        assert got.count() > 0
    assert not diff(got, sf, jobs.ORDER_TIMEOUT_STREAM_SQL)
