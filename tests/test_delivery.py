"""Writing to a caller's store, sending through the outbox, folds of a caller and file layout."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of
from eventide.operators.folds import fold_groups
from eventide.operators.layout import range_layout
from eventide.plans import profiles
from eventide.session import ship_package
from eventide.sinks import outbox
from eventide.sinks.stores import JsonLinesStore, write_to_store
from eventide.streaming import jobs, status_board
from tests.compare import diff, duck
from tests.test_streams import APART, parts_of


def test_profiles_reach_the_store_whole(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.row_key: r.fields for r in profiles.store_export(spark, folder).collect()}
    _, cells = duck(folder, "SELECT row_key, family || ':' || qualifier, decode(arg_max(value, version)) "
                    "FROM profile_cells GROUP BY ALL")
    wanted = {}
    for key, name, value in cells:
        wanted.setdefault(key, {})[name] = value
    assert got == wanted


def test_a_failing_task_publishes_nothing(spark, tmp_path):
    ship_package(spark)
    rows = spark.range(100).repartition(4)
    store = JsonLinesStore(f"file://{tmp_path}/store")
    broken = rows.select(F.when(F.col("id") == 77, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        write_to_store(broken, store, batch_size=3)
    assert not (tmp_path / "store" / "rows").exists()
    write_to_store(rows, store, batch_size=3)
    assert spark.read.json(f"{tmp_path}/store/rows").select("id").exceptAll(rows).count() == 0
    assert len(os.listdir(tmp_path / "store" / "rows")) == 4


def test_the_outbox_sends_again_after_a_stop_and_loses_nothing(spark, tmp_path):
    base, topic = str(tmp_path / "outbox"), str(tmp_path / "topic")
    send = outbox.sender("alerts", None, topic)

    def table(*values):
        return spark.createDataFrame([(v, f"text {v}") for v in values], "id int, value string")

    def stopped(values):
        send(values)
        raise RuntimeError("stopped before marking")

    outbox.deliver(table(1, 2), ["id"], base, send)
    with pytest.raises(RuntimeError):
        outbox.deliver(table(2, 3), ["id"], base, stopped)
    outbox.deliver(table(3, 4), ["id"], base, send)
    outbox.deliver(table(3, 4), ["id"], base, send)
    sent = sorted(r.value for r in spark.read.text(topic).collect())
    assert sent == ["text 1", "text 2", "text 3", "text 3", "text 4"]
    assert spark.read.parquet(f"{base}/stored").count() == 4


def test_alert_feed_goes_on_where_it_stopped(spark, data_root, tmp_path):
    sf, base = os.path.join(data_root, "sf0.001"), str(tmp_path / "feed")
    middle = "timestamp'2026-03-05 12:00:00'"
    for name in ("login_lines", "order_lines", "sensor_readings"):
        rows = spark.read.parquet(f"{sf}/{name}.parquet")
        folders = parts_of(rows, tmp_path, [f"broker_ts < {middle}", f"broker_ts >= {middle}"], name)
    for folder in folders:
        feed = jobs.alert_feed_stream(spark, folder, base=base)
    assert not diff(feed, sf, jobs.ALERT_FEED_SQL)
    sent = spark.read.text(f"{base}/alerts")
    assert sent.count() > 0
    assert sent.exceptAll(feed.select("message")).count() == 0


def test_status_board_is_corrected_when_messages_land_apart(spark, data_root, tmp_path):
    sf = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{sf}/order_lines.parquet")
    for folder in parts_of(rows, tmp_path, APART, "order_lines"):
        board = status_board.order_status_board_stream(spark, folder, base=str(tmp_path / "board"))
    assert not diff(board, sf, status_board.STATUS_BOARD_SQL)


def test_status_log_takes_back_moves_by_columns_alone(spark, capsys):
    def message(second, status, seen):
        return f"struct(timestamp_seconds({second}) AS broker_ts, 0 AS topic_partition, {second}L AS msg_offset, " \
               f"'{status}' AS status, timestamp_seconds({seen}) AS seen)"

    late = [message(10, "new", 1), message(30, "paid", 1), message(20, "paid", 2)]
    again = [message(10, "new", 1), message(10, "new", 2)]
    orders = spark.range(1).selectExpr(f"""inline(array(
        struct('late' AS order_id, array({", ".join(late)}) AS messages),
        struct('again' AS order_id, array({", ".join(again)}) AS messages)))""")
    changes = status_board.log_changes(orders)
    assert sorted(map(tuple, changes.collect())) == [
        ("late", 20_000_000, "new", False, 1), ("late", 20_000_000, "paid", True, 1),
        ("late", 30_000_000, "new", False, -1), ("late", 30_000_000, "paid", True, -1)]
    changes.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("width", [2, 7, 1000])
def test_folds_keep_the_order_of_a_hot_key(spark, width):
    """The fold joins texts, so any change of order shows."""
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.8 else f"k{i % 5}", i, str(i % 10)) for i in range(900)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, i int, text string")
    table = table.withColumn("at", F.timestamp_seconds("i"))
    folded = fold_groups(table, ["k"], ["at"], bucket_of("at", 100), lambda place: F.col("text"),
                         lambda a, b: F.concat(a, b), width=width)
    wanted = {}
    for k, _, text in rows:
        wanted[k] = wanted.get(k, "") + text
    assert dict(folded.collect()) == wanted


def test_files_are_limited_and_follow_the_order(spark, tmp_path):
    rows = [("hot", "t", i) for i in range(700)] + [(None, None, 1)] * 30 + [
        (f"s{i % 40:02d}", f"{i:04d}", i) for i in range(800)]
    table = spark.createDataFrame(rows, "sensor string, time string, n int")
    laid = range_layout(table, ["sensor", "time"], ["n"], 50, str(tmp_path / "files"))
    found = laid.collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, rows))
    files = {}
    for r in found:
        files.setdefault(r.file_no, []).append((r.sensor or "", r.time or ""))
    assert sorted(files) == list(range(len(files)))
    assert max(map(len, files.values())) <= 50 and len(files) <= 2 * math.ceil(len(rows) / 50)
    assert all(max(files[i]) <= min(files[i + 1]) for i in range(len(files) - 1))
