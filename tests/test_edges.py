"""Inputs at the edges: number shapes, far times, growing files, partitions landing apart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.functions import parse as P
from eventide.plans import members
from eventide.streaming import jobs, landed


def test_only_plain_numbers_are_numbers(spark):
    words = ["1013.2", "-.5", "1e3", "NaN", "Infinity", "12.5d", "", "0x1"]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select(P.to_double(F.col("w"))).collect()]
    assert got == [1013.2, -0.5, 1000.0, None, None, None, None, None]


def test_far_milliseconds_do_not_fail(spark):
    far = [9_100_000_000_000_000, -(2**63), 2**63 - 1, 0]
    got = [r[0] for r in spark.createDataFrame([(m,) for m in far], "m bigint")
           .select(P.millis_to_time(F.col("m")).isNotNull()).collect()]
    assert got == [True, False, False, True]


def test_merge_takes_lines_added_to_a_file_and_repeats_nothing(spark):
    # Member lines made up for this test.
    rows = [("f", 1, "id,name,age\r"), ("f", 2, "1,Ann,20\r"), ("f", 3, "2,Bo,30\r"),
            ("f", 4, "1,Ann,21\r")]
    table = tempfile.mkdtemp(prefix="members-")
    for size in (2, 4, 4):
        lines = spark.createDataFrame(rows[:size], "file_name string, line_no bigint, value string")
        got = {tuple(r) for r in members.merge_members(lines, table).collect()}
    assert got == {(1, "Ann", 21, 1), (2, "Bo", 30, 0)}


def test_ingest_keeps_partitions_that_land_apart(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet")
    folder, base = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    parts = [r[0] for r in table.select("topic_partition").distinct().orderBy(
        F.desc("topic_partition")).collect()]
    for part in [*parts, parts[0]]:
        (table.where(F.col("topic_partition") == part).coalesce(1).write.mode("append")
         .parquet(folder))
        source = landed.folder_stream(spark, folder, table.schema)
        for writer in jobs.feed_ingest_job(source, base):
            writer.trigger(availableNow=True).start().awaitTermination()
    typed = spark.read.parquet(f"{base}/typed").select("topic_partition", "msg_offset")
    bad = spark.read.parquet(f"{base}/quarantine").select("topic_partition", "msg_offset")
    taken = typed.union(bad)
    wanted = table.select("topic_partition", "msg_offset").distinct()
    assert taken.count() == wanted.count()
    assert wanted.exceptAll(taken).count() == 0


def test_lines_of_text_files_are_numbered_across_blocks(spark, tmp_path):
    from eventide.sources.text import text_scan

    for name, count in (("a.log", 500), ("b.log", 3)):
        (tmp_path / name).write_text("".join(f"{name} line {i + 1}\n" for i in range(count)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = text_scan(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 503
    assert all(r.value == f"{r.file_path.rsplit('/', 1)[1]} line {r.line_no}" for r in rows)
