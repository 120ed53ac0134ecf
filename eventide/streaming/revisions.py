"""Continuous jobs whose results stay right in whatever order messages land.

Whether a message is late depends on all messages that reached the broker before it, also
on those of topic partitions that land here later. No result is therefore final when it is
first known. A job works on slices of arrival time and corrects the slices that new
messages can change:

1. a first query parses the topic and appends the rows to a table split by slice;
2. a second query over that table keeps the largest event time of each slice in Spark's
   state store. For each batch it finds the slices whose results may differ, reads these
   and their neighbours, and writes their results anew with the operators for tables.

Results are only appended. A list of revisions, written last, names the valid write for
each slice: a stopped or repeated batch leaves nothing behind that counts. Rows delivered
again lie in the same slice and are dropped when it is read. The work of a run depends on
the slices it touches, not on the length of the topic, so a run should take in about a
slice of time or more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of
from eventide.functions.records import ARRIVAL_ORDER, TOPIC_KEY
from eventide.operators import scans
from eventide.sinks.stores import path_exists

SLICE = "arrival_slice"
WATERMARK = "watermark"
#: Before every event time, with room for delays.
NEVER = -(1 << 62)


@dataclass(frozen=True)
class Slices:
    """Slices of a topic in order: largest event time (microseconds), and whether rows are new."""

    ids: np.ndarray
    tops: np.ndarray
    fresh: np.ndarray

    def carried(self, among: np.ndarray | bool = True) -> np.ndarray:
        """The largest event time in the slices before each slice, or ``NEVER``."""
        tops = np.where(among, self.tops, NEVER)
        return np.maximum.accumulate(np.concatenate([[NEVER], tops]))[:-1]

    def to_revise(self, delay: int, reach: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Which slices have results to revise, and which must be read for that.

        A slice changes with its own rows and with what earlier slices carry in. Rows on
        time have event times from the carried maximum less ``delay`` up to the slice's own
        maximum; slices whose spans lie within ``reach`` of each other share results. With no
        ``reach`` every slice has results of its own.
        """
        before = self.carried(~self.fresh)
        changed = self.fresh | (self.carried() > before)
        if reach is None:
            return changed, changed

        def near(some: np.ndarray, low: np.ndarray) -> np.ndarray:
            spans = np.column_stack([low[some] - delay, self.tops[some]])
            hit = some.copy()
            for begin, end in spans[spans[:, 0] <= spans[:, 1]]:
                hit |= (begin - reach <= self.tops) & (self.carried() - delay <= end + reach)
            return hit

        revised = near(changed, before)
        return revised, near(revised, self.carried())


@dataclass
class RevisedStream:
    """A job on a stream of topic messages, kept in the folder ``base``.

    ``parse`` turns raw messages into rows with the topic key, ``broker_ts`` and the time
    ``event_col``; it must not drop repeated messages. ``compute`` gets these rows with
    ``arrival_slice`` and ``watermark`` (the largest event time of all rows that arrived
    before, less ``delay_seconds``; null for the first), and returns a table per name in
    ``outputs``, each with the slice that its rows belong to. ``reach_seconds`` is how far
    apart in event time two rows can matter to each other. Slices of about the time between
    two runs keep both the number of files and the repeated work low.
    """

    base: str
    parse: Callable[[DataFrame], DataFrame]
    event_col: str
    compute: Callable[[DataFrame], dict[str, DataFrame]]
    outputs: dict[str, str]
    delay_seconds: float = 0
    reach_seconds: float | None = None
    slice_seconds: int = 3 * 3600

    def run(self, source: DataFrame) -> None:
        """Take in everything that has landed since the last run, and revise the results."""
        spark = source.sparkSession
        rows = self.parse(source).withColumn(SLICE, bucket_of("broker_ts", self.slice_seconds))
        table = f"{self.base}/rows"
        (rows.writeStream.format("parquet").partitionBy(SLICE).option("path", table)
         .option("checkpointLocation", f"{self.base}/progress/rows")
         .trigger(availableNow=True).start().awaitTermination())
        if not path_exists(spark, f"{table}/_spark_metadata"):
            return
        # Within a batch the current time is one value, also when the batch is repeated.
        landed = spark.readStream.schema(rows.schema).parquet(table).select(
            SLICE, F.unix_micros(self.event_col).alias("top"), F.current_timestamp().alias("seen"))
        tops = landed.groupBy(SLICE).agg(F.max("top").alias("top"), F.max("seen").alias("seen"))
        (tops.writeStream.outputMode("complete").foreachBatch(self.revise)
         .option("checkpointLocation", f"{self.base}/progress/revisions")
         .trigger(availableNow=True).start().awaitTermination())

    def revise(self, tops: DataFrame, batch_id: int) -> None:
        """Write the results of all slices that the rows of a batch can change.

        ``tops`` has one row per slice, so its size follows the time the topic spans.
        """
        spark = tops.sparkSession
        known = sorted(tops.collect())
        if not known:
            return
        newest = max(r.seen for r in known)
        slices = Slices(np.array([r[SLICE] for r in known]), np.array([r.top for r in known]),
                        np.array([r.seen == newest for r in known]))
        reach = None if self.reach_seconds is None else int(self.reach_seconds * 1_000_000)
        revised, read = slices.to_revise(int(self.delay_seconds * 1_000_000), reach)
        rows = self.judged(spark, slices, read).persist()
        attempt = f"b{batch_id:09d}-{uuid.uuid4().hex}"
        due = slices.ids[revised].tolist()
        for name, table in self.compute(rows).items():
            (table.where(F.col(SLICE).isin(due)).withColumn("attempt", F.lit(attempt))
             .write.mode("append").partitionBy("attempt").parquet(f"{self.base}/{name}"))
        (spark.createDataFrame([(s, attempt) for s in due], f"{SLICE} bigint, attempt string")
         .coalesce(1).write.mode("append").parquet(f"{self.base}/revisions"))
        rows.unpersist()

    def judged(self, spark: SparkSession, slices: Slices, read: np.ndarray) -> DataFrame:
        """The distinct rows of some slices, each with its watermark."""
        rows = (spark.read.parquet(f"{self.base}/rows")
                .where(F.col(SLICE).isin(slices.ids[read].tolist()))
                .withColumn(SLICE, F.col(SLICE).cast("bigint")).dropDuplicates(TOPIC_KEY))
        carried = spark.createDataFrame(
            [(s, None if c == NEVER else c)
             for s, c in zip(slices.ids.tolist(), slices.carried().tolist())],
            f"{SLICE} bigint, _carried bigint")
        seen = scans.running(rows, [SLICE], ARRIVAL_ORDER, bucket_of("broker_ts", 10),
                             {"_seen": ("max", F.unix_micros(self.event_col))}, inclusive=False)
        delay = F.lit(int(self.delay_seconds * 1_000_000))
        return (seen.join(F.broadcast(carried), SLICE)
                .withColumn(WATERMARK, F.timestamp_micros(F.greatest("_seen", "_carried") - delay))
                .drop("_seen", "_carried"))

    def on_time(self, rows: DataFrame) -> DataFrame:
        """The rows that are not behind their watermark."""
        return rows.where(F.col(WATERMARK).isNull() | (F.col(self.event_col) >= F.col(WATERMARK)))

    def newest_event(self, spark: SparkSession) -> DataFrame:
        """One row with the largest event time of the last slice, as ``newest``."""
        rows = spark.read.parquet(f"{self.base}/rows")
        last = spark.read.parquet(f"{self.base}/revisions").agg(F.max(SLICE)).first()[0]
        return rows.where(F.col(SLICE) == last).agg(F.max(self.event_col).alias("newest"))

    def result(self, spark: SparkSession, name: str) -> DataFrame:
        """An output as it stands after the last run, with the slice of each row."""
        schema = f"{self.outputs[name]}, {SLICE} bigint"
        if not path_exists(spark, f"{self.base}/revisions"):
            return spark.createDataFrame([], schema)
        valid = (spark.read.parquet(f"{self.base}/revisions").groupBy(SLICE)
                 .agg(F.max("attempt").alias("attempt")))
        written = spark.read.schema(f"{schema}, attempt string").parquet(f"{self.base}/{name}")
        return written.join(valid, [SLICE, "attempt"]).select(
            *[c for c in written.columns if c != "attempt"])
