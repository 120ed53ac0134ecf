"""A continuous archive of message topics with a ledger of what is safely stored.

The ledger holds unbroken runs of archived offsets, so it grows with the holes in a topic
and not with its messages. It also tells which messages are new: those outside its runs. A
batch stores its new messages, then the ledger that includes them, and last its own name in
the list of commits. Only what this list names counts, so a batch that stops half-way or is
repeated changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.records import TOPIC_KEY
from eventide.session import run_dir, use_utc
from eventide.sinks.stores import path_exists
from eventide.streaming import landed

TOPICS = ["sensor_readings", "login_lines", "order_lines", "order_item_lines", "ad_lines"]
RUNS = ("topic_partition int, first_offset bigint, last_offset bigint, messages bigint, "
        "first_broker_ts timestamp, last_broker_ts timestamp")
#: Offsets looked at together; a long run is compared with each block it covers.
BLOCK = 100_000


def block_of(offset: str):
    return F.floor(F.col(offset) / BLOCK).cast("bigint")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs of offsets that follow each other without a hole, as one."""
    order = Window.partitionBy("topic_partition").orderBy("first_offset")
    begins = F.coalesce(F.lag("last_offset").over(order) + 1 != F.col("first_offset"), F.lit(True))
    numbered = runs.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    return numbered.groupBy("topic_partition", "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("messages").alias("messages"), F.min("first_broker_ts").alias("first_broker_ts"),
        F.max("last_broker_ts").alias("last_broker_ts")).drop("_run")


def runs_of(messages: DataFrame) -> DataFrame:
    """The runs of distinct messages. Offsets are numbered within blocks, so a large topic
    partition is split over tasks; runs are joined across blocks afterwards."""
    within = Window.partitionBy("topic_partition", "_block").orderBy("msg_offset")
    rows = messages.select(*TOPIC_KEY, "broker_ts", block_of("msg_offset").alias("_block"))
    shift = F.col("msg_offset") - F.row_number().over(within)
    return joined_runs(rows.withColumn("_shift", shift).groupBy("topic_partition", "_block", "_shift").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts")).drop("_block", "_shift"))


@dataclass
class Archive:
    """The archive of one topic in the folder ``base``."""

    base: str

    def run(self, source: DataFrame) -> None:
        """Archive everything that has landed since the last run."""
        (source.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.base}/progress")
         .trigger(availableNow=True).start().awaitTermination())

    def take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"b{batch_id:09d}-{uuid.uuid4().hex}"
        known = self.ledger(spark)
        covered = known.select("topic_partition", "first_offset", "last_offset", F.explode(F.sequence(
            block_of("first_offset"), block_of("last_offset"))).alias("_block"))
        new = batch.dropDuplicates(TOPIC_KEY).withColumn("_block", block_of("msg_offset")).alias("m").join(
            covered.alias("c"), (F.col("m.topic_partition") == F.col("c.topic_partition"))
            & (F.col("m._block") == F.col("c._block"))
            & F.col("m.msg_offset").between(F.col("c.first_offset"), F.col("c.last_offset")),
            "left_anti").select(*batch.columns)
        written = f"{self.base}/messages/attempt={attempt}"
        new.write.parquet(written)
        stored = spark.read.schema(batch.schema).parquet(written)
        joined_runs(known.unionByName(runs_of(stored))).write.parquet(f"{self.base}/ledgers/{attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(
            f"{self.base}/commits")

    def ledger(self, spark: SparkSession) -> DataFrame:
        """The runs of offsets that are archived."""
        if not path_exists(spark, f"{self.base}/commits"):
            return spark.createDataFrame([], RUNS)
        last = spark.read.parquet(f"{self.base}/commits").agg(F.max("attempt")).first()[0]
        return spark.read.schema(RUNS).parquet(f"{self.base}/ledgers/{last}")

    def messages(self, spark: SparkSession) -> DataFrame:
        """The archived messages, each once and unchanged."""
        rows = spark.read.parquet(f"{self.base}/messages")
        return rows.join(spark.read.parquet(f"{self.base}/commits"), "attempt", "left_semi").drop("attempt")


def topic_archive_stream(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Archive all five topics, and return the ledger: unbroken runs of archived offsets.

    Called again with the same ``base``, the job goes on where it stopped.
    """
    use_utc(spark)
    base = base or run_dir(spark, "topic_archive_stream")
    ledgers = None
    for topic in TOPICS:
        archive = Archive(f"{base}/{topic}")
        archive.run(landed.topic_stream(spark, data_dir, topic))
        ledger = archive.ledger(spark).select(F.lit(topic).alias("topic"), "*")
        ledgers = ledger if ledgers is None else ledgers.unionByName(ledger)
    return ledgers


# Reference SQL (DuckDB) over the raw tables, used by the tests.
LEDGER_SQL = f"""
WITH m AS ({" UNION ".join(
    f"SELECT '{t}' AS topic, topic_partition, msg_offset, broker_ts FROM {t}" for t in TOPICS)}),
runs AS (SELECT *, msg_offset - row_number() OVER (PARTITION BY topic, topic_partition
                                                   ORDER BY msg_offset) AS shift FROM m)
SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM runs GROUP BY topic, topic_partition, shift
"""
