"""Kafka topics in the shape of the topic tables.

Both readers return ``topic_partition, msg_offset, broker_ts, value``: the columns
the parsers and stream jobs of this package take, so a job reads a live topic the
same way it reads a landed topic table. They need the Kafka connector on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = [
    F.col("partition").cast("int").alias("topic_partition"),
    F.col("offset").cast("bigint").alias("msg_offset"),
    F.col("timestamp").alias("broker_ts"),
    F.col("value").cast("string").alias("value"),
]


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of message values."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*TOPIC_COLUMNS)


def kafka_batch(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Everything currently in a topic, as a batch table."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).load().select(*TOPIC_COLUMNS))
