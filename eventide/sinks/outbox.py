"""An outbox: messages are stored before they are sent, so none is lost when a job stops.

``deliver`` stores the messages that are new, sends every stored batch that is not marked as
sent, and marks it. A stop between sending and marking sends that batch again: delivery is
at least once, and each message is stored once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sinks.stores import path_exists, publish, publish_to_folder


def sender(topic: str, broker: dict[str, str] | None, folder: str) -> Callable[[DataFrame], None]:
    """Sends the ``value`` column to a topic of a broker, or without one to a folder.

    ``broker`` holds the options of Spark's Kafka writer, such as ``kafka.bootstrap.servers``.
    """
    if broker:
        return lambda values: publish(values, topic, broker)
    return lambda values: publish_to_folder(values, folder)


def deliver(messages: DataFrame, keys: Sequence[str], base: str,
            send: Callable[[DataFrame], None]) -> None:
    """Store the ``messages`` whose ``keys`` are not yet in the outbox ``base``, and send them."""
    spark = messages.sparkSession
    stored, sent = f"{base}/stored", f"{base}/sent"
    new = messages
    if path_exists(spark, stored):
        new = messages.join(spark.read.parquet(stored).select(*keys), list(keys), "left_anti")
    (new.select(*messages.columns).withColumn("batch", F.lit(f"b{uuid.uuid4().hex}"))
     .write.mode("append").parquet(stored))
    waiting = spark.read.parquet(stored)
    if path_exists(spark, sent):
        waiting = waiting.join(spark.read.parquet(sent), "batch", "left_anti")
    # Read once more by name, so that what is marked is exactly what was sent.
    for row in waiting.select("batch").distinct().collect():
        send(spark.read.parquet(stored).where(F.col("batch") == row.batch))
        spark.createDataFrame([row], "batch string").coalesce(1).write.mode("append").parquet(sent)
