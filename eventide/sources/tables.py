"""Reading the input tables.

Topic tables are message logs as they land from a log broker: one row per delivered
message, keyed by ``(topic_partition, msg_offset)``. A consumer replay delivers a
message again as an identical row, so ``distinct_messages`` keeps one row per key.
It is an aggregate with a map-side partial step, so copies collapse before the
shuffle even when one message is copied many times. No filter passes below it; as copies
are equal in every column, jobs parse and filter first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.records import TOPIC_KEY


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``: replayed copies count once."""
    return df.dropDuplicates(TOPIC_KEY)
