"""Hadoop sequence files of text keys and values.

Sequence files are read through the RDD API, the only Spark reader for them, and
turned into a two-column DataFrame right away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"


def read_sequence_file(spark: SparkSession, path: str, min_splits: int | None = None
                       ) -> DataFrame:
    """Key-value pairs of the sequence files at ``path`` as ``key, value`` strings."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT, minSplits=min_splits)
    return spark.createDataFrame(rdd, "key string, value string")


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write two string columns as a sequence file of text pairs, one file per task."""
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path)
