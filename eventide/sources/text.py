"""Text sources: numbered lines of files, and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scans import running


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path``: ``file_path, line_no`` (from 1), ``value``.

    Large files are read in blocks. Lines are numbered within their block and the lines of
    earlier blocks are added, so no task has to see a whole file. The log jobs take this
    table as it is; the member jobs call ``file_path`` ``file_name``.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    numbered = running(lines, ["file_path"], ["place"], F.col("block"),
                       {"line_no": ("count", F.lit(1))})
    return numbered.select("file_path", "line_no", "value")


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files landing in ``folder``, as a stream with a ``value`` column."""
    return spark.readStream.text(folder)


def generate_sequence(spark: SparkSession, lo: int, hi: int,
                      partitions: int | None = None) -> DataFrame:
    """The integers ``lo`` to ``hi``, both included, as a parallel range ``id``."""
    return spark.range(lo, hi + 1, numPartitions=partitions)
