"""Data layout: rebalancing, key partitioning, bucketed storage and replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, tasks: int) -> DataFrame:
    """Spread rows evenly over ``tasks`` partitions, rows unchanged.

    Round-robin: every input task deals its rows one by one over the outputs, so
    the rows each input task sends to two outputs differ by at most one.
    """
    return df.repartition(tasks)


def key_bucket(key: str, buckets: int, null_bucket: int = 0):
    """Bucket number of a key: a hash modulo ``buckets``; null keys go to ``null_bucket``."""
    return (F.when(F.col(key).isNull(), F.lit(null_bucket))
            .otherwise(F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))).cast("int"))


def bucket_layout(df: DataFrame, key: str, buckets: int, path: str,
                  spread: int = 8) -> DataFrame:
    """Write ``df`` with one folder per key bucket and return it read back with ``bucket``.

    All rows of a key land in one bucket folder. Before writing, rows are shuffled on
    ``(bucket, spread part)``, where the spread part is a hash of the whole row: a
    bucket holding a hot key is written by ``spread`` tasks instead of one, and each
    task writes files for few buckets. The shuffle takes its partition count from
    the session, and adaptive execution merges small partitions.
    """
    b = df.withColumn("bucket", key_bucket(key, buckets))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    (b.repartition(F.col("bucket"), part)
     .write.mode("errorifexists").partitionBy("bucket").parquet(path))
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns, F.col("bucket").cast("int").alias("bucket"))


def range_layout(df: DataFrame, order: list[str], ties: list[str], rows_per_file: int, path: str
                 ) -> DataFrame:
    """Write ``df`` in ``order`` over files of at most ``rows_per_file`` rows, and return it
    read back with ``file_no``, the place of its file along the order.

    Ranges are cut at quantiles of a sample. A hash of ``ties`` splits rows that are equal in
    ``order``, so a key of any size is spread over as many tasks and files as it needs. Each
    task fills its files one after another; there are at most twice as many files as needed.
    """
    tasks = max(1, df.count() // (4 * rows_per_file))
    columns = [*order, F.xxhash64(*ties)]
    (df.repartitionByRange(tasks, *columns).sortWithinPartitions(*columns)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    # Names begin with the numbers of task and file, so they sort along the order.
    names = sorted(f.rsplit("/", 1)[-1] for f in back.inputFiles())
    numbers = df.sparkSession.createDataFrame(list(enumerate(names)), "file_no int, _name string")
    return (back.withColumn("_name", F.col("_metadata.file_name")).join(numbers, "_name")
            .select(*df.columns, "file_no"))
