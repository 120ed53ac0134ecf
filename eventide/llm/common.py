"""Helpers shared by the text operators.

Texts reach Python as UTF-8 bytes. ``bytes.split()`` and ``bytes.lower()`` know ASCII
only, which is exactly the word and letter-case rule of these operators: words are
runs without space, tab, newline, vertical tab, form feed or carriage return, and only
A-Z change when lower-cased.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir, ship_package

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


def text_bytes(text: str | Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col, F.lit("")).cast("binary")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later jobs start from the files, so neither a lost executor nor a second use
    repeats the work before them.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Give Python workers this package, and batches small enough for long texts."""
    ship_package(spark)
    if int(spark.conf.get(BATCH_CONF)) > BATCH_ROWS:
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))


def with_package(df: DataFrame) -> DataFrame:
    """``df`` unchanged, after its session's Python workers were prepared."""
    prepare_workers(df.sparkSession)
    return df


def sample_rows(df: DataFrame, key: str, most: int, salt: int = 0) -> DataFrame:
    """At most ``most`` rows of ``df``, the same ones in every run.

    The rows are those with the smallest hash of ``key``. A first cut by the hash
    leaves few more than needed, so the ordered cut is small at any table size.
    """
    h = F.xxhash64(F.lit(salt), F.col(key).cast("string"))
    total = df.count()
    if total > 2 * most:
        share = int(2_000_000 * most / total) + 1
        df = df.where(F.pmod(h, F.lit(1_000_000)) < F.lit(share))
    return df.orderBy(F.pmod(h, F.lit(1_000_000)), h, F.col(key)).limit(most)


def list_array(values: pa.Array, sizes: list[int]) -> pa.Array:
    """A list column whose rows take ``sizes`` values each, in order."""
    import numpy as np

    offsets = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
