"""Change logs: keyed updates turned into retract and add rows.

Per key, rows in ``order`` are versions 1, 2, ...; version 1 yields an add row, and
each later version a retract row carrying the previous version's values followed by
an add row carrying its own, both numbered with the later version. Versions and
previous values come from the skew-safe scans, so a key updated very often is
still split over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import scans


def retract_log(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                values: Sequence[str]) -> DataFrame:
    """``keys, version, is_add, *values`` rows of the change log of ``df``."""
    v = scans.running(df, keys, order, bucket, {"version": ("count", F.lit(1))})
    p = scans.neighbour(v, keys, order, bucket, list(values), name="_prev")
    changes = F.array(
        F.struct(F.lit(True).alias("is_add"), *[F.col(c).alias(c) for c in values]),
        F.struct(F.lit(False).alias("is_add"),
                 *[F.col(f"_prev.{c}").alias(c) for c in values]))
    count = F.when(F.col("version") > 1, F.lit(2)).otherwise(F.lit(1))
    rows = p.select(*keys, F.col("version").cast("int").alias("version"),
                    F.explode(F.slice(changes, 1, count)).alias("_c"))
    return rows.select(*keys, "version", F.col("_c.is_add").alias("is_add"),
                       *[F.col(f"_c.{c}").alias(c) for c in values])
