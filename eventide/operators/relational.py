"""Relational helpers: latest row per key, checked broadcasts, lookups and joins.

``latest_by`` and ``earliest_by`` are aggregates of a struct, so Spark combines them
map-side before the shuffle: a key with many rows sends one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest reduced lookup table shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              cols: Sequence[str]) -> DataFrame:
    """One row per key: ``cols`` of the row that is last in ``order``."""
    best = F.max(F.struct(F.struct(*_cols(order)).alias("o"),
                          F.struct(*[F.col(c) for c in cols]).alias("r")))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.r.{c}").alias(c) for c in cols]))


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                cols: Sequence[str]) -> DataFrame:
    """One row per key: ``cols`` of the row that is first in ``order``."""
    best = F.min(F.struct(F.struct(*_cols(order)).alias("o"),
                          F.struct(*[F.col(c) for c in cols]).alias("r")))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.r.{c}").alias(c) for c in cols]))


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows``.

    Beyond the bound the hint is left off and Spark plans a shuffle join (adaptive
    execution may still broadcast when the runtime size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(facts: DataFrame, fact_key: Column, dim: DataFrame, dim_key: str,
           dim_value: str, out: str, default: str | None) -> DataFrame:
    """Append ``dim_value`` of the matching dimension row, or ``default``.

    ``dim`` must hold one row per key, so each fact row yields exactly one row.
    The dimension is broadcast when its size is checked to be bounded.
    """
    small = broadcast_if_bounded(dim.select(F.col(dim_key).alias("_lk_key"),
                                            F.col(dim_value).alias("_lk_val")))
    joined = facts.join(small, fact_key == F.col("_lk_key"), "left")
    value = F.col("_lk_val") if default is None else F.coalesce(F.col("_lk_val"),
                                                                F.lit(default))
    return joined.withColumn(out, value).drop("_lk_key", "_lk_val")


def equi_join(left: DataFrame, right: DataFrame, on: Sequence[str],
              how: str = "inner") -> DataFrame:
    """Inner, left, right or full equi-join; skewed keys are split by adaptive execution."""
    return left.join(right, on=list(on), how=how)
