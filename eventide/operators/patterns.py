"""Per-key event patterns with a time bound, on batch DataFrames.

Rows of a key are taken in ``(time, *ties)`` order; the bound is strict
(``later - earlier < within``); matches may overlap. Each pattern is a composition
of the skew-safe scans in :mod:`eventide.operators.scans`, so a key with a large
share of the rows is split by time rather than sent to one task.

* :func:`next_changed`   - a row directly after a row of the same key whose value
  differs (``begin.next`` with a condition on the earlier step).
* :func:`followed_by`    - each start row with the first later end row
  (``begin.followedBy``); split into matches and timeouts by the caller.
* :func:`followed_by_any_counts` - for n-step ``followedByAny`` chains of qualifying
  rows, the number of chains each row completes, without listing them.
* :func:`followed_by_any` - the chains themselves (three steps).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of
from eventide.operators import scans


def next_changed(df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str],
                 value_col: str, within_seconds: float, bucket_seconds: float = 600.0,
                 prev_name: str = "prev") -> DataFrame:
    """Rows whose directly preceding row of the same key has another ``value_col``
    and a time less than ``within_seconds`` earlier.

    Adds ``prev``, a struct of the preceding row's value, time and ties.
    ``bucket_seconds`` only sets how finely a key is split; it does not change results.
    """
    with_prev = scans.neighbour(
        df, keys, [time_col, *ties], bucket_of(time_col, bucket_seconds),
        [value_col, time_col, *ties], name=prev_name)
    gap = (F.unix_micros(F.col(time_col))
           - F.unix_micros(F.col(f"{prev_name}.{time_col}")))
    return with_prev.where(
        F.col(prev_name).isNotNull()
        & ~F.col(value_col).eqNullSafe(F.col(f"{prev_name}.{value_col}"))
        & (gap < F.lit(int(within_seconds * 1_000_000))))


def followed_by(starts: DataFrame, ends: DataFrame, keys: Sequence[str], time_col: str,
                ties: Sequence[str], within_seconds: float, carry_cols: Sequence[str],
                name: str = "match") -> DataFrame:
    """Each start row with the first later end row of the same key within the bound.

    Adds ``name`` (struct of ``carry_cols``, the end's time and ties, or null) and
    ``matched`` (true when that end row is less than ``within_seconds`` later).
    Two starts may share one end row. Rows in between that are neither are skipped.
    """
    found = scans.first_following(starts, ends, keys, time_col, ties, within_seconds,
                                  carry_cols, name="_next")
    gap = (F.unix_micros(F.col(f"_next.{time_col}")) - F.unix_micros(F.col(time_col)))
    matched = F.coalesce(gap < F.lit(int(within_seconds * 1_000_000)), F.lit(False))
    return (found.withColumn("matched", matched)
            .withColumn(name, F.when(F.col("matched"), F.col("_next")))
            .drop("_next"))


def followed_by_any_counts(df: DataFrame, keys: Sequence[str], time_col: str,
                           ties: Sequence[str], within_seconds: float, steps: int = 3,
                           name: str = "match_count") -> DataFrame:
    """Rows that complete at least one chain of ``steps`` qualifying rows within the bound.

    For a row c with m earlier rows of its key less than the bound before it, c
    completes C(m, steps - 1) chains. Only rows with a positive count are kept.
    """
    counted = scans.recent_count(df, keys, time_col, ties, within_seconds, name="_m")
    k = steps - 1
    m = F.col("_m")
    # C(m, k) as a product of exact integer ratios.
    comb = F.lit(1).cast("bigint")
    for i in range(k):
        comb = comb * (m - F.lit(i))
    fact = 1
    for i in range(2, k + 1):
        fact *= i
    return (counted.where(m >= F.lit(k))
            .withColumn(name, (comb / F.lit(fact)).cast("bigint"))
            .drop("_m"))


def followed_by_any(df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str],
                    within_seconds: float, cols: Sequence[str]) -> DataFrame:
    """Every ordered triple (first, second, third) of rows of one key, first before
    second before third, with ``third - first < within``. Structs ``first``,
    ``second`` and ``third`` hold ``cols``.

    Built from the pairs (x, third) less than the bound apart, joined with
    themselves on the third row: the work follows the number of triples.
    """
    pairs = scans.recent_pairs(df, keys, time_col, ties, within_seconds, cols)
    order_cols = [time_col, *ties]
    ident = [f"later.{c}" for c in order_cols]
    a = pairs.select(*keys, F.col("earlier").alias("first"), F.col("later").alias("third"))
    b = pairs.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     F.col("earlier").alias("second"),
                     *[F.col(x).alias(f"_id{i}") for i, x in enumerate(ident)])
    cond = [F.col(k) == F.col(f"_k_{k}") for k in keys]
    cond += [F.col(f"third.{c}") == F.col(f"_id{i}") for i, c in enumerate(order_cols)]
    ord_a = F.struct(*[F.col(f"first.{c}") for c in order_cols])
    ord_b = F.struct(*[F.col(f"second.{c}") for c in order_cols])
    joined = a.join(b, on=cond, how="inner").where(ord_a < ord_b)
    return joined.select(*keys, "first", "second", "third")
