"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one
task. With a hot key (one sensor, one service account, one ad) that task holds a
large share of the table and the job stalls on it. The scans below split every key
into buckets of a coarse, monotone function of the order (usually a time bucket):

1. the per-row work runs in windows partitioned by ``(key, bucket)``;
2. one summary row per ``(key, bucket)`` (a partial aggregate, so map-side combined)
   is scanned per key to give what earlier buckets carry in;
3. the carry is joined back on ``(key, bucket)``. That join shuffles both sides on
   ``(key, bucket)``, which is also the partitioning of step 1, so no extra exchange
   is added; adaptive execution turns it into a broadcast when the carry is small.

The summary table has one row per non-empty bucket of a key, so a hot key costs as
many rows there as it has buckets, never as many as it has events. Keys must not be
null (equality joins); callers filter or replace null keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"

_AGG = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}
# How the totals of earlier buckets are folded together.
_FOLD = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(fn: str, carried: Column, local: Column) -> Column:
    if fn == "count":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    if fn == "sum":
        return (F.when(carried.isNull(), local).when(local.isNull(), carried)
                .otherwise(carried + local))
    if fn == "max":
        return F.greatest(carried, local)
    return F.least(carried, local)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            bucket: Column, measures: dict[str, tuple[str, Column]],
            inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``measures`` maps an output column to ``(fn, column)`` with fn one of
    ``sum``, ``count``, ``max``, ``min``. With ``inclusive`` the current row counts;
    otherwise only rows strictly before it. ``bucket`` must not decrease along
    ``order`` within a key. With no keys the scan runs over the whole table; the
    summary is then one row per bucket, bounded by the time span, not the data size.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket)
    totals = b.groupBy(*keys, BUCKET).agg(
        *[_AGG[fn](c).alias(f"_tot_{name}") for name, (fn, c) in measures.items()])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, BUCKET,
        *[_FOLD[fn](F.col(f"_tot_{name}")).over(earlier).alias(f"_car_{name}")
          for name, (fn, _) in measures.items()])
    joined = b.join(carry, on=[*keys, BUCKET], how="inner")
    frame_end = 0 if inclusive else -1
    within = (Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))
              .rowsBetween(Window.unboundedPreceding, frame_end))
    out = joined.select(
        "*",
        *[_combine(fn, F.col(f"_car_{name}"), _AGG[fn](c).over(within)).alias(name)
          for name, (fn, c) in measures.items()])
    return out.drop(BUCKET, *[f"_car_{name}" for name in measures])


def neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              carry_cols: Sequence[str], name: str = "prev",
              following: bool = False) -> DataFrame:
    """Add a struct ``name`` holding ``carry_cols`` of the previous row of the same key.

    With ``following`` it is the next row instead. Null for the first (last) row.
    ``order`` must identify rows uniquely within a key.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket)
    row = F.struct(*[F.col(c) for c in carry_cols])
    w = Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))
    local = (F.lead if following else F.lag)(row).over(w)
    ends = b.groupBy(*keys, BUCKET).agg(
        (F.min if following else F.max)(
            F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), row.alias("r"))
        ).alias("_end"))
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = ends.select(
        *keys, BUCKET,
        (F.lead if following else F.lag)(F.col("_end.r")).over(across).alias("_carry"))
    out = (b.withColumn("_local", local)
           .join(carry, on=[*keys, BUCKET], how="inner")
           .withColumn(name, F.coalesce(F.col("_local"), F.col("_carry"))))
    return out.drop(BUCKET, "_local", "_carry")


def first_following(starts: DataFrame, candidates: DataFrame, keys: Sequence[str],
                    time_col: str, ties: Sequence[str], horizon_seconds: float,
                    carry_cols: Sequence[str], name: str = "next") -> DataFrame:
    """For each start row, the first candidate row of the same key after it.

    Rows are ordered by ``(time_col, *ties)``. The search covers at least
    ``horizon_seconds`` after each start: starts sit in their time bucket of that
    width and candidates are copied to their own bucket and the one before, so each
    ``(key, bucket)`` window sees every candidate that can matter. A start whose
    first candidate lies further away gets either that candidate or null; both
    mean "nothing within the horizon". ``name`` is a struct of ``carry_cols`` plus
    the candidate's time and ties.
    """
    keys = list(keys)
    order_cols = [time_col, *ties]
    own_bucket = _bucket(time_col, horizon_seconds)
    s = starts.withColumn(BUCKET, own_bucket).withColumn("_is_cand", F.lit(False))
    cand_struct = F.struct(*[F.col(c) for c in dict.fromkeys([*carry_cols, *order_cols])])
    c = (candidates
         .select(*keys, *order_cols, cand_struct.alias("_cand"),
                 F.explode(F.array(own_bucket, own_bucket - F.lit(1))).alias(BUCKET))
         .withColumn("_is_cand", F.lit(True)))
    both = s.unionByName(c, allowMissingColumns=True)
    # Reverse order with a growing frame: each row sees the rows after it, and the
    # last non-null candidate seen is the nearest one. A growing frame is linear.
    w = (Window.partitionBy(*keys, BUCKET)
         .orderBy(*[F.col(x).desc() for x in order_cols])
         .rowsBetween(Window.unboundedPreceding, -1))
    found = both.withColumn(name, F.last(F.col("_cand"), ignorenulls=True).over(w))
    return found.where(~F.col("_is_cand")).drop(BUCKET, "_is_cand", "_cand")


def _bucket(time_col: str, seconds: float) -> Column:
    width = int(round(seconds * 1_000_000))
    m = F.unix_micros(F.col(time_col))
    return ((m - F.pmod(m, F.lit(width))) / F.lit(width)).cast("bigint")


def recent_count(df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str],
                 horizon_seconds: float, name: str = "recent") -> DataFrame:
    """Add ``name`` = number of earlier rows of the same key less than the horizon before.

    Earlier means before in ``(time_col, *ties)`` order; a row exactly the horizon
    before does not count. Rows are copied into the next time bucket so each
    ``(key, bucket)`` window holds all rows that can count.
    """
    keys = list(keys)
    width = int(round(horizon_seconds * 1_000_000))
    base = df.withColumn("_t_us", F.unix_micros(F.col(time_col)))
    own = base.withColumn(BUCKET, _bucket(time_col, horizon_seconds)).withColumn(
        "_copy", F.lit(False))
    copies = (base.select(*keys, time_col, *ties, "_t_us")
              .withColumn(BUCKET, _bucket(time_col, horizon_seconds) + F.lit(1))
              .withColumn("_copy", F.lit(True)))
    both = own.unionByName(copies, allowMissingColumns=True)
    by_rank = Window.partitionBy(*keys, BUCKET).orderBy("_t_us", *ties)
    too_old = (Window.partitionBy(*keys, BUCKET).orderBy("_t_us")
               .rangeBetween(Window.unboundedPreceding, -width))
    counted = both.withColumn(
        name,
        F.row_number().over(by_rank) - F.lit(1) - F.count(F.lit(1)).over(too_old))
    return counted.where(~F.col("_copy")).drop(BUCKET, "_copy", "_t_us")


def recent_pairs(df: DataFrame, keys: Sequence[str], time_col: str, ties: Sequence[str],
                 horizon_seconds: float, cols: Sequence[str]) -> DataFrame:
    """All pairs (earlier, later) of rows of one key less than the horizon apart.

    Returns the keys plus structs ``earlier`` and ``later`` of ``cols``. The join is
    an equi-join on ``(key, time bucket)`` with the earlier side copied into the next
    bucket; its size follows the number of pairs, never the square of a key's rows.
    """
    keys = list(keys)
    order_cols = list(dict.fromkeys([time_col, *ties]))
    keep = list(dict.fromkeys([*order_cols, *cols]))
    later = df.select(*keys, F.struct(*[F.col(c) for c in keep]).alias("later"),
                      _bucket(time_col, horizon_seconds).alias(BUCKET))
    earlier = df.select(
        *keys, F.struct(*[F.col(c) for c in keep]).alias("earlier"),
        F.explode(F.array(_bucket(time_col, horizon_seconds),
                          _bucket(time_col, horizon_seconds) + F.lit(1))).alias(BUCKET))
    width = int(round(horizon_seconds * 1_000_000))
    ord_e = F.struct(*[F.col(f"earlier.{c}") for c in order_cols])
    ord_l = F.struct(*[F.col(f"later.{c}") for c in order_cols])
    gap = (F.unix_micros(F.col(f"later.{time_col}"))
           - F.unix_micros(F.col(f"earlier.{time_col}")))
    pairs = (later.join(earlier, on=[*keys, BUCKET], how="inner")
             .where((ord_e < ord_l) & (gap < F.lit(width))))
    return pairs.drop(BUCKET)


def adaptive_bucket(df: DataFrame, keys: Sequence[str], time_col: str, coarse_seconds: float,
                    fine_seconds: float, hot_rows: int, name: str = "_bucket",
                    counted: DataFrame | None = None) -> DataFrame:
    """Add a time bucket column that is fine for hot keys and coarse for the rest.

    A key with more than ``hot_rows`` rows is hot. There are at most
    ``rows / hot_rows`` hot keys, so their list has a proven bound and is shipped to
    every task; each key keeps one bucket width, so the bucket never decreases
    along time within a key, as the scans require. ``counted`` may supply a cheaper
    source of the key columns to count (for example the raw table before parsing);
    hotness does not need exact counts.
    """
    from eventide.functions.parse import bucket_of
    from eventide.operators.relational import broadcast_if_bounded

    source = df if counted is None else counted
    hot = (source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") > F.lit(hot_rows)).select(*keys, F.lit(True).alias("_hot")))
    marked = df.join(broadcast_if_bounded(hot), list(keys), "left")
    fine = bucket_of(time_col, fine_seconds)
    coarse = bucket_of(time_col, coarse_seconds)
    return (marked.withColumn(name, F.when(F.col("_hot"), fine).otherwise(coarse))
            .drop("_hot"))
