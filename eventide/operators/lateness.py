"""Event-time watermarks and lateness on batch DataFrames (for audits of a topic).

The watermark of a row is the largest event time among rows that arrived before
it, less a delay; one watermark is shared by all keys. It is a running maximum over
the whole table in arrival order, computed with the keyless scan of
:func:`eventide.operators.scans.running`: arrival time is cut into short buckets,
each bucket is scanned in its own task, and only the per-bucket maxima (one row per
bucket, bounded by the time span) are folded in order.

Windows are ``[start, end)`` and aligned to the epoch. With ``end' = end - 1 ms``
and a watermark ``wm`` from earlier arrivals, a row is

* ``on_time`` when there is no watermark yet or ``wm < end'``;
* ``allowed`` when ``end' <= wm < end' + lateness``;
* ``late`` otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parse import bucket_of
from eventide.operators import scans

ON_TIME, ALLOWED, LATE = "on_time", "allowed", "late"


def arrival_watermark(df: DataFrame, event_col: str, arrival_order: Sequence[str],
                      delay_seconds: float, name: str = "watermark",
                      bucket_seconds: float = 10.0) -> DataFrame:
    """Add ``name``: the largest ``event_col`` among rows earlier in ``arrival_order``,
    less ``delay_seconds``; null for the first row. ``arrival_order[0]`` must be the
    arrival timestamp."""
    scanned = scans.running(
        df, [], arrival_order, bucket_of(arrival_order[0], bucket_seconds),
        {"_max_seen": ("max", F.unix_micros(F.col(event_col)))}, inclusive=False)
    delay = int(round(delay_seconds * 1_000_000))
    return (scanned.withColumn(name, F.timestamp_micros(F.col("_max_seen") - F.lit(delay)))
            .drop("_max_seen"))


def window_of(event_col: str, window_seconds: float) -> Column:
    """Epoch-aligned tumbling window struct ``(start, end)`` of an event time."""
    return F.window(event_col, f"{int(window_seconds * 1000)} milliseconds")


def lateness_status(window_end: Column, watermark: Column, lateness_seconds: float) -> Column:
    """``on_time``, ``allowed`` or ``late`` for a row of a window ending at ``window_end``."""
    end_us = F.unix_micros(window_end) - F.lit(1000)
    wm_us = F.unix_micros(watermark)
    allowed_us = int(round(lateness_seconds * 1_000_000))
    return (F.when(watermark.isNull() | (wm_us < end_us), F.lit(ON_TIME))
            .when(wm_us < end_us + F.lit(allowed_us), F.lit(ALLOWED))
            .otherwise(F.lit(LATE)))


def classify(df: DataFrame, event_col: str, arrival_order: Sequence[str],
             window_seconds: float, delay_seconds: float, lateness_seconds: float
             ) -> DataFrame:
    """Add ``watermark``, ``window`` (start, end) and ``status`` to every row."""
    wm = arrival_watermark(df, event_col, arrival_order, delay_seconds)
    return (wm.withColumn("window", window_of(event_col, window_seconds))
            .withColumn("status", lateness_status(F.col("window.end"), F.col("watermark"),
                                                  lateness_seconds)))
