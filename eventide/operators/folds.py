"""Reducing groups with a function of the caller.

The function merges two neighbouring stretches of a group into one, so it may depend on
their order but not on where the stretches were cut. A group is merged in a tree: runs of
``WIDTH`` rows first, then runs of their results. No task ever holds more than a run, however
many rows one key has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import scans

WIDTH = 1000
#: Levels below the last one, which then holds one result per billion rows of a group.
LEVELS = 2


def fold_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                start: Callable[[Column], Column], merge: Callable[[Column, Column], Column],
                name: str = "folded", width: int = WIDTH) -> DataFrame:
    """One row per group: the ``keys`` and ``name``, all its rows merged in ``order``.

    ``start`` turns a row into a first result; it gets the row's position in its group,
    counted from 1. ``merge`` joins the results of an earlier and a later stretch. ``order`` must
    tell the rows of a group apart, and ``bucket`` must not fall along it.
    """
    placed = scans.running(df, keys, order, bucket, {"_place": ("count", F.lit(1))})
    part = placed.select(*keys, F.col("_place").alias("_at"), start(F.col("_place")).alias(name))
    for level in range(LEVELS + 1):
        run = F.floor((F.col("_at") - 1) / width) + 1 if level < LEVELS else F.lit(1)
        ordered = F.sort_array(F.collect_list(F.struct("_at", name)))
        part = (part.groupBy(*keys, run.cast("bigint").alias("_run")).agg(ordered.alias("_all"))
                .select(*keys, F.col("_run").alias("_at"), F.aggregate(
                    F.expr("slice(_all, 2, size(_all))"), F.col("_all")[0][name],
                    lambda whole, later: merge(whole, later[name])).alias(name)))
    return part.select(*keys, name)
