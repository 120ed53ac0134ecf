"""Wide-column store scans over a cell table ``(row_key, family, qualifier, value,
version)``, the shape a store export or a region dump takes.

A scan keeps the newest version of each cell, decodes the bytes as UTF-8 and joins
a row's values in qualifier byte order. The per-row join collects at most one value
per qualifier of the family, so every group is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.relational import latest_by


def latest_cells(cells: DataFrame, family: str | None = None) -> DataFrame:
    """The newest version of each ``(row_key, family, qualifier)`` cell, value as text."""
    c = cells if family is None else cells.where(F.col("family") == F.lit(family))
    latest = latest_by(c, ["row_key", "family", "qualifier"], ["version"], ["value", "version"])
    text = F.col("value") if dict(c.dtypes)["value"] == "string" else F.decode("value",
                                                                              "UTF-8")
    return latest.withColumn("value", text)


def scan_family(cells: DataFrame, family: str, sep: str = ",") -> DataFrame:
    """One row per row key: its newest values in ``family`` joined in qualifier order."""
    latest = latest_cells(cells, family)
    return (latest.groupBy("row_key")
            .agg(F.sort_array(F.collect_list(F.struct("qualifier", "value"))).alias("kv"))
            .select("row_key", F.array_join(F.transform("kv", lambda x: x["value"]), sep)
                    .alias("joined")))
