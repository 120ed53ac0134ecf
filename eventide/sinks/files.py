"""File sinks: text lines, delimited text, routed outputs and partitioned layouts.

Writers take the target folder as an argument and never remove anything else.
``mode`` is passed through to Spark; jobs that overwrite only do so in folders
they created in the same run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """One text line per row (``line`` is a string column)."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def tuple_line(cols: Sequence[str]) -> Column:
    """A row printed as a tuple: ``(a,b,...)``, null printed as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def delimited_line(cols: Sequence[str], sep: str) -> Column:
    """Fields joined by a (multi-character) separator; no quoting, null as empty."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_delimited(df: DataFrame, path: str, cols: Sequence[str], sep: str,
                    mode: str = "errorifexists", single_file: bool = False) -> None:
    """Delimited text without header or quoting. ``single_file`` funnels the rows
    through one writer task; use it only for outputs known to be small."""
    out = df.select(delimited_line(cols, sep).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_routed(parsed: DataFrame, path: str, typed_cols: Sequence[str],
                 raw_cols: Sequence[str], flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """Write a parse result once, split by ``flag`` into ``route=typed`` and
    ``route=quarantine`` folders; return (all parsed rows, quarantined raw rows)
    read back from what was written.

    One pass over the input writes both outputs; the quarantine keeps the raw
    columns unchanged.
    """
    cols = list(dict.fromkeys([*typed_cols, *raw_cols]))
    routed = parsed.select(*cols, F.when(F.col(flag), F.lit("typed"))
                           .otherwise(F.lit("quarantine")).alias("route"))
    routed.write.mode("errorifexists").partitionBy("route").parquet(path)
    spark = parsed.sparkSession
    back = spark.read.parquet(path)
    return back.select(*typed_cols), back.where(F.col("route") == "quarantine").select(
        *raw_cols)
