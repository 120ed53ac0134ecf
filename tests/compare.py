"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).decode("utf-8", "replace")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def multiset(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def diff(df, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets over the Spark columns; else a report."""
    scols, srows = spark_rows(df)
    dcols, drows = duck(data_dir, sql)
    missing = [c for c in scols if c not in dcols]
    if missing:
        return f"columns missing from SQL: {missing}"
    a = multiset(scols, srows, scols)
    b = multiset(dcols, drows, scols)
    if a == b:
        return ""
    only_s = list((a - b).items())[:limit]
    only_d = list((b - a).items())[:limit]
    return (f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
            f"only spark: {only_s}\nonly sql: {only_d}")
