"""Profile store jobs: scanning a family of the cell store, and exporting profile
rows to an external store with one connection per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_dir, ship_package
from eventide.sinks.stores import JsonLinesStore, Store, write_to_store
from eventide.sources.cells import latest_cells, scan_family
from eventide.sources.tables import read_table

PROFILE_FAMILY = "f1"


def cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key of family ``f1``: the newest value of each qualifier, joined by
    commas in qualifier order."""
    return scan_family(read_table(spark, data_dir, "profile_cells"), PROFILE_FAMILY)


def profile_rows(cells: DataFrame) -> DataFrame:
    """One row per profile: row key and the newest value of every qualifier of both
    families as a map ``family:qualifier -> value``."""
    latest = latest_cells(cells)
    return (latest.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.concat_ws(":", "family", "qualifier"), F.col("value")))).alias("fields")))


def store_export(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Write profile rows in parallel to an external store, one connection per task, and
    return the rows.

    ``store`` is the caller's client. Without one, rows go to JSON lines in a shared folder
    and are returned as that store holds them.
    """
    ship_package(spark)
    rows = profile_rows(read_table(spark, data_dir, "profile_cells"))
    if store is not None:
        write_to_store(rows, store)
        return rows
    folder = run_dir(spark, "profile_store_export")
    write_to_store(rows, JsonLinesStore(folder))
    return spark.read.schema("row_key string, fields map<string,string>").json(f"{folder}/rows")


HISTORY_FIELDS = ["name", "age", "city"]


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's profile over time: one row per time of writing, valid until the next.

    A field keeps its last written value. All versions of one member meet in one task; a
    member has as many as their profile was changed.
    """
    cells = read_table(spark, data_dir, "profile_cells").where(
        (F.col("family") == PROFILE_FAMILY) & F.col("qualifier").isin(HISTORY_FIELDS))
    written = cells.groupBy("row_key", F.col("version").alias("valid_from")).agg(*[
        F.max(F.when(F.col("qualifier") == q, F.decode("value", "UTF-8"))).alias(q)
        for q in HISTORY_FIELDS])
    versions = Window.partitionBy("row_key").orderBy("valid_from")
    return written.select(
        "row_key", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"),
        *[F.last(q, ignorenulls=True).over(versions).alias(q) for q in HISTORY_FIELDS])


# Reference SQL (DuckDB) over the raw tables, used by the tests.
CELL_SCAN_SQL = """
WITH latest AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM profile_cells WHERE family = 'f1' GROUP BY 1, 2)
SELECT row_key, string_agg(decode(value), ',' ORDER BY qualifier) AS joined
FROM latest GROUP BY 1
"""

HISTORY_SQL = """
WITH c AS (SELECT row_key, version, qualifier, decode(value) AS v FROM profile_cells
           WHERE family = 'f1' AND qualifier IN ('name', 'age', 'city')),
t AS (SELECT DISTINCT row_key, version FROM c)
SELECT row_key, version AS valid_from,
       (SELECT min(n.version) FROM t n WHERE n.row_key = t.row_key AND n.version > t.version) AS valid_to,
       (SELECT arg_max(v, c.version) FROM c WHERE c.row_key = t.row_key AND c.version <= t.version
        AND qualifier = 'name') AS name,
       (SELECT arg_max(v, c.version) FROM c WHERE c.row_key = t.row_key AND c.version <= t.version
        AND qualifier = 'age') AS age,
       (SELECT arg_max(v, c.version) FROM c WHERE c.row_key = t.row_key AND c.version <= t.version
        AND qualifier = 'city') AS city
FROM t
"""
