"""Member CSV jobs: typed import, SQL projection, upserts, change log and cell puts.

Member files are read as text lines with ``file_name`` and ``line_no``; the file
order of a line is ``(file_name, line_no)``. Per-member ordered work uses the
bucketed scans, with the file name as the bucket, so a member updated very often
is still spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.records import parse_members
from eventide.operators.changelog import retract_log
from eventide.operators.relational import equi_join, latest_by
from eventide.session import run_dir
from eventide.sinks import stores
from eventide.sinks.files import write_delimited
from eventide.sources.cells import latest_cells
from eventide.sources.tables import read_table

FILE_ORDER = ["file_name", "line_no"]


def parsed_members(member_csv_lines: DataFrame) -> DataFrame:
    """Valid member lines typed as ``id bigint, name string, age int``."""
    return parse_members(member_csv_lines).where("valid")


def csv_import(spark: SparkSession, data_dir: str, min_age_filter: str = "age > 18"
               ) -> DataFrame:
    """Read member CSV lines with a typed schema, skip the header and bad rows, keep
    rows matching the text predicate, and write them ``id===name===age``."""
    m = parsed_members(read_table(spark, data_dir, "member_csv_lines"))
    kept = m.select(*FILE_ORDER, "id", "name", "age").where(min_age_filter)
    out = run_dir(spark, "member_csv_import")
    kept.write.mode("errorifexists").parquet(f"{out}/rows")
    saved = spark.read.parquet(f"{out}/rows")
    write_delimited(saved, f"{out}/text", ["id", "name", "age"], "===", mode="overwrite")
    return saved


def sql_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed members registered as a view and projected by SQL into typed rows."""
    m = parsed_members(read_table(spark, data_dir, "member_csv_lines"))
    m.select(*FILE_ORDER, "id", "name", "age").createOrReplaceTempView("members")
    rows = spark.sql("SELECT file_name, line_no, name, age FROM members")
    return rows.to(spark.createDataFrame([], "file_name string, line_no bigint, "
                                             "name string, age int").schema)


def merge_members(lines: DataFrame, table_path: str) -> DataFrame:
    """Merge member lines into the members table at ``table_path`` keyed by id.

    The table keeps every merged line under its file and line number, in one snapshot per
    merge. A line that comes again changes nothing, a file may grow between merges, and a
    merge that stops halfway leaves the table as it was. Per id the line latest in file
    order wins; ``updates`` counts the other lines of the id.
    """
    spark = lines.sparkSession
    merged = parsed_members(lines).select(*FILE_ORDER, "id", "name", "age")
    old = stores.current_snapshot(spark, f"{table_path}/members")
    if old is not None:
        merged = old.unionByName(merged)
    target = stores.next_snapshot(spark, f"{table_path}/members")
    merged.dropDuplicates(FILE_ORDER).write.mode("errorifexists").parquet(target)
    latest = F.max(F.struct(*FILE_ORDER, "name", "age")).alias("last")
    members = spark.read.parquet(target).groupBy("id").agg(
        latest, (F.count(F.lit(1)) - F.lit(1)).alias("updates"))
    return members.select("id", F.col("last.name").alias("name"), F.col("last.age").alias("age"),
                          "updates")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members keyed by id from the member files, the latest row in file order winning."""
    lines = read_table(spark, data_dir, "member_csv_lines")
    return merge_members(lines, run_dir(spark, "member_upsert"))


def retract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A retract change log of member updates: version 1 is an add; each later
    version retracts the previous values and adds the new ones."""
    m = parsed_members(read_table(spark, data_dir, "member_csv_lines")).select(
        *FILE_ORDER, "id", "name", "age")
    return retract_log(m, ["id"], FILE_ORDER, F.col("file_name"), ["name", "age"])


def profile_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put members into the profile cell store (family ``f1``, one cell per field);
    the last write per cell in file order wins. Returns the cells of the store."""
    m = parsed_members(read_table(spark, data_dir, "member_csv_lines"))
    # The file order of the line (file name, then line number) versions each put.
    order = F.struct(F.col("file_name"), F.col("line_no"))
    cells = stores.cells_of(m, F.col("id_text"), "f1",
                            {"name": F.col("name"), "age": F.col("age")}, order)
    snap = stores.put_cells(cells, run_dir(spark, "member_profile_put"))
    return snap.select("row_key", "family", "qualifier", "value")


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and ages that differ between the member files and the profile store."""
    m = latest_by(parsed_members(read_table(spark, data_dir, "member_csv_lines")), ["id"],
                  FILE_ORDER, ["name", "age"])
    number = F.col("id").cast("string")
    key = F.when(F.length(number) < 12, F.lpad(number, 12, "0")).otherwise(number)
    fields = F.create_map(F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string"))
    expected = m.select(key.alias("row_key"), F.explode(fields).alias("qualifier", "csv_value"))
    cells = read_table(spark, data_dir, "profile_cells").where(
        F.col("qualifier").isin("name", "age"))
    stored = latest_cells(cells, "f1").select("row_key", "qualifier",
                                              F.col("value").alias("stored_value"))
    status = (F.when(F.col("stored_value").isNull(), "not_stored")
              .when(F.col("csv_value").isNull(), "not_in_csv").otherwise("different"))
    return (equi_join(expected, stored, ["row_key", "qualifier"], "full")
            .where(~F.col("csv_value").eqNullSafe(F.col("stored_value")))
            .select("row_key", "qualifier", "csv_value", "stored_value", status.alias("status")))


# Reference SQL (DuckDB) over the raw tables, used by the tests.
MEMBERS_PARSED_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS line FROM member_csv_lines),
sp AS (SELECT *, string_split(line, ',') AS f FROM l),
typed AS (
  SELECT file_name, line_no, line, len(f) AS nf, trim(f[1]) AS id_text, f[2] AS name,
         trim(f[3]) AS age_text FROM sp),
members AS (
  SELECT file_name, line_no, id_text, TRY_CAST(id_text AS BIGINT) AS id, name,
         CASE WHEN age_text = '' THEN NULL ELSE TRY_CAST(age_text AS INTEGER) END AS age
  FROM typed
  WHERE line <> 'id,name,age' AND nf >= 3 AND regexp_full_match(id_text, '[+-]?\d+')
    AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
    AND (age_text = '' OR (regexp_full_match(age_text, '[+-]?\d+')
                           AND TRY_CAST(age_text AS INTEGER) IS NOT NULL)))
"""

CSV_IMPORT_SQL = MEMBERS_PARSED_SQL + """
SELECT file_name, line_no, id, name, age FROM members WHERE age > 18
"""

SQL_PROJECTION_SQL = MEMBERS_PARSED_SQL + """
SELECT file_name, line_no, name, age FROM members
"""

UPSERT_SQL = MEMBERS_PARSED_SQL + """
SELECT id, b.n AS name, b.a AS age, count(*) - 1 AS updates
FROM (SELECT id, arg_max({'n': name, 'a': age}, (file_name, line_no)) OVER (PARTITION BY id) AS b
      FROM members)
GROUP BY id, b.n, b.a
"""

RETRACT_CHANGES_SQL = MEMBERS_PARSED_SQL + """,
v AS (SELECT id, name, age,
             CAST(row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) AS INTEGER) AS version,
             lag(name) OVER (PARTITION BY id ORDER BY file_name, line_no) AS pname,
             lag(age) OVER (PARTITION BY id ORDER BY file_name, line_no) AS page
      FROM members)
SELECT id, version, true AS is_add, name, age FROM v
UNION ALL
SELECT id, version, false, pname, page FROM v WHERE version > 1
"""

PROFILE_PUT_SQL = MEMBERS_PARSED_SQL + """,
cells AS (
  SELECT id_text AS row_key, 'name' AS qualifier, name AS value, file_name, line_no FROM members
  UNION ALL
  SELECT id_text, 'age', CAST(age AS VARCHAR), file_name, line_no FROM members WHERE age IS NOT NULL)
SELECT row_key, 'f1' AS family, qualifier, arg_max(value, (file_name, line_no)) AS value
FROM cells GROUP BY row_key, qualifier
"""

PROFILE_AUDIT_SQL = MEMBERS_PARSED_SQL + """,
latest AS (SELECT DISTINCT ON (id) * FROM members ORDER BY id, file_name DESC, line_no DESC),
wide AS (
  SELECT CASE WHEN length(id::VARCHAR) < 12 THEN lpad(id::VARCHAR, 12, '0') ELSE id::VARCHAR END
         AS row_key, name, age FROM latest),
csv AS (
  SELECT row_key, 'name' AS qualifier, name AS csv_value FROM wide
  UNION ALL SELECT row_key, 'age', age::VARCHAR FROM wide),
store AS (
  SELECT row_key, qualifier, decode(arg_max(value, version)) AS stored_value
  FROM profile_cells WHERE family = 'f1' AND qualifier IN ('name', 'age') GROUP BY 1, 2)
SELECT row_key, qualifier, csv_value, stored_value,
       CASE WHEN stored_value IS NULL THEN 'not_stored' WHEN csv_value IS NULL THEN 'not_in_csv'
            ELSE 'different' END AS status
FROM csv FULL JOIN store USING (row_key, qualifier)
WHERE csv_value IS DISTINCT FROM stored_value
"""
