"""Writers to keyed stores: key-value upserts, wide-column cell puts, per-task
writers to caller-supplied stores, and message topics.

Keyed stores are kept as Parquet snapshots: an upsert merges the new rows with the
current snapshot (last write per key wins by an explicit order column) and writes
a new snapshot folder. Merging the same rows again gives the same snapshot, so a
replayed batch changes nothing. External stores plug in through :func:`write_to_store`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any, Protocol

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from eventide.operators.relational import latest_by

SNAPSHOT_PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def snapshots(spark: SparkSession, path: str) -> list[str]:
    """Completed snapshot folders of a store, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    done = [n for n in names if n.startswith(SNAPSHOT_PREFIX)
            and path_exists(spark, f"{path.rstrip('/')}/{n}/_SUCCESS")]
    return [f"{path.rstrip('/')}/{n}" for n in sorted(done)]


def next_snapshot(spark: SparkSession, path: str) -> str:
    """Folder name for the next snapshot of a store."""
    p, fs = _fs(spark, path)
    n = 0
    if fs.exists(p):
        n = sum(1 for st in fs.listStatus(p) if st.getPath().getName().startswith(
            SNAPSHOT_PREFIX))
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{n + 1:06d}"


def current_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest snapshot of a keyed store folder, or None when it is empty."""
    snaps = snapshots(spark, path)
    return spark.read.parquet(snaps[-1]) if snaps else None


def upsert(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
           cols: Sequence[str]) -> DataFrame:
    """Merge ``rows`` into the keyed store at ``path``; return the new snapshot.

    Per key, the row last in ``order`` wins among the stored and the new rows.
    ``order`` columns are stored with the rows so later merges can compare them.
    """
    spark = rows.sparkSession
    keep = list(dict.fromkeys([*keys, *order, *cols]))
    merged = rows.select(*keep)
    old = current_snapshot(spark, path)
    if old is not None:
        merged = old.select(*keep).unionByName(merged)
    latest = latest_by(merged, keys, order, [c for c in keep if c not in keys])
    target = next_snapshot(spark, path)
    latest.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def kv_upsert(pairs: DataFrame, path: str, key: str, value: str, order: Sequence[str]
              ) -> DataFrame:
    """``SET key value`` for every row in ``order``: the last value per key wins."""
    snap = upsert(pairs, path, [key], order, [value])
    return snap.select(F.col(key).alias("key"), F.col(value).alias("value"))


def cells_of(rows: DataFrame, row_key: Column, family: str, fields: dict[str, Column],
             version: Column) -> DataFrame:
    """Turn rows into cells ``(row_key, family, qualifier, value, version)``; a null
    field value gives no cell."""
    stacked = rows.select(
        row_key.alias("row_key"), version.alias("version"),
        F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"),
                                     c.cast("string").alias("value"))
                            for q, c in fields.items()])).alias("cell"))
    return (stacked.where(F.col("cell.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"),
                    F.col("cell.qualifier").alias("qualifier"),
                    F.col("cell.value").alias("value"), "version"))


def put_cells(cells: DataFrame, path: str) -> DataFrame:
    """Put cells into the cell store at ``path``; the highest version per cell wins."""
    return upsert(cells, path, ["row_key", "family", "qualifier"], ["version"], ["value"])


class Connection(Protocol):
    """What one task writes through. Nothing it writes may be visible before the store commits."""

    def write_batch(self, rows: list[Row]) -> None: ...

    def close(self) -> Any:
        """End the task's writing; the result tells the store what to commit."""

    def cancel(self) -> None:
        """Take back what this task has written, after an error."""


class Store(Protocol):
    """A caller's client of an external store. It is sent to every task, so it must pickle."""

    def open(self, task: int) -> Connection: ...

    def commit(self, written: list[Any]) -> None:
        """Make the work of all tasks visible; called once, when every task has succeeded."""

    def abort(self, written: list[Any]) -> None:
        """Take back the work of the tasks that succeeded, when another has failed."""


@dataclass
class TaskWritten(WriterCommitMessage):
    written: Any


class StoreWriter(DataSourceWriter):
    """Spark's write protocol on top of a caller's store."""

    def __init__(self, store: Store, batch_size: int) -> None:
        self.store, self.batch_size = store, batch_size

    def write(self, iterator: Iterator[Row]) -> TaskWritten:
        connection = self.store.open(TaskContext.get().taskAttemptId())
        try:
            while batch := list(islice(iterator, self.batch_size)):
                connection.write_batch(batch)
            return TaskWritten(connection.close())
        except BaseException:
            connection.cancel()
            raise

    def commit(self, messages: list[TaskWritten | None]) -> None:
        self.store.commit([m.written for m in messages if m])

    def abort(self, messages: list[TaskWritten | None]) -> None:
        self.store.abort([m.written for m in messages if m])


def write_to_store(df: DataFrame, store: Store, batch_size: int = 1000) -> None:
    """Write ``df`` in parallel to a caller's store, one connection per task.

    The store commits once, after all tasks; if one fails for good, nothing is published.
    """
    class CallersStore(DataSource):
        @classmethod
        def name(cls) -> str:
            return "callers_store"

        def writer(self, schema: StructType, overwrite: bool) -> StoreWriter:
            return StoreWriter(store, batch_size)

    df.sparkSession.dataSource.register(CallersStore)
    df.write.format("callers_store").mode("append").save()


class JsonLinesStore:
    """A store of JSON lines in a folder shared by all executors, at any address Arrow opens.

    Tasks write files below ``staged``; the commit moves them to ``rows``.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def place(self) -> tuple[Any, str]:
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.folder)

    def open(self, task: int) -> JsonLinesFile:
        return JsonLinesFile(self, f"task-{task:06d}-{uuid.uuid4().hex}.json")

    def commit(self, written: list[str]) -> None:
        files, folder = self.place()
        files.create_dir(f"{folder}/rows", recursive=True)
        for name in written:
            files.move(f"{folder}/staged/{name}", f"{folder}/rows/{name}")

    def abort(self, written: list[str]) -> None:
        files, folder = self.place()
        for name in written:
            files.delete_file(f"{folder}/staged/{name}")


class JsonLinesFile:
    """One task's file of a :class:`JsonLinesStore`."""

    def __init__(self, store: JsonLinesStore, name: str) -> None:
        self.store, self.name = store, name
        files, folder = store.place()
        files.create_dir(f"{folder}/staged", recursive=True)
        self.out = files.open_output_stream(f"{folder}/staged/{name}")

    def write_batch(self, rows: list[Row]) -> None:
        for row in rows:
            line = json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False)
            self.out.write(line.encode() + b"\n")

    def close(self) -> str:
        self.out.close()
        return self.name

    def cancel(self) -> None:
        self.out.close()
        self.store.abort([self.name])


def publish(values: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Send the ``value`` column as messages to a Kafka topic (at least once)."""
    (values.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka").options(**options).option("topic", topic).save())


def publish_to_folder(values: DataFrame, folder: str) -> None:
    """Land the ``value`` column as message files in a folder that stands for a topic
    where no broker is configured; each task appends its own file."""
    values.select("value").write.mode("append").text(folder)
