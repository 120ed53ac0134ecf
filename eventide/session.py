"""Session settings and shared folders.

All jobs work in UTC: times in the tables are UTC, and calendar days are UTC days.
Jobs that write (sinks, streams, lineage cuts) write below the shared folder the
cluster names in ``spark.checkpoint.dir``; each run takes a fresh sub-folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every job in this package assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session (tests, a laptop) may
    fall back to a fresh temporary folder; a cluster must name a shared folder.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set(CHECKPOINT_CONF, conf)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf)
    return conf.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` below the shared folder.

    The folder is not created; the first writer creates it.
    """
    base = shared_dir(spark)
    return f"{base}/eventide/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "eventide", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None, memory: str = "12g") -> SparkSession:
    """A local session configured the way the jobs expect (tests and examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors call this. It zips the package once per session
    on the driver's own disk and hands the archive to ``addPyFile``, which sends it to
    every executor; installing the package on the executors makes it unnecessary.
    """
    import os
    import zipfile

    flag = "spark.eventide.packageShipped"
    if spark.conf.get(flag, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventide-package-"), "eventide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(flag, "true")
