"""Topic tables read as streams of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.tables import table_path


def topic_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic table of the data folder read as a stream of landed files.

    The table may be one file or a folder, in which new files are picked up as they land;
    with ``max_files_per_trigger`` each micro-batch takes at most that many files.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only as a pattern may the path of a stream name a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files landing in ``folder`` read as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
