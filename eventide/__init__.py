"""eventide: event-processing jobs on Spark SQL and Structured Streaming.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - reading topic tables, text, CSV lines, cell stores, sequence files.
* ``sinks``     - text, delimited, key-value, cell and per-partition writers.
* ``functions`` - column expressions: field splitting, strict parsing, time buckets.
* ``operators`` - skew-safe ordered scans, event patterns, windows, lateness,
                  relational helpers and data layout.
* ``plans``     - the jobs, one function per job taking ``(spark, data_dir)``.
* ``streaming`` - the continuous forms of the jobs, restartable from checkpoints.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
