"""Named queries: functions that take a SparkSession and a directory of NAME.parquet tables.

Each query binds an operator or a job to its input tables. Jobs write their output to a new
directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have a DuckDB
equivalent defined next to them as ``<NAME>_SQL``, and the tests check that the results match.
"""
