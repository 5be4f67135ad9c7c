"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return the data read back.
The ``*_SQL`` constants are equivalent DuckDB reference queries, which the tests compare with the Spark results.
"""
