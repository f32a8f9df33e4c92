"""Predefined queries and jobs that run on a directory of the standard Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides a DuckDB SQL reference
implementation of the corresponding query module, and the tests compare their results.
"""
