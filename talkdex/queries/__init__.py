"""Predefined queries over a dataset: a directory with one Parquet table per input.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries never modify the dataset:
those that run a job write its tables to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide DuckDB equivalents for the queries that can be expressed in SQL.
"""
