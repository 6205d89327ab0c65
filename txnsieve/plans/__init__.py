"""Predefined queries over a directory of the standard Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that run a job give it new tables, model
paths and checkpoints in the shared scratch directory, and return the job's output. The ``*_sql`` modules
define equivalent queries in DuckDB SQL; the tests compare the results.
"""
