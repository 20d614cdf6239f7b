"""Predefined queries: each takes a SparkSession and the input table directory, and returns a DataFrame.

A query that wraps a job runs it in a new warehouse under ``spark.checkpoint.dir`` and returns the job's output.
The ``*_sql`` module next to each query module holds the equivalent DuckDB SQL, used as a reference in tests.
"""
