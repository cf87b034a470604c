"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The ``*_sql.py`` file next to a job module holds unoptimized DuckDB SQL reference implementations,
which the tests compare the job results against.
"""
