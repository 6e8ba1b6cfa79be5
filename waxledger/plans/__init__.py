"""Batch jobs and reports.

A report takes ``(spark, location)``, where the location is a warehouse or a directory of Parquet
tables, and returns a DataFrame. A job that writes is named ``run_*`` and takes its target as an
argument. Each has a dry-run counterpart with a report's signature, which runs the same job against
scratch storage and returns its output.

The ``*_sql`` modules provide reference implementations in DuckDB SQL that the tests compare against.
"""
