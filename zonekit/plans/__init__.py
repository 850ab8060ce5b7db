"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take a ``work_dir``; see :class:`zonekit.Lake`. The ``sql`` directory contains
equivalent DuckDB queries, which the tests use to verify job results.
"""
