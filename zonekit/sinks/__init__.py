"""Sinks for Parquet tables, delimited files, the Spark catalog and databases."""
