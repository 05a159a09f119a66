"""Readers: text, delimited, JSON, CSV, Parquet, partitioned Parquet, catalog and JDBC."""
