"""Declared schemas, readers for Parquet and delimited files, and the table store."""
