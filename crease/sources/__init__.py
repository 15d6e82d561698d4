"""Readers and writers: Parquet tables, typed CSV, landing stores, JDBC."""

from crease.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
