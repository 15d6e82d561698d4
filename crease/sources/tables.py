"""Locating and reading the five input tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))
