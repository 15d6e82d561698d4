"""Fresh folders for job outputs under the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crease.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under ``spark.checkpoint.dir`` for ``purpose``.

    Nothing is created until a writer uses it; every call gives a new path,
    so concurrent or repeated jobs never share one.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/crease-{purpose}-{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``, in any store that Spark reads."""
    files, jpath = _located(spark, path)
    return files.exists(jpath)


@contextmanager
def scratch_copy(df: DataFrame, partitions: list[str], root: str | None = None) -> Iterator[DataFrame]:
    """``df`` written to a new folder and read back; the folder is removed at the end of the block."""
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{uuid.uuid4().hex}" if root else new_folder(spark, "copy")
    df.write.partitionBy(*partitions).parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder).select(*df.columns)
    finally:
        files, jpath = _located(spark, folder)
        files.delete(jpath, True)
