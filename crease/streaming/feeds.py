"""Reading arriving delivery files as a stream, and upserting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import schemas
from crease.sources.workspace import scratch_copy, table_exists


def delivery_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw deliveries arriving as Parquet files in ``folder``, oldest file first.

    The declared raw schema is used (a stream never infers one); each
    micro-batch takes at most ``files_per_batch`` new files.
    """
    return (
        spark.readStream.schema(schemas.BALL_BY_BALL_RAW)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def with_bucket(df: DataFrame, column: str, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int"))


def upsert_rows(
    spark: SparkSession,
    changed: DataFrame,
    table: str,
    key: list[str],
    partitions: list[str],
    staging_root: str,
) -> None:
    """Replace rows of ``table`` that share a key with ``changed``; insert the rest.

    Only the partitions ``changed`` touches are read and rewritten. Their new
    files replace the old ones when all are written, so the table may be read
    meanwhile. Applying the same rows again leaves the table as it was, so a
    replayed micro-batch is harmless. ``changed`` is worked out once, into a
    copy under ``staging_root``: it may stand for a whole micro-batch and its state.
    """
    with scratch_copy(changed, [], staging_root) as ready:
        _replace_rows(spark, ready, table, key, partitions)


def _replace_rows(spark: SparkSession, changed: DataFrame, table: str, key: list[str], partitions: list[str]) -> None:
    # A handful of partition values per micro-batch.
    touched = [tuple(r) for r in changed.select(*partitions).distinct().collect()]
    if not touched:
        return
    merged = changed
    if table_exists(spark, table):
        existing = spark.read.parquet(table)
        cond = F.lit(False)
        for values in touched:
            one = F.lit(True)
            for c, v in zip(partitions, values):
                one = one & F.col(c).eqNullSafe(F.lit(v))
            cond = cond | one
        kept = existing.where(cond).select(*changed.columns).join(changed.select(*key), key, "left_anti")
        merged = kept.unionByName(changed)
    # One file for each partition, not one from every task: many small files take longer than their rows.
    (
        merged.repartition(len(touched), *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(table)
    )
