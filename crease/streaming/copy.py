"""Copying arriving deliveries into a folder, exactly once across restarts.

Spark's file sink records every committed micro-batch in the sink's own
metadata log and the source offsets in the checkpoint; after a stop, the
restarted query skips committed batches and readers of the sink see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import schemas
from crease.streaming.feeds import delivery_stream


def run_copy(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Copy every file now in ``source`` into ``sink`` and stop; rerun to continue."""
    (
        delivery_stream(spark, source, files_per_batch)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_copy(spark: SparkSession, sink: str) -> DataFrame:
    """The sink's committed rows, all columns in declared order."""
    return spark.read.parquet(sink).select(*schemas.BALL_BY_BALL_RAW.fieldNames())
