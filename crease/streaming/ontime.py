"""Daily runs from deliveries that arrived on time, late arrivals counted apart.

A delivery is on time when it arrived before midnight at the start of the
second day after its match date. Lateness is a property of the row, so it
is decided as rows arrive: on-time and late rows are counted per match date
by a streaming aggregate, and late rows are also copied to a side folder
(a file sink, exactly once) for later review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import yyyymmdd_to_date
from crease.functions.measures import innings_runs
from crease.streaming.feeds import delivery_stream, upsert_rows, with_bucket

# Rows may arrive up to this many days after the match day and still count.
GRACE_DAYS = 2
DATE_BUCKETS = 16


def on_time() -> Column:
    """Arrived before midnight at the start of the second day after match_date."""
    deadline = F.date_add(yyyymmdd_to_date("match_date"), GRACE_DAYS).cast("timestamp_ntz")
    return F.coalesce(F.col("ingested_at") < deadline, F.lit(False))


def daily_updates(stream: DataFrame) -> DataFrame:
    dated = stream.where(F.col("match_date").isNotNull()).withColumn("_on_time", on_time())
    return dated.groupBy("match_date").agg(
        F.count_if("_on_time").alias("on_time_rows"),
        F.count_if(~F.col("_on_time")).alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("_on_time"), innings_runs())), F.lit(0)).cast("long").alias("on_time_runs"),
    )


def late_rows(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("match_date").isNotNull() & ~on_time())


def run_on_time_runs(
    spark: SparkSession, source: str, table: str, late_folder: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Process every file now in ``source``: daily totals into ``table``, late rows into ``late_folder``."""
    stream = delivery_stream(spark, source, files_per_batch)
    staging = f"{checkpoint.rstrip('/')}/_staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = with_bucket(batch, "match_date", DATE_BUCKETS)
        upsert_rows(batch.sparkSession, changed, table, ["match_date"], ["bucket"], staging)

    totals = (
        daily_updates(stream).writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/daily").trigger(availableNow=True).start()
    )
    side = (
        late_rows(stream).writeStream.format("parquet").option("path", late_folder)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/late").trigger(availableNow=True).start()
    )
    totals.awaitTermination()
    side.awaitTermination()


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(
        F.col("match_date").cast("int"), "on_time_rows", "late_rows", "on_time_runs"
    )
