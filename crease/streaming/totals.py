"""Running season batting and bowling totals kept by a streaming aggregate.

Spark keeps the per-(season, player) totals in its state store under the
query's checkpoint, and emits the groups each micro-batch changed (update
mode). Each micro-batch's changes are upserted into a Parquet table
partitioned by season and player bucket. A restart resumes from the
checkpoint: committed batches are not read again, and a batch that was
running is replayed into the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.measures import runs_given, valid_ball
from crease.streaming.feeds import delivery_stream, upsert_rows, with_bucket

PLAYER_BUCKETS = 16


def season_batting_updates(stream: DataFrame) -> DataFrame:
    """Streaming runs and valid balls per (season, striker); every row counts."""
    return (
        stream.where(F.col("season").isNotNull() & F.col("striker").isNotNull())
        .groupBy("season", F.col("striker").alias("player_id"))
        .agg(F.sum("runs_scored").alias("runs"), F.count_if(valid_ball() == 1).alias("balls"))
    )


def season_bowling_updates(stream: DataFrame) -> DataFrame:
    """Streaming wickets, runs given and valid balls per (season, bowler)."""
    return (
        stream.where(F.col("season").isNotNull() & F.col("bowler").isNotNull())
        .groupBy("season", F.col("bowler").alias("player_id"))
        .agg(
            F.sum("bowler_wicket").alias("wickets"),
            F.sum(runs_given()).alias("runs_given"),
            F.count_if(valid_ball() == 1).alias("balls"),
        )
    )


def run_season_totals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    kind: str = "batting",
    files_per_batch: int = 1,
) -> None:
    """Process every file now in ``source`` and stop; rerun to continue later.

    ``kind`` is "batting" or "bowling". Results accumulate in ``table``.
    """
    updates = (season_batting_updates if kind == "batting" else season_bowling_updates)(
        delivery_stream(spark, source, files_per_batch)
    )
    staging = f"{checkpoint.rstrip('/')}/_staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = with_bucket(batch, "player_id", PLAYER_BUCKETS)
        upsert_rows(batch.sparkSession, changed, table, ["season", "player_id"], ["season", "bucket"], staging)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_season_totals(spark: SparkSession, table: str, kind: str = "batting") -> DataFrame:
    cols = ["season", "player_id", "runs", "balls"] if kind == "batting" else ["season", "player_id", "wickets", "runs_given", "balls"]
    return spark.read.parquet(table).select(*[F.col(c).cast("int") if c == "season" else F.col(c) for c in cols])
