"""Live innings scores that take corrections into account.

State per innings holds the distinct versions of each ball seen so far (an
innings has a bounded number of balls), so a re-sent row changes nothing
and a correction replaces its ball. After each micro-batch, every innings
that received rows emits its recomputed score, which is upserted into a
Parquet table.

State is kept for every innings, so a correction of any age finds the balls
that it corrects. For long histories, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.measures import NOT_A_WICKET
from crease.streaming.feeds import delivery_stream, upsert_rows, with_bucket

# Columns kept per ball; a tie between versions arriving together is broken
# on them in this order, largest first, nulls lowest.
BALL_FIELDS = ("team_batting", "runs_scored", "extra_runs", "wides", "noballs", "out_type")
MATCH_BUCKETS = 16


def _is_latest(version: Column, place: Column) -> Column:
    """Whether the next of the sorted ``versions`` is of another ball."""
    following = F.get("versions", place + 1)
    same = version["over_id"].eqNullSafe(following["over_id"]) & version["ball_id"].eqNullSafe(following["ball_id"])
    return (place + 1 == F.size("versions")) | ~same


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def innings_score_updates(stream: DataFrame) -> DataFrame:
    """Updated (match_id, innings_no) scores after each micro-batch."""
    seen = stream.groupBy("match_id", "innings_no").agg(
        F.collect_set(F.struct("over_id", "ball_id", "ingested_at", *BALL_FIELDS)).alias("versions")
    )
    latest = seen.withColumn("versions", F.array_sort("versions")).withColumn("balls", F.filter("versions", _is_latest))
    runs = F.transform("balls", lambda b: (_or_zero(b["runs_scored"]) + _or_zero(b["extra_runs"])).cast("long"))
    return latest.select(
        "match_id",
        "innings_no",
        F.array_max(F.transform("balls", lambda b: b["team_batting"])).cast("long").alias("team_batting"),
        F.aggregate(runs, F.lit(0).cast("long"), lambda total, r: total + r).alias("total_runs"),
        F.size(F.filter("balls", lambda b: b["out_type"].isNotNull() & ~b["out_type"].isin(*NOT_A_WICKET))).cast("long").alias("wickets"),
        F.size(F.filter("balls", lambda b: (_or_zero(b["wides"]) == 0) & (_or_zero(b["noballs"]) == 0))).cast("long").alias("legal_balls"),
    )


def run_scoreboard(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Process every file now in ``source`` into the scoreboard ``table`` and stop."""
    updates = innings_score_updates(delivery_stream(spark, source, files_per_batch))
    staging = f"{checkpoint.rstrip('/')}/_staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = with_bucket(batch, "match_id", MATCH_BUCKETS)
        upsert_rows(batch.sparkSession, changed, table, ["match_id", "innings_no"], ["bucket"], staging)

    (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_scoreboard(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("match_id", "innings_no", "team_batting", "total_runs", "wickets", "legal_balls")
