"""Stored summaries of seasons that answer questions about any range of them.

A season's summary is one row with two mergeable sketches of some kilobytes:
its batsmen (HyperLogLog) and its first-innings totals (KLL quantiles).
Ranges merge stored summaries and never read deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.measures import innings_runs
from crease.operators.resolve import resolve_deliveries
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

#: 2**14 registers: a standard error of 0.8% for distinct batsmen.
BATSMEN_LG_K = 14
#: Size of the quantile sketch: positions within about 0.4% of the innings.
TOTALS_K = 800

STORED = "batsmen binary, innings long, totals binary, season int"


def season_summaries(balls: DataFrame) -> DataFrame:
    """One summary per non-null season among the resolved deliveries.

    An innings belongs to the largest season among its rows. A season without
    first innings has 0 ``innings`` and null ``totals``.
    """
    r = resolve_deliveries(balls, ("season", "striker", "runs_scored", "extra_runs"))
    batsmen = r.where("season IS NOT NULL").groupBy("season").agg(F.hll_sketch_agg("striker", BATSMEN_LG_K).alias("batsmen"))
    firsts = r.where("innings_no = 1").groupBy("match_id").agg(F.sum(innings_runs()).cast("long").alias("total"), F.max("season").alias("season"))
    totals = firsts.groupBy("season").agg(F.count(F.lit(1)).alias("innings"), F.kll_sketch_agg_bigint("total", TOTALS_K).alias("totals"))
    return batsmen.join(totals, "season", "left").select("batsmen", F.coalesce("innings", F.lit(0)).alias("innings"), "totals", "season")


def store_summaries(balls: DataFrame, store: str) -> None:
    """Write the summaries of the seasons in ``balls``; those of other seasons stay as stored.

    ``balls`` must have all deliveries of its seasons.
    """
    found = season_summaries(balls).repartition("season")
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(store)


def season_ranges(spark: SparkSession, store: str) -> DataFrame:
    """Distinct batsmen, innings and median first-innings total of every range of stored seasons, both ends included."""
    stored = spark.read.schema(STORED).parquet(store)
    # A few dozen numbers at most: one for each year of play.
    seasons = F.array(*[F.lit(s.season) for s in stored.select("season").collect()]).cast("array<int>")
    ranges = stored.withColumn("from_season", F.explode(F.filter(seasons, lambda s: s <= F.col("season")))).withColumn(
        "to_season", F.explode(F.filter(seasons, lambda s: s >= F.col("season")))
    )
    # Ranges whose ends are stored, by every season in them.
    merged = ranges.groupBy("from_season", "to_season").agg(
        F.hll_sketch_estimate(F.hll_union_agg("batsmen")).cast("double").alias("batsmen"),
        F.sum("innings").alias("innings"),
        F.kll_merge_agg_bigint("totals").alias("_totals"),
    )
    median = F.when(F.col("innings") > 0, F.kll_sketch_get_quantile_bigint("_totals", F.lit(0.5)))
    return merged.select("from_season", "to_season", "batsmen", "innings", median.alias("median_total"))


def season_sketches_at(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of all seasons stored in a new folder, and what they answer for every range."""
    store = new_folder(spark, "summaries")
    store_summaries(read_table(spark, root, "ball_by_ball"), store)
    return season_ranges(spark, store)
