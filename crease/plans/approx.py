"""Approximate summaries: distinct counts, quantiles, samples and heavy hitters.

Each trades exactness for a bounded, stated error so that the work stays a
single pass with small per-group state at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.measures import innings_runs
from crease.operators.resolve import DELIVERY_KEY, resolve_deliveries
from crease.operators.sampling import keep_fraction
from crease.sources.tables import read_table

# HyperLogLog++ relative standard deviation for distinct batsmen (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: positions within n / 10000.
QUANTILE_ACCURACY = 10000
SAMPLE_SEED = 20240501

# Heavy hitters: pairs with at least 0.1% of deliveries must be found; pairs
# under 0.05% must not.
HEAVY_SHARE = 0.001
LIGHT_SHARE = 0.0005


def approx_distinct_batsmen(balls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct strikers per season (HyperLogLog++, one small sketch per season)."""
    return (
        balls.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.approx_count_distinct("striker", rsd).cast("double").alias("batsmen"))
    )


def approx_innings_total_quantiles(balls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per season.

    An innings belongs to the largest non-null season among its rows.
    """
    r = resolve_deliveries(balls, ("season", "runs_scored", "extra_runs")).where(F.col("innings_no") == 1)
    totals = r.groupBy("match_id").agg(F.sum(innings_runs()).alias("total"), F.max("season").alias("season"))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        totals.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("innings"), q.alias("_q"))
        .select("season", "innings", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
    )


SAMPLE_COLUMNS = ("season", "striker", "bowler", "runs_scored", "extra_runs", "out_type")


def stratified_delivery_sample(balls: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A ``fraction`` sample of resolved deliveries in every season (null season included).

    Each delivery is kept independently with the same chance, decided by a
    hash of its key, so every season keeps close to ``fraction`` of its
    deliveries and a rerun returns the same sample. The hash is applied
    before resolving: all versions of a ball share its key, so only sampled
    balls are shuffled and resolved.
    """
    picked = balls.where(keep_fraction(list(DELIVERY_KEY), fraction, seed))
    r = resolve_deliveries(picked, SAMPLE_COLUMNS)
    return r.select(
        "match_id", "innings_no", "over_id", "ball_id", "season", "striker", "bowler", "runs_scored", "extra_runs", "out_type"
    )


def approx_matchup_heavy_hitters(balls: DataFrame) -> DataFrame:
    """Batsman-bowler pairs holding at least about 0.1% of resolved deliveries.

    Every delivery is counted: the counts combine before the shuffle, so
    only one row per pair and task travels. A pair is kept when it reaches
    0.075% of all, midway between the two thresholds.
    """
    r = resolve_deliveries(balls, ("striker", "bowler")).where(F.col("striker").isNotNull() & F.col("bowler").isNotNull())
    pairs = r.groupBy("striker", "bowler").agg(F.count(F.lit(1)).alias("deliveries"))
    total = pairs.select(F.sum("deliveries")).scalar()
    return pairs.where(F.col("deliveries") >= total * ((HEAVY_SHARE + LIGHT_SHARE) / 2))


def approx_distinct_batsmen_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_batsmen(read_table(spark, root, "ball_by_ball"))


def approx_innings_total_quantiles_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_innings_total_quantiles(read_table(spark, root, "ball_by_ball"))


def stratified_delivery_sample_at(spark: SparkSession, root: str) -> DataFrame:
    return stratified_delivery_sample(read_table(spark, root, "ball_by_ball"))


def approx_matchup_heavy_hitters_at(spark: SparkSession, root: str) -> DataFrame:
    return approx_matchup_heavy_hitters(read_table(spark, root, "ball_by_ball"))
