"""Batting figures: season and career totals, growth, leaders and ranks.

Every figure comes from one additive aggregate of the raw delivery feed,
(season, striker) -> runs, valid balls, in which repeated and corrected rows
each count, as published. Names are joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.measures import valid_ball
from crease.functions.rounding import round_ratio
from crease.operators.ranking import rank_by
from crease.plans.naming import name_players
from crease.session import checkpoint_root
from crease.sources.tables import read_table


def batting_totals(balls: DataFrame, by_season: bool = True) -> DataFrame:
    """Runs (nulls skipped) and valid balls per striker, per season if asked.

    With ``by_season`` rows with a null season are left out; career totals
    keep them. Partial aggregation runs before the shuffle, so a striker
    facing a large share of all deliveries adds one row per map task.
    """
    keys = [F.col("striker").alias("player_id")]
    src = balls
    if by_season:
        src = balls.where(F.col("season").isNotNull())
        keys = [F.col("season")] + keys
    return src.groupBy(*keys).agg(
        F.sum("runs_scored").alias("runs"),
        F.count_if(valid_ball() == 1).alias("balls"),
    )


def all_season_totals(balls: DataFrame) -> DataFrame:
    """Batting totals per (season, striker), null season kept.

    Season figures filter it and career figures re-aggregate it, so one scan
    of the deliveries serves every batting answer of a refresh.
    """
    return balls.groupBy("season", F.col("striker").alias("player_id")).agg(
        F.sum("runs_scored").alias("runs"),
        F.count_if(valid_ball() == 1).alias("balls"),
    )


def _season_totals(balls: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    if totals is not None:
        return totals.where(F.col("season").isNotNull())
    return batting_totals(balls)


def _career_totals(balls: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    if totals is not None:
        return totals.groupBy("player_id").agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    return batting_totals(balls, by_season=False)


def season_batting(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Runs and valid balls per batsman per season.

    ``totals`` may hold precomputed :func:`all_season_totals`.
    """
    named = name_players(_season_totals(balls, totals), players, "batsman")
    return named.select("season", "player_id", "batsman", "runs", "balls")


def season_restricted_batting(balls: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    """Season batting for the seasons that appear in ``matches`` only.

    The season list restricts the totals, so no delivery is shuffled by its
    season.
    """
    seasons = matches.where(F.col("season_year").isNotNull()).select(F.col("season_year").alias("season"))
    kept = batting_totals(balls).join(seasons.distinct(), "season", "left_semi")
    return season_batting(None, players, totals=kept)


def season_list(matches: DataFrame) -> DataFrame:
    """The distinct non-null seasons of ``matches``, ascending."""
    return (
        matches.where(F.col("season_year").isNotNull())
        .select(F.col("season_year").alias("season"))
        .distinct()
        .orderBy("season")
    )


def _growth(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    totals = _season_totals(balls, totals)
    # The player's next season in the totals; a gap between seasons gives no row.
    later = Window.partitionBy("player_id").orderBy("season")
    pairs = totals.withColumns(
        {"next_season": F.lead("season").over(later), "next_runs": F.lead("runs").over(later)}
    ).where(F.col("next_season") == F.col("season") + 1)
    pairs = pairs.select(
        "season",
        "next_season",
        "player_id",
        "runs",
        "next_runs",
        ((F.col("runs") + F.col("next_runs")) / F.lit(2.0)).alias("average_runs"),
        round_ratio("next_runs", "runs").alias("growth_ratio"),
    )
    return name_players(pairs, players, "batsman")


GROWTH_COLUMNS = ["season", "next_season", "player_id", "batsman", "runs", "next_runs", "average_runs", "growth_ratio"]


def season_run_growth(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Run growth of each batsman between consecutive seasons, as a ratio.

    growth_ratio = round(next_runs / runs, 2): doubling gives 2.0.
    """
    return _growth(balls, players, totals).select(*GROWTH_COLUMNS)


def season_run_growth_pct(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Season run growth plus the percentage change (doubling gives 100.0)."""
    g = _growth(balls, players)
    pct = round_ratio((F.col("next_runs") - F.col("runs")) * 100, "runs")
    return g.select(*GROWTH_COLUMNS, pct.alias("growth_pct"))


def career_batting(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Career runs, valid balls and strike rate (runs per 100 balls)."""
    t = _career_totals(balls, totals)
    t = t.withColumn("strike_rate", round_ratio(F.col("runs") * 100, "balls"))
    return name_players(t, players, "batsman").select("player_id", "batsman", "runs", "balls", "strike_rate")


def strike_rate_leaders(
    balls: DataFrame, players: DataFrame, more_than_balls: int = 100, totals: DataFrame | None = None
) -> DataFrame:
    """Career batting of batsmen with strictly more than ``more_than_balls`` valid balls.

    Published best strike rate first. The threshold is applied to the
    aggregate before the name join, so only qualifying batsmen are joined.
    """
    t = _career_totals(balls, totals).where(F.col("balls") > more_than_balls)
    t = t.withColumn("strike_rate", round_ratio(F.col("runs") * 100, "balls"))
    named = name_players(t, players, "batsman")
    return named.select("player_id", "batsman", "runs", "balls", "strike_rate").orderBy(
        F.col("strike_rate").desc_nulls_last(), "player_id"
    )


def season_batting_rank(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Season batting plus run_rank: dense rank by runs within the season."""
    sb = season_batting(balls, players)
    return rank_by(sb, "runs", partition_by=("season",), descending=True, dense=True, out="run_rank")


def season_top_scorer(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Every batsman whose season runs equal the season's best; ties kept."""
    # Used twice: once for the best totals, once for who made them.
    checkpoint_root(balls.sparkSession)
    sb = season_batting(balls, players).checkpoint()
    best = sb.groupBy("season").agg(F.max("runs").alias("runs"))
    return sb.join(best, ["season", "runs"], "left_semi").select("season", "player_id", "batsman", "runs", "balls")


# Readers: each takes a session and the folder that holds the tables.


def season_batting_at(spark: SparkSession, root: str) -> DataFrame:
    return season_batting(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_restricted_batting_at(spark: SparkSession, root: str) -> DataFrame:
    return season_restricted_batting(
        read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"), read_table(spark, root, "matches")
    )


def season_list_at(spark: SparkSession, root: str) -> DataFrame:
    return season_list(read_table(spark, root, "matches"))


def season_run_growth_at(spark: SparkSession, root: str) -> DataFrame:
    return season_run_growth(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_run_growth_pct_at(spark: SparkSession, root: str) -> DataFrame:
    return season_run_growth_pct(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def career_batting_at(spark: SparkSession, root: str) -> DataFrame:
    return career_batting(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def strike_rate_leaders_at(spark: SparkSession, root: str) -> DataFrame:
    return strike_rate_leaders(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_batting_rank_at(spark: SparkSession, root: str) -> DataFrame:
    return season_batting_rank(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_top_scorer_at(spark: SparkSession, root: str) -> DataFrame:
    return season_top_scorer(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))
