"""Bowling figures: wickets, runs conceded, overs and economy.

Season and career figures come from one additive aggregate of the raw
delivery feed, (season, bowler) -> wickets, runs given, valid balls, in
which repeated and corrected rows each count, as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.measures import runs_given, valid_ball
from crease.functions.rounding import economy_from, overs_from_balls
from crease.operators.ranking import rank_by
from crease.plans.naming import name_players
from crease.sources.tables import read_table


def bowling_totals(balls: DataFrame, by_season: bool = True) -> DataFrame:
    """Wickets, runs given and valid balls per bowler, per season if asked.

    runs_given sums runs_scored + bowler_extras per row, so a row with either
    null adds nothing while its ball still counts.
    """
    keys = [F.col("bowler").alias("player_id")]
    src = balls
    if by_season:
        src = balls.where(F.col("season").isNotNull())
        keys = [F.col("season")] + keys
    return src.groupBy(*keys).agg(
        F.sum("bowler_wicket").alias("wickets"),
        F.sum(runs_given()).alias("runs_given"),
        F.count_if(valid_ball() == 1).alias("balls"),
    )


def all_season_totals(balls: DataFrame) -> DataFrame:
    """Bowling totals per (season, bowler), null season kept.

    One scan serves every bowling answer of a refresh: season figures filter
    it, career figures re-aggregate it.
    """
    return balls.groupBy("season", F.col("bowler").alias("player_id")).agg(
        F.sum("bowler_wicket").alias("wickets"),
        F.sum(runs_given()).alias("runs_given"),
        F.count_if(valid_ball() == 1).alias("balls"),
    )


def _season_totals(balls: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    if totals is not None:
        return totals.where(F.col("season").isNotNull())
    return bowling_totals(balls)


def _career_totals(balls: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    if totals is not None:
        return totals.groupBy("player_id").agg(
            F.sum("wickets").alias("wickets"), F.sum("runs_given").alias("runs_given"), F.sum("balls").alias("balls")
        )
    return bowling_totals(balls, by_season=False)


def _with_economy(t: DataFrame) -> DataFrame:
    return t.withColumn("overs", overs_from_balls("balls")).withColumn("economy", economy_from("runs_given", "balls"))


def season_wickets(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Wickets per bowler per season; bowlers without a wicket keep a row."""
    named = name_players(_season_totals(balls, totals), players, "bowler")
    return named.select("season", "player_id", "bowler", "wickets")


def season_economy(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Runs conceded, decimal overs and economy per bowler per season."""
    named = name_players(_with_economy(_season_totals(balls, totals)), players, "bowler")
    return named.select("season", "player_id", "bowler", "runs_given", "overs", "economy")


def career_bowling(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Career runs conceded, decimal overs and economy per bowler."""
    named = name_players(_with_economy(_career_totals(balls, totals)), players, "bowler")
    return named.select("player_id", "bowler", "runs_given", "overs", "economy")


def economy_ranking(balls: DataFrame, players: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """All bowlers by career economy, worst first, as published.

    economy_rank is 1 + the number of bowlers with a strictly greater economy;
    equal economies share a rank and a null economy has none.
    """
    ranked = rank_by(career_bowling(balls, players, totals), "economy", descending=True, out="economy_rank")
    return ranked.orderBy(F.col("economy").desc_nulls_last(), "player_id")


def _top_k(df: DataFrame, k: int, partition: list[str]) -> DataFrame:
    """Ranks 1..k by economy ascending, ties to the smaller player id.

    The rank filter over a row_number lets Spark cut each group to k rows on
    the map side (a per-partition group limit) before shuffling.
    """
    w = Window.partitionBy(*partition).orderBy(F.col("economy").asc(), F.col("player_id").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def season_top_economy(balls: DataFrame, players: DataFrame, k: int = 3, min_balls: int = 1) -> DataFrame:
    """The ``k`` most economical bowlers of each season (non-null economy only)."""
    t = _with_economy(bowling_totals(balls)).where((F.col("balls") >= min_balls) & F.col("economy").isNotNull())
    named = name_players(t, players, "bowler")
    top = _top_k(named, k, ["season"])
    return top.select("season", "rank", "player_id", "bowler", "runs_given", "overs", "economy")


def lowest_economy(balls: DataFrame, players: DataFrame, k: int = 10, min_balls: int = 1) -> DataFrame:
    """The ``k`` bowlers with the lowest career economy.

    A global top-k: each partition keeps its best k, then the k survivors
    are numbered, so no task sees more than k rows per input partition.
    """
    t = _with_economy(bowling_totals(balls, by_season=False)).where(
        (F.col("balls") >= min_balls) & F.col("economy").isNotNull()
    )
    named = name_players(t, players, "bowler")
    best = named.orderBy(F.col("economy").asc(), F.col("player_id").asc()).limit(k)
    # Only the k survivors of the top-k reach this single-partition window.
    w = Window.orderBy(F.col("economy").asc(), F.col("player_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w))
    return ranked.select("rank", "player_id", "bowler", "runs_given", "overs", "economy")


def season_top_wicket_taker(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Every bowler whose season wickets equal the season's best; ties kept."""
    sw = season_wickets(balls, players)
    best = sw.groupBy("season").agg(F.max("wickets").alias("wickets"))
    return sw.join(best, ["season", "wickets"], "left_semi").select("season", "player_id", "bowler", "wickets")


def season_wickets_at(spark: SparkSession, root: str) -> DataFrame:
    return season_wickets(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_economy_at(spark: SparkSession, root: str) -> DataFrame:
    return season_economy(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def career_bowling_at(spark: SparkSession, root: str) -> DataFrame:
    return career_bowling(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def economy_ranking_at(spark: SparkSession, root: str) -> DataFrame:
    return economy_ranking(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_top_economy_at(spark: SparkSession, root: str) -> DataFrame:
    return season_top_economy(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def lowest_economy_at(spark: SparkSession, root: str) -> DataFrame:
    return lowest_economy(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def season_top_wicket_taker_at(spark: SparkSession, root: str) -> DataFrame:
    return season_top_wicket_taker(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))
