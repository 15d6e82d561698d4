"""Match-by-match batting sequences: running career totals and recent form.

A batsman who plays every match has one row per match, so a window over a
batsman's whole career would sit in one task. Both sequences are computed
per (batsman, calendar month) in parallel and stitched across months
through one summary row per batsman and month (see
:mod:`crease.operators.sequence`). A month bounds a chunk to one month of
one player's matches, and keeps chunks large enough to be worth a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.resolve import resolve_deliveries
from crease.operators.sequence import last_before, prefix_sums, trailing_mean
from crease.sources.tables import read_table

# Matches in the recent-form window (this match and the four before it).
FORM_MATCHES = 5


def batsman_matches(balls: DataFrame) -> DataFrame:
    """Runs per (striker, match), with the match's date.

    A match's date is the largest non-null match_date among its resolved
    rows; matches without one are left out. Both aggregates group by match,
    which resolution already partitioned on.
    """
    r = resolve_deliveries(balls, ("striker", "runs_scored", "match_date"))
    per = r.groupBy("match_id", F.col("striker").alias("player_id")).agg(
        F.sum(F.coalesce(F.col("runs_scored"), F.lit(0))).alias("match_runs"), F.max("match_date").alias("_date")
    )
    # Rows of one match share a partition after resolution; this window is per match.
    dated = per.withColumn("match_date", F.max("_date").over(Window.partitionBy("match_id")))
    return dated.where(F.col("player_id").isNotNull() & F.col("match_date").isNotNull()).select(
        "player_id", "match_id", "match_date", "match_runs", F.floor(F.col("match_date") / 100).alias("_month")
    )


def cumulative_career_runs(balls: DataFrame) -> DataFrame:
    """Running career runs and matches of each batsman, match by match, in (date, match) order."""
    seq = batsman_matches(balls)
    out = prefix_sums(
        seq,
        key=["player_id"],
        chunk="_month",
        order=["match_date", "match_id"],
        values={"career_runs": F.col("match_runs").cast("long"), "career_matches": F.lit(1).cast("long")},
    )
    return out.select("player_id", "match_id", "match_date", "match_runs", "career_runs", "career_matches")


def rolling_batting_form(balls: DataFrame, matches: int = FORM_MATCHES) -> DataFrame:
    """Mean runs over each match and up to ``matches - 1`` previous matches of the batsman."""
    seq = batsman_matches(balls)
    out = trailing_mean(
        seq, key=["player_id"], chunk="_month", order=["match_date", "match_id"], value="match_runs", width=matches, out="form"
    )
    return out.select("player_id", "match_id", "match_date", "match_runs", "form")


def form_before_match(lineups: DataFrame, balls: DataFrame, matches: int = FORM_MATCHES) -> DataFrame:
    """Batting and bowling form of everyone in a line-up, as it stood before the match.

    One row per player and match of ``lineups``: the latest earlier match in
    which the player batted, their mean runs up to it, and their mean wickets
    up to the latest earlier match in which they bowled, both over at most
    ``matches`` matches. Without such a match, or a date, the values are null.
    """
    r = resolve_deliveries(balls, ("striker", "bowler", "runs_scored", "bowler_wicket", "match_date"))
    nothing = F.lit(None).cast("long")
    roles = F.array(
        F.struct(F.col("striker").alias("player_id"), F.coalesce("runs_scored", F.lit(0)).cast("long").alias("runs"), nothing.alias("wickets")),
        F.struct(F.col("bowler").alias("player_id"), nothing.alias("runs"), F.coalesce("bowler_wicket", F.lit(0)).cast("long").alias("wickets")),
    )
    per = (
        r.select("match_id", "match_date", F.explode(roles).alias("p"))
        .groupBy("match_id", "p.player_id")
        .agg(F.sum("p.runs").alias("runs"), F.sum("p.wickets").alias("wickets"), F.max("match_date").alias("_date"))
        .withColumn("match_date", F.max("_date").over(Window.partitionBy("match_id")))
        .where(F.col("player_id").isNotNull() & F.col("match_date").isNotNull())
        .select("player_id", "match_id", "match_date", F.floor(F.col("match_date") / 100).alias("_month"), "runs", "wickets")
    )

    def form(value: str) -> DataFrame:
        played = per.where(F.col(value).isNotNull())
        return trailing_mean(played, ["player_id"], "_month", ["match_date", "match_id"], value, matches, "form")

    place = ["player_id", "match_id", "match_date", "_month"]
    batted = form("runs").select(*place, F.lit(1).alias("_kind"), F.struct("match_id", "form").alias("batting"))
    bowled = form("wickets").select(*place, F.lit(1).alias("_kind"), F.col("form").alias("wickets_form"))
    dates = r.groupBy("match_id").agg(F.max("match_date").alias("match_date"))
    asked = lineups.select("match_id", "player_id").distinct().join(dates, "match_id", "left")
    # Line-ups come before the performances of their own match, so they only find earlier ones.
    asked = asked.select("player_id", "match_id", "match_date", F.floor(F.col("match_date") / 100).alias("_month"), F.lit(0).alias("_kind"))
    rows = asked.unionByName(batted, allowMissingColumns=True).unionByName(bowled, allowMissingColumns=True)
    found = last_before(rows, ["player_id"], "_month", ["match_date", "match_id", "_kind"], ["batting", "wickets_form"])
    return found.where("_kind = 0").select(
        "match_id", "player_id", F.col("batting.match_id").alias("last_match_id"), F.col("batting.form").alias("batting_form"), "wickets_form"
    )


def cumulative_career_runs_at(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_career_runs(read_table(spark, root, "ball_by_ball"))


def rolling_batting_form_at(spark: SparkSession, root: str) -> DataFrame:
    return rolling_batting_form(read_table(spark, root, "ball_by_ball"))


def form_before_match_at(spark: SparkSession, root: str) -> DataFrame:
    return form_before_match(read_table(spark, root, "player_match"), read_table(spark, root, "ball_by_ball"))
