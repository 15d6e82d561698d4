"""Innings-level figures over resolved deliveries.

All of these group by match (and innings), so they run on deliveries that
resolution already hash-partitioned by match_id: the aggregates add no
shuffle of their own, and every window is confined to one innings, which
the laws of the game bound to a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.measures import innings_runs, is_dismissal, is_legal_ball, over_phase
from crease.functions.rounding import round_ratio
from crease.operators.resolve import distinct_copies, resolve_deliveries
from crease.sources.tables import read_table

# Balls in a full twenty-over innings, for the required run rate.
BALLS_PER_INNINGS = 120
# Wickets that end an innings.
WICKETS_PER_INNINGS = 10

# Delivery columns read by innings totals.
INNINGS_COLUMNS = ("team_batting", "runs_scored", "extra_runs", "wides", "noballs", "out_type")


def innings_totals(resolved: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls of every (match_id, innings_no)."""
    return resolved.groupBy("match_id", "innings_no").agg(
        F.max("team_batting").alias("team_batting"),
        F.sum(innings_runs()).alias("total_runs"),
        F.count_if(is_dismissal()).alias("wickets"),
        F.count_if(is_legal_ball()).alias("legal_balls"),
    )


def team_innings_totals(balls: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls of every team innings, after resolution."""
    return innings_totals(resolve_deliveries(balls, INNINGS_COLUMNS)).select(
        "match_id", "innings_no", "team_batting", "total_runs", "wickets", "legal_balls"
    )


def _over_totals(resolved: DataFrame) -> DataFrame:
    """Runs, wickets and legal balls per over; a null wides or noballs is not a legal ball."""
    return resolved.groupBy("match_id", "innings_no", "over_id").agg(
        F.sum(innings_runs()).alias("over_runs"),
        F.count_if(is_dismissal()).alias("over_wickets"),
        F.count_if(is_legal_ball(nulls_as_zero=False)).alias("over_legal"),
    )


def innings_run_progression(balls: DataFrame) -> DataFrame:
    """Runs and wickets per over, and cumulative through each innings."""
    overs = _over_totals(resolve_deliveries(balls, INNINGS_COLUMNS))
    w = Window.partitionBy("match_id", "innings_no").orderBy("over_id").rowsBetween(Window.unboundedPreceding, 0)
    return overs.select(
        "match_id",
        "innings_no",
        "over_id",
        "over_runs",
        "over_wickets",
        F.sum("over_runs").over(w).alias("total_runs"),
        F.sum("over_wickets").over(w).alias("total_wickets"),
    )


def chase_required_rate(balls: DataFrame) -> DataFrame:
    """Runs needed and required rate after each over of the second innings.

    Only matches with deliveries in both innings 1 and 2. The target is the
    first-innings total plus one.
    """
    resolved = resolve_deliveries(balls, INNINGS_COLUMNS)
    overs = _over_totals(resolved.where(F.col("innings_no").isin(1, 2) & F.col("match_id").isNotNull()))
    first_runs = F.when(F.col("innings_no") == 1, F.col("over_runs"))
    so_far = Window.partitionBy("match_id", "innings_no").orderBy("over_id").rowsBetween(Window.unboundedPreceding, 0)
    chase = overs.select(
        "match_id",
        "innings_no",
        "over_id",
        (F.sum(first_runs).over(Window.partitionBy("match_id")) + 1).alias("target"),
        F.sum("over_runs").over(so_far).alias("runs_so_far"),
        F.sum("over_legal").over(so_far).alias("legal_so_far"),
    ).where((F.col("innings_no") == 2) & F.col("target").isNotNull())
    needed = F.col("target") - F.col("runs_so_far")
    left = F.lit(BALLS_PER_INNINGS) - F.col("legal_so_far")
    return chase.select(
        "match_id",
        "over_id",
        "target",
        "runs_so_far",
        "legal_so_far",
        needed.alias("runs_needed"),
        left.cast("long").alias("balls_left"),
        F.when((left > 0) & (needed > 0), round_ratio(needed * 6, left)).alias("required_rate"),
    )


def superover_summary(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Regular and super-over totals of every match decided by a super over."""
    totals = innings_totals(resolve_deliveries(balls, INNINGS_COLUMNS).where(F.col("innings_no").between(1, 4)))
    per_match = totals.groupBy("match_id").agg(
        *[F.max(F.when(F.col("innings_no") == i, F.col("total_runs"))).alias(f"_i{i}") for i in (1, 2, 3, 4)]
    )
    tied = distinct_copies(matches.where(F.col("outcome_type") == "Superover").select("match_id", "match_winner"))
    return tied.join(per_match, "match_id", "left").select(
        "match_id",
        F.col("_i1").alias("regular_runs_1"),
        F.col("_i2").alias("regular_runs_2"),
        F.col("_i3").alias("so_runs_1"),
        F.col("_i4").alias("so_runs_2"),
        "match_winner",
    )


def venue_first_innings_average(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Number, mean and best of first-innings totals at each venue."""
    firsts = innings_totals(resolve_deliveries(balls, INNINGS_COLUMNS).where(F.col("innings_no") == 1)).select(
        "match_id", "total_runs"
    )
    venues = distinct_copies(matches.select("match_id", "venue_name"))
    return (
        venues.join(firsts, "match_id")
        .groupBy("venue_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("total_runs").alias("average_first_innings"),
            F.max("total_runs").alias("highest_first_innings"),
        )
    )


def phase_run_rates(balls: DataFrame) -> DataFrame:
    """Runs, legal balls and run rate per season, batting team and phase."""
    cols = ("season", "team_batting", "runs_scored", "extra_runs", "wides", "noballs")
    r = resolve_deliveries(balls, cols).where(
        F.col("innings_no").isin(1, 2) & F.col("season").isNotNull() & F.col("team_batting").isNotNull()
    )
    phased = r.withColumn("phase", over_phase()).where(F.col("phase").isNotNull())
    agg = phased.groupBy("season", "team_batting", "phase").agg(
        F.sum(innings_runs()).alias("runs"), F.count_if(is_legal_ball(nulls_as_zero=False)).alias("legal_balls")
    )
    return agg.withColumn("run_rate", round_ratio(F.col("runs") * 6, "legal_balls"))


def runs_rollup_season_team(balls: DataFrame) -> DataFrame:
    """Runs and deliveries by season and batting team, with season subtotals and a grand total.

    One grouping-sets aggregate (ROLLUP) computes all three levels in one pass.
    """
    cols = ("season", "team_batting", "runs_scored", "extra_runs")
    r = resolve_deliveries(balls, cols).where(F.col("season").isNotNull() & F.col("team_batting").isNotNull())
    rolled = r.rollup("season", "team_batting").agg(
        F.sum(innings_runs()).alias("runs"),
        F.count(F.lit(1)).alias("deliveries"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "team").when(F.col("_gid") == 1, "season").otherwise("all")
    return rolled.select(level.alias("level"), "season", "team_batting", "runs", "deliveries")


def extras_by_team(balls: DataFrame) -> DataFrame:
    """Extras conceded by each bowling team per season, by kind and in total."""
    cols = ("season", "team_bowling", "wides", "noballs", "byes", "legbyes", "penalty", "extra_runs")
    r = resolve_deliveries(balls, cols).where(F.col("season").isNotNull() & F.col("team_bowling").isNotNull())
    return r.groupBy("season", "team_bowling").agg(
        *[F.sum(c).alias(c) for c in ("wides", "noballs", "byes", "legbyes", "penalty")],
        F.sum("extra_runs").alias("total_extras"),
    )


def dismissal_breakdown(balls: DataFrame) -> DataFrame:
    """Dismissals per season and mode, with each mode's share of the season."""
    r = resolve_deliveries(balls, ("season", "out_type")).where(
        F.col("season").isNotNull() & (F.col("out_type") != "not out")
    )
    per_mode = r.groupBy("season", "out_type").agg(F.count(F.lit(1)).alias("dismissals"))
    per_season = per_mode.groupBy("season").agg(F.sum("dismissals").alias("_season_total"))
    return per_mode.join(per_season, "season").select(
        "season", "out_type", "dismissals", round_ratio(F.col("dismissals") * 100, "_season_total").alias("share_pct")
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Batting partnerships: maximal runs of balls with the same two batsmen.

    Gaps and islands inside each innings: a new partnership starts where the
    unordered pair differs from the previous ball's.
    """
    cols = ("striker", "non_striker", "runs_scored", "extra_runs", "wides", "noballs")
    r = resolve_deliveries(balls, cols).where(F.col("striker").isNotNull() & F.col("non_striker").isNotNull())
    r = r.select(
        "match_id",
        "innings_no",
        "over_id",
        "ball_id",
        F.least("striker", "non_striker").alias("batter_1"),
        F.greatest("striker", "non_striker").alias("batter_2"),
        innings_runs().alias("_runs"),
        is_legal_ball(nulls_as_zero=False).alias("_legal"),
    )
    w = Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id")
    prev_1 = F.lag("batter_1").over(w)
    prev_2 = F.lag("batter_2").over(w)
    started = F.when(prev_1.isNull() | (prev_1 != F.col("batter_1")) | (prev_2 != F.col("batter_2")), 1).otherwise(0)
    flagged = r.withColumn("_start", started)
    numbered = flagged.withColumn(
        "seq", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("match_id", "innings_no", "seq").agg(
        F.first("batter_1").alias("batter_1"),
        F.first("batter_2").alias("batter_2"),
        F.sum("_runs").alias("runs"),
        F.count_if("_legal").alias("balls"),
        F.min("over_id").alias("start_over"),
        F.max("over_id").alias("end_over"),
    ).select("match_id", "innings_no", "seq", "batter_1", "batter_2", "runs", "balls", "start_over", "end_over")


def season_net_run_rate(balls: DataFrame) -> DataFrame:
    """Net run rate of every team per season: runs an over scored less runs an over conceded.

    Only matches with both regular innings between two known, different sides
    count, in the largest season among their rows. A side that lost ten
    wickets is charged all its overs.
    """
    r = resolve_deliveries(balls, (*INNINGS_COLUMNS, "season"))
    faced = F.when(F.col("wickets") >= WICKETS_PER_INNINGS, BALLS_PER_INNINGS).otherwise(F.col("legal_balls"))
    side = F.struct(F.col("team_batting").alias("team_id"), F.col("total_runs").alias("runs"), faced.alias("balls"))
    seasons = r.groupBy("match_id").agg(F.max("season").alias("season"))
    games = innings_totals(r).groupBy("match_id").agg(*[F.max(F.when(F.col("innings_no") == i, side)).alias(f"side_{i}") for i in (1, 2)])
    games = games.where("side_1.team_id <> side_2.team_id").join(seasons.where("season IS NOT NULL"), "match_id")
    both = F.array(F.struct(F.col("side_1").alias("own"), F.col("side_2").alias("other")), F.struct(F.col("side_2").alias("own"), F.col("side_1").alias("other")))
    sums = (
        games.select("season", F.explode(both).alias("g"))
        .groupBy("season", F.col("g.own.team_id").alias("team_id"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("g.own.runs").alias("runs_for"),
            F.sum("g.own.balls").alias("balls_for"),
            F.sum("g.other.runs").alias("runs_against"),
            F.sum("g.other.balls").alias("balls_against"),
        )
    )
    gap = F.col("runs_for") * F.col("balls_against") - F.col("runs_against") * F.col("balls_for")
    return sums.withColumn("net_run_rate", round_ratio(gap * 6, F.col("balls_for") * F.col("balls_against"), 3))


def team_innings_totals_at(spark: SparkSession, root: str) -> DataFrame:
    return team_innings_totals(read_table(spark, root, "ball_by_ball"))


def innings_run_progression_at(spark: SparkSession, root: str) -> DataFrame:
    return innings_run_progression(read_table(spark, root, "ball_by_ball"))


def chase_required_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return chase_required_rate(read_table(spark, root, "ball_by_ball"))


def superover_summary_at(spark: SparkSession, root: str) -> DataFrame:
    return superover_summary(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "matches"))


def venue_first_innings_average_at(spark: SparkSession, root: str) -> DataFrame:
    return venue_first_innings_average(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "matches"))


def phase_run_rates_at(spark: SparkSession, root: str) -> DataFrame:
    return phase_run_rates(read_table(spark, root, "ball_by_ball"))


def runs_rollup_season_team_at(spark: SparkSession, root: str) -> DataFrame:
    return runs_rollup_season_team(read_table(spark, root, "ball_by_ball"))


def extras_by_team_at(spark: SparkSession, root: str) -> DataFrame:
    return extras_by_team(read_table(spark, root, "ball_by_ball"))


def dismissal_breakdown_at(spark: SparkSession, root: str) -> DataFrame:
    return dismissal_breakdown(read_table(spark, root, "ball_by_ball"))


def partnerships_at(spark: SparkSession, root: str) -> DataFrame:
    return partnerships(read_table(spark, root, "ball_by_ball"))


def season_net_run_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return season_net_run_rate(read_table(spark, root, "ball_by_ball"))
