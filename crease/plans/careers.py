"""Career and split figures over resolved deliveries.

Each aggregates by player (or pair, or split) with partial aggregation
before the shuffle, so a batsman facing a large share of all deliveries
sends one partial row per map task, never his raw rows. Names are joined
to the aggregates, not to the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.measures import bowler_conceded, is_legal_ball, not_a_wide
from crease.functions.rounding import round_ratio
from crease.operators.resolve import resolve_deliveries
from crease.plans.naming import name_players
from crease.plans.quality import clean_player_attributes
from crease.sources.tables import read_table

# Death overs of a twenty-over innings, and the default workload and list length.
DEATH_FIRST_OVER, DEATH_LAST_OVER = 16, 20

# Delivery columns read by individual innings.
INNINGS_OF_BATSMAN = ("striker", "runs_scored", "wides")


def batting_averages(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Career runs per dismissal.

    Dismissals count every row naming the player as player_out (striker or
    non-striker), except retirements hurt.
    """
    r = resolve_deliveries(balls, ("striker", "runs_scored", "wides", "player_out", "out_type"))
    # Each delivery counts once for its striker and once for the dismissed
    # player, so a single aggregate (one shuffle) gives both sides.
    roles = r.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit(True).alias("bat"), F.col("striker").alias("player_id"), F.col("runs_scored").alias("runs"),
                    not_a_wide().alias("faced"), F.lit(False).alias("out"),
                ),
                F.struct(
                    F.lit(False).alias("bat"), F.col("player_out").alias("player_id"), F.lit(None).cast("int").alias("runs"),
                    F.lit(False).alias("faced"), F.coalesce(F.col("out_type") != "retired hurt", F.lit(False)).alias("out"),
                ),
            )
        ).alias("x")
    ).select("x.*")
    t = (
        roles.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.sum(F.when(F.col("bat"), F.col("runs"))).alias("runs"),
            F.count_if(F.col("bat") & F.col("faced")).alias("balls_faced"),
            F.count_if(~F.col("bat") & F.col("out")).alias("dismissals"),
            F.max(F.col("bat")).alias("_batted"),
        )
        .where(F.col("_batted"))
    )
    t = t.withColumn("batting_average", round_ratio("runs", "dismissals"))
    return name_players(t, players, "batsman").select(
        "player_id", "batsman", "runs", "balls_faced", "dismissals", "batting_average"
    )


def bowling_averages(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Career bowling average (runs per wicket) and strike rate (balls per wicket)."""
    r = resolve_deliveries(balls, ("bowler", "bowler_wicket", "runs_scored", "wides", "noballs"))
    t = r.groupBy(F.col("bowler").alias("player_id")).agg(
        F.sum("bowler_wicket").alias("wickets"),
        F.sum(bowler_conceded()).alias("runs_conceded"),
        F.count_if(is_legal_ball(nulls_as_zero=False)).alias("legal_balls"),
    )
    t = t.withColumn("bowling_average", round_ratio("runs_conceded", "wickets")).withColumn(
        "bowling_strike_rate", round_ratio("legal_balls", "wickets")
    )
    return name_players(t, players, "bowler").select(
        "player_id", "bowler", "wickets", "runs_conceded", "legal_balls", "bowling_average", "bowling_strike_rate"
    )


def boundary_counts(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Fours and sixes per batsman, and the runs they brought."""
    r = resolve_deliveries(balls, ("striker", "runs_scored"))
    t = r.groupBy(F.col("striker").alias("player_id")).agg(
        F.count_if(F.col("runs_scored") == 4).alias("fours"), F.count_if(F.col("runs_scored") == 6).alias("sixes")
    )
    t = t.withColumn("boundary_runs", F.col("fours") * 4 + F.col("sixes") * 6)
    return name_players(t, players, "batsman").select("player_id", "batsman", "fours", "sixes", "boundary_runs")


def dot_ball_share(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Share of each bowler's legal balls from which no run came."""
    r = resolve_deliveries(balls, ("bowler", "wides", "noballs", "runs_scored", "extra_runs"))
    legal = is_legal_ball(nulls_as_zero=False)
    dot = legal & F.coalesce((F.col("runs_scored") == 0) & (F.col("extra_runs") == 0), F.lit(False))
    t = r.groupBy(F.col("bowler").alias("player_id")).agg(
        F.count_if(legal).alias("legal_balls"), F.count_if(dot).alias("dot_balls")
    )
    t = t.withColumn("dot_pct", round_ratio(F.col("dot_balls") * 100, "legal_balls"))
    return name_players(t, players, "bowler").select("player_id", "bowler", "legal_balls", "dot_balls", "dot_pct")


def batsman_bowler_matchups(balls: DataFrame) -> DataFrame:
    """Balls, runs and dismissals of every batsman against every bowler."""
    cols = ("striker", "bowler", "wides", "runs_scored", "bowler_wicket", "player_out")
    r = resolve_deliveries(balls, cols).where(F.col("striker").isNotNull() & F.col("bowler").isNotNull())
    out = F.coalesce((F.col("bowler_wicket") == 1) & (F.col("player_out") == F.col("striker")), F.lit(False))
    return r.groupBy("striker", "bowler").agg(
        F.count_if(not_a_wide()).alias("balls"),
        F.coalesce(F.sum("runs_scored"), F.lit(0)).alias("runs"),
        F.count_if(out).alias("dismissals"),
    )


def individual_innings(resolved: DataFrame) -> DataFrame:
    """Runs (nulls as 0) and balls faced of each (match, innings, striker)."""
    return resolved.where(F.col("striker").isNotNull()).groupBy("match_id", "innings_no", "striker").agg(
        F.sum(F.coalesce(F.col("runs_scored"), F.lit(0))).alias("runs"), F.count_if(not_a_wide()).alias("balls")
    )


def highest_individual_innings(balls: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest individual innings.

    Ties go to fewer balls, then to the earlier match, innings and striker.
    A global top-k: each partition keeps only its best ``k`` rows.
    """
    order = [
        F.col("runs").desc(),
        F.col("balls").asc(),
        F.col("match_id").asc(),
        F.col("innings_no").asc(),
        F.col("striker").asc(),
    ]
    top = individual_innings(resolve_deliveries(balls, INNINGS_OF_BATSMAN)).orderBy(*order).limit(k)
    # Only the k survivors of the top-k reach this single-partition window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    named = name_players(ranked.withColumnRenamed("striker", "player_id"), players, "batsman", how="left")
    return named.select("rank", "match_id", "innings_no", "player_id", "batsman", "runs", "balls")


def milestone_counts(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Innings, fifties, hundreds and best score per batsman."""
    inn = individual_innings(resolve_deliveries(balls, INNINGS_OF_BATSMAN))
    t = inn.groupBy(F.col("striker").alias("player_id")).agg(
        F.count(F.lit(1)).alias("innings"),
        F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"),
        F.max("runs").alias("best"),
    )
    return name_players(t, players, "batsman").select("player_id", "batsman", "innings", "fifties", "hundreds", "best")


def death_over_economy_leaders(
    balls: DataFrame, players: DataFrame, min_balls: int = 60, k: int = 10
) -> DataFrame:
    """The ``k`` most economical bowlers in overs 16-20 of innings 1 and 2.

    Only bowlers with at least ``min_balls`` legal death balls qualify.
    """
    r = resolve_deliveries(balls, ("bowler", "wides", "noballs", "runs_scored")).where(
        F.col("innings_no").isin(1, 2)
        & F.col("over_id").between(DEATH_FIRST_OVER, DEATH_LAST_OVER)
        & F.col("bowler").isNotNull()
    )
    t = r.groupBy(F.col("bowler").alias("player_id")).agg(
        F.count_if(is_legal_ball(nulls_as_zero=False)).alias("legal_balls"),
        F.sum(bowler_conceded()).alias("runs_conceded"),
    )
    t = t.where(F.col("legal_balls") >= min_balls).withColumn(
        "economy", round_ratio(F.col("runs_conceded") * 6, "legal_balls")
    )
    named = name_players(t, players, "bowler")
    order = [F.col("economy").asc(), F.col("player_id").asc()]
    top = named.orderBy(*order).limit(k)
    # Only the k survivors of the top-k reach this single-partition window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "player_id", "bowler", "legal_balls", "runs_conceded", "economy")


def fielding_dismissals(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Catches, run outs and stumpings per fielder."""
    r = resolve_deliveries(balls, ("fielders", "out_type")).where(F.col("fielders").isNotNull())
    t = r.groupBy(F.col("fielders").alias("player_id")).agg(
        F.count_if(F.col("out_type") == "caught").alias("catches"),
        F.count_if(F.col("out_type") == "run out").alias("run_outs"),
        F.count_if(F.col("out_type") == "stumped").alias("stumpings"),
    )
    t = t.withColumn("total", F.col("catches") + F.col("run_outs") + F.col("stumpings"))
    return name_players(t, players, "fielder").select("player_id", "fielder", "catches", "run_outs", "stumpings", "total")


def age_band_batting(balls: DataFrame, player_match: DataFrame) -> DataFrame:
    """Runs, balls faced and strike rate by the batsman's five-year age band.

    A delivery takes the striker's age at that match from the line-up; a
    player-match pair with more than one distinct age row, or none, or a
    null age, leaves its deliveries out.
    """
    ages = (
        player_match.select("match_id", "player_id", "age_as_on_match")
        .distinct()
        .groupBy("match_id", "player_id")
        .agg(F.count(F.lit(1)).alias("_versions"), F.max("age_as_on_match").alias("age"))
        .where((F.col("_versions") == 1) & F.col("age").isNotNull())
        .select("match_id", F.col("player_id").alias("striker"), "age")
    )
    # Aggregate to one row per (match, striker) before meeting the line-ups:
    # the join then moves one row per batsman and match, not per delivery.
    per_match = (
        resolve_deliveries(balls, INNINGS_OF_BATSMAN)
        .groupBy("match_id", "striker")
        .agg(F.sum("runs_scored").alias("runs"), F.count_if(not_a_wide()).alias("balls"))
    )
    # Line-ups grow with the matches. Spark takes a few of their columns for a
    # small table and would send every task all of them, so both sides are sorted.
    banded = per_match.join(ages.hint("merge"), ["match_id", "striker"]).withColumn(
        "age_band", (F.floor(F.col("age") / 5) * 5).cast("int")
    )
    t = banded.groupBy("age_band").agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
    return t.withColumn("strike_rate", round_ratio(F.col("runs") * 100, "balls"))


def batting_position_runs(balls: DataFrame) -> DataFrame:
    """Runs, balls faced and strike rate by batting position."""
    cols = ("striker_batting_position", "runs_scored", "wides")
    r = resolve_deliveries(balls, cols).where(F.col("striker_batting_position").isNotNull())
    t = r.groupBy("striker_batting_position").agg(
        F.sum("runs_scored").alias("runs"), F.count_if(not_a_wide()).alias("balls")
    )
    return t.withColumn("strike_rate", round_ratio(F.col("runs") * 100, "balls"))


def bowling_style_matchups(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Each batsman's balls, runs, dismissals and strike rate against each bowling style.

    Styles are the bowlers' cleaned bowling_skill ("unknown" when missing or
    when the bowler is not in players). Deliveries are first reduced to
    (batsman, bowler) pairs; only those pairs meet the players table, so a
    busy bowler never makes a skewed join.
    """
    pairs = batsman_bowler_matchups(balls)
    styles = clean_player_attributes(players).select(F.col("player_id").alias("bowler"), "bowling_skill")
    styled = pairs.join(styles, "bowler", "left").withColumn(
        "bowling_style", F.coalesce(F.col("bowling_skill"), F.lit("unknown"))
    )
    t = styled.groupBy(F.col("striker").alias("player_id"), "bowling_style").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs"), F.sum("dismissals").alias("dismissals")
    )
    t = t.withColumn("strike_rate", round_ratio(F.col("runs") * 100, "balls"))
    return name_players(t, players, "batsman").select(
        "player_id", "batsman", "bowling_style", "balls", "runs", "dismissals", "strike_rate"
    )


def bowling_style_matchups_at(spark: SparkSession, root: str) -> DataFrame:
    return bowling_style_matchups(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def bowler_spells(balls: DataFrame) -> DataFrame:
    """Spells: maximal runs of a bowler's overs in an innings, one every second over.

    A bowler cannot bowl two overs in a row, so a spell from one end is a
    sequence of overs two apart; a longer gap starts a new spell. Gaps and
    islands over each (match, innings, bowler), a handful of overs. Per
    spell: first and last over, overs bowled, runs conceded (runs off the
    bat plus wides and no-balls), wickets and economy per six legal balls.
    """
    r = resolve_deliveries(balls, ("bowler", "runs_scored", "wides", "noballs", "bowler_wicket")).where(
        F.col("bowler").isNotNull()
    )
    overs = r.groupBy("match_id", "innings_no", "bowler", "over_id").agg(
        F.sum(bowler_conceded()).alias("_runs"),
        F.coalesce(F.sum("bowler_wicket"), F.lit(0)).alias("_wkts"),
        F.count_if(is_legal_ball(nulls_as_zero=False)).alias("_legal"),
    )
    w = Window.partitionBy("match_id", "innings_no", "bowler").orderBy("over_id")
    begins = F.coalesce((F.col("over_id") - F.lag("over_id").over(w) != 2).cast("int"), F.lit(1))
    islands = overs.withColumn("_begins", begins).withColumn("_spell", F.sum("_begins").over(w))
    t = islands.groupBy("match_id", "innings_no", "bowler", "_spell").agg(
        F.min("over_id").alias("first_over"),
        F.max("over_id").alias("last_over"),
        F.count(F.lit(1)).alias("overs"),
        F.sum("_runs").alias("runs_conceded"),
        F.sum("_wkts").alias("wickets"),
        F.sum("_legal").alias("legal_balls"),
    )
    return t.select(
        "match_id",
        "innings_no",
        F.col("bowler").alias("player_id"),
        "first_over",
        "last_over",
        "overs",
        "runs_conceded",
        "wickets",
        round_ratio(F.col("runs_conceded") * 6, "legal_balls").alias("economy"),
    )


def bowler_spells_at(spark: SparkSession, root: str) -> DataFrame:
    return bowler_spells(read_table(spark, root, "ball_by_ball"))


def batting_averages_at(spark: SparkSession, root: str) -> DataFrame:
    return batting_averages(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def bowling_averages_at(spark: SparkSession, root: str) -> DataFrame:
    return bowling_averages(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def boundary_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return boundary_counts(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def dot_ball_share_at(spark: SparkSession, root: str) -> DataFrame:
    return dot_ball_share(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def batsman_bowler_matchups_at(spark: SparkSession, root: str) -> DataFrame:
    return batsman_bowler_matchups(read_table(spark, root, "ball_by_ball"))


def highest_individual_innings_at(spark: SparkSession, root: str) -> DataFrame:
    return highest_individual_innings(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def milestone_counts_at(spark: SparkSession, root: str) -> DataFrame:
    return milestone_counts(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def death_over_economy_leaders_at(spark: SparkSession, root: str) -> DataFrame:
    return death_over_economy_leaders(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def fielding_dismissals_at(spark: SparkSession, root: str) -> DataFrame:
    return fielding_dismissals(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))


def age_band_batting_at(spark: SparkSession, root: str) -> DataFrame:
    return age_band_batting(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "player_match"))


def batting_position_runs_at(spark: SparkSession, root: str) -> DataFrame:
    return batting_position_runs(read_table(spark, root, "ball_by_ball"))
