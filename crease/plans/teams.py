"""Team and line-up records: standings, head-to-head, streaks, captains, squads.

Matches and line-ups are first reduced to one row per match and per line-up
key: re-sent rows are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.dates import parse_mdy_date
from crease.functions.rounding import round_ratio
from crease.operators.resolve import distinct_copies
from crease.operators.sequence import count_changes, prefix_sums
from crease.sources.tables import read_table

# Points for a win and for a no-result in the league table.
WIN_POINTS, NO_RESULT_POINTS = 2, 1

# Line-up rows of one player are scanned in blocks of this many match ids, so
# a player who appears in every match still spreads over many tasks.
MATCH_BLOCK = 4096


def _sides(matches: DataFrame, *extra: str) -> DataFrame:
    """One row per (match, side): the team, whether it won, and ``extra`` columns."""
    return matches.select(
        "match_id",
        *extra,
        "match_winner",
        F.explode(F.array(F.col("team1"), F.col("team2"))).alias("team"),
    ).withColumn("won", F.coalesce(F.col("match_winner") == F.col("team"), F.lit(False)))


def player_of_match_awards(matches: DataFrame) -> DataFrame:
    """Player-of-the-match awards per name (namesakes merge)."""
    m = distinct_copies(matches.select("match_id", "manofmach")).where(F.col("manofmach").isNotNull())
    return m.groupBy(F.col("manofmach").alias("player_name")).agg(F.count(F.lit(1)).alias("awards"))


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    """How often the toss winner wins, by season and by the choice to bat or field."""
    m = distinct_copies(matches.select("match_id", "season_year", "toss_name", "toss_winner", "match_winner")).where(
        F.col("season_year").isNotNull() & F.col("match_winner").isNotNull()
    )
    t = m.groupBy(F.col("season_year").alias("season"), "toss_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("match_winner")).alias("toss_winner_won"),
    )
    return t.withColumn("win_pct", round_ratio(F.col("toss_winner_won") * 100, "matches"))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Matches, wins of each side and no-results for every pair of teams that met."""
    m = distinct_copies(matches.select("match_id", "team1", "team2", "match_winner"))
    pairs = m.select(
        F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"), "match_winner"
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("match_winner") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("match_winner") == F.col("team_b")).alias("team_b_wins"),
        F.count_if(F.col("match_winner").isNull()).alias("no_results"),
    )


def team_season_standings(matches: DataFrame) -> DataFrame:
    """League table per season: played, won, lost, no result and points."""
    m = distinct_copies(matches.select("match_id", "season_year", "team1", "team2", "match_winner")).where(
        F.col("season_year").isNotNull()
    )
    sides = _sides(m, "season_year")
    t = sides.groupBy(F.col("season_year").alias("season"), "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if("won").alias("won"),
        F.count_if(F.col("match_winner").isNull()).alias("no_result"),
    )
    return t.select(
        "season",
        "team",
        "played",
        "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"),
        "no_result",
        (F.col("won") * WIN_POINTS + F.col("no_result") * NO_RESULT_POINTS).alias("points"),
    )


def team_win_streaks(matches: DataFrame) -> DataFrame:
    """Longest run of consecutive wins of each team, in date order.

    Gaps and islands: along a team's matches, a win's position minus the
    number of wins so far is constant within one winning streak. Both counts
    are running sums computed per (team, calendar month) and shifted by
    earlier months, so no task holds a whole team's history.
    """
    m = distinct_copies(matches.select("match_id", "match_date", "team1", "team2", "match_winner"))
    dated = m.withColumn("day", parse_mdy_date("match_date")).where(F.col("day").isNotNull())
    sides = _sides(dated, "day").select("team", "day", "match_id", "won").distinct()
    sides = sides.withColumn("_month", F.year("day") * 12 + F.month("day"))
    counted = prefix_sums(
        sides,
        key=["team"],
        chunk="_month",
        order=["day", "match_id"],
        values={"_pos": F.lit(1).cast("long"), "_wins": F.col("won").cast("long")},
    )
    streaks = (
        counted.where("won")
        .groupBy("team", (F.col("_pos") - F.col("_wins")).alias("_island"))
        .agg(F.count(F.lit(1)).alias("length"), F.min(F.struct("day", "match_id")).alias("start"))
    )
    # Longest streak, then the earliest start: the largest (length, -day, -match_id).
    best = (
        streaks.groupBy("team")
        .agg(
            F.max(
                F.struct(
                    F.col("length"),
                    (-F.unix_date(F.col("start.day"))).alias("d"),
                    (-F.col("start.match_id")).alias("m"),
                )
            ).alias("_best")
        )
        .select("team", F.col("_best.length").alias("longest_win_streak"), (-F.col("_best.m")).alias("streak_start_match"))
    )
    played = sides.groupBy("team").agg(F.count(F.lit(1)).alias("matches"))
    out = played.join(best, "team", "left")
    return out.select(
        "team",
        "matches",
        F.coalesce(F.col("longest_win_streak"), F.lit(0)).cast("long").alias("longest_win_streak"),
        "streak_start_match",
    )


def captain_win_rate(player_match: DataFrame) -> DataFrame:
    """Matches, wins and results of each captain with each team.

    Line-up rows are first reduced to one row per (captain, team, match), so
    the distinct counts become plain counts.
    """
    pm = distinct_copies(
        player_match.select("playermatch_key", "match_id", "player_captain", "player_team", "isplayers_team_won")
    ).where(F.col("player_captain").isNotNull() & F.col("player_team").isNotNull())
    per_match = pm.groupBy(F.col("player_captain").alias("captain"), F.col("player_team").alias("team"), "match_id").agg(
        F.max(F.coalesce(F.col("isplayers_team_won") == 1, F.lit(False)).cast("int")).alias("_won"),
        F.max(F.col("isplayers_team_won").isNotNull().cast("int")).alias("_result"),
    )
    t = per_match.groupBy("captain", "team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("_won").cast("long").alias("wins"),
        F.sum("_result").cast("long").alias("results"),
    )
    return t.withColumn("win_pct", round_ratio(F.col("wins") * 100, "results"))


def team_rosters(player_match: DataFrame) -> DataFrame:
    """The distinct player ids of each team in each season, ascending."""
    pm = player_match.where(F.col("season_year").isNotNull() & F.col("player_team").isNotNull())
    t = pm.groupBy(F.col("season_year").alias("season"), F.col("player_team").alias("team")).agg(
        F.array_sort(F.collect_set("player_id")).alias("players")
    )
    return t.select("season", "team", "players", F.size("players").alias("squad_size"))


def consecutive_season_streaks(player_match: DataFrame) -> DataFrame:
    """Maximal runs of consecutive seasons in which each player appeared.

    Gaps and islands over a player's distinct seasons (a handful per player).
    """
    seasons = (
        player_match.where(F.col("season_year").isNotNull())
        .select("player_id", F.col("season_year").alias("season"))
        .distinct()
    )
    w = Window.partitionBy("player_id").orderBy("season")
    islands = seasons.withColumn("_island", F.col("season") - F.row_number().over(w))
    t = islands.groupBy("player_id", "_island").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season")
    )
    return t.select(
        "player_id",
        "first_season",
        "last_season",
        (F.col("last_season") - F.col("first_season") + 1).cast("int").alias("seasons"),
    )


def player_team_moves(player_match: DataFrame) -> DataFrame:
    """Appearances, team changes (returns included), first and last team per player.

    Appearances are ordered by season (unknown first), match and team. The
    scan runs per (player, season, block of match ids); only changes at block
    borders go through the small per-player table of blocks.
    """
    rows = (
        player_match.where(F.col("player_team").isNotNull())
        .select("player_id", "match_id", "season_year", "player_team")
        .distinct()
        .withColumn("_season_known", F.col("season_year").isNotNull())
        .withColumn("_season", F.coalesce(F.col("season_year"), F.lit(0)))
        .withColumn("_block", F.floor(F.col("match_id") / MATCH_BLOCK))
    )
    moves = count_changes(
        rows,
        key=["player_id"],
        chunks=["_season_known", "_season", "_block"],
        order=["match_id", "player_team"],
        value="player_team",
    )
    teams = rows.groupBy("player_id").agg(F.count_distinct("player_team").alias("distinct_teams"))
    return moves.join(teams, "player_id").select(
        "player_id",
        F.col("rows").alias("appearances"),
        F.col("changes").cast("long").alias("moves"),
        F.col("first_value").alias("first_team"),
        F.col("last_value").alias("last_team"),
        "distinct_teams",
    )


def venue_toss_bias(matches: DataFrame) -> DataFrame:
    """How often the side batting second (the chasing side) wins at each venue.

    The chasing side is the toss winner when it chose to field, otherwise
    the other team. Decided matches only (a winner is named); a match with
    an unknown toss choice is left out.
    """
    m = distinct_copies(
        matches.select("match_id", "venue_name", "team1", "team2", "toss_winner", "toss_name", "match_winner")
    ).where(F.col("match_winner").isNotNull() & F.col("toss_name").isin("bat", "field"))
    other = F.when(F.col("toss_winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    chaser = F.when(F.col("toss_name") == "field", F.col("toss_winner")).otherwise(other)
    t = m.groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("match_winner") == chaser).alias("chasing_wins")
    )
    return t.withColumn("chase_win_pct", round_ratio(F.col("chasing_wins") * 100, "matches"))


def venue_toss_bias_at(spark: SparkSession, root: str) -> DataFrame:
    return venue_toss_bias(read_table(spark, root, "matches"))


def player_of_match_awards_at(spark: SparkSession, root: str) -> DataFrame:
    return player_of_match_awards(read_table(spark, root, "matches"))


def toss_decision_outcomes_at(spark: SparkSession, root: str) -> DataFrame:
    return toss_decision_outcomes(read_table(spark, root, "matches"))


def head_to_head_at(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(read_table(spark, root, "matches"))


def team_season_standings_at(spark: SparkSession, root: str) -> DataFrame:
    return team_season_standings(read_table(spark, root, "matches"))


def team_win_streaks_at(spark: SparkSession, root: str) -> DataFrame:
    return team_win_streaks(read_table(spark, root, "matches"))


def captain_win_rate_at(spark: SparkSession, root: str) -> DataFrame:
    return captain_win_rate(read_table(spark, root, "player_match"))


def team_rosters_at(spark: SparkSession, root: str) -> DataFrame:
    return team_rosters(read_table(spark, root, "player_match"))


def consecutive_season_streaks_at(spark: SparkSession, root: str) -> DataFrame:
    return consecutive_season_streaks(read_table(spark, root, "player_match"))


def player_team_moves_at(spark: SparkSession, root: str) -> DataFrame:
    return player_team_moves(read_table(spark, root, "player_match"))
