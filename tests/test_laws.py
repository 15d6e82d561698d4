"""Laws the answers must obey whatever the data."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crease.plans import batting, bowling, innings, teams
from crease.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_season_totals_add_up_to_career(spark, root):
    balls = read_table(spark, root, "ball_by_ball").where("season is not null")
    players = read_table(spark, root, "players")
    seasons = batting.season_batting(balls, players).groupBy("player_id").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls")
    )
    career = batting.career_batting(balls, players).select("player_id", "runs", "balls")
    _same(seasons, career)
    wk = bowling.season_economy(balls, players).groupBy("player_id").agg(F.sum("runs_given").alias("runs_given"))
    _same(wk, bowling.career_bowling(balls, players).select("player_id", "runs_given"))


def test_growth_by_lead_window_equals_self_join(spark, root):
    balls = read_table(spark, root, "ball_by_ball")
    players = read_table(spark, root, "players")
    sb = batting.season_batting(balls, players)
    w = Window.partitionBy("player_id").orderBy("season")
    by_lead = (
        sb.select("*", F.lead("season").over(w).alias("next_season"), F.lead("runs").over(w).alias("next_runs"))
        .where(F.col("next_season") == F.col("season") + 1)
        .select("season", "next_season", "player_id", "runs", "next_runs")
    )
    joined = batting.season_run_growth(balls, players).select("season", "next_season", "player_id", "runs", "next_runs")
    _same(by_lead, joined)


def test_rollup_levels_add_up(spark, root):
    rolled = innings.runs_rollup_season_team(read_table(spark, root, "ball_by_ball")).toPandas()
    team = rolled[rolled.level == "team"].groupby("season")[["runs", "deliveries"]].sum()
    season = rolled[rolled.level == "season"].set_index("season")[["runs", "deliveries"]]
    assert (team.sort_index() == season.sort_index()).all().all()
    total = rolled[rolled.level == "all"][["runs", "deliveries"]].iloc[0]
    assert total.runs == season.runs.sum() and total.deliveries == season.deliveries.sum()


def test_standings_balance(spark, root):
    st = teams.team_season_standings(read_table(spark, root, "matches")).toPandas()
    assert (st.played == st.won + st.lost + st.no_result).all()
    assert (st.points == 2 * st.won + st.no_result).all()


@pytest.mark.parametrize("parts", [1, 5, 23])
def test_row_order_and_partitioning_change_nothing(spark, root, parts):
    balls = read_table(spark, root, "ball_by_ball")
    players = read_table(spark, root, "players")
    shuffled = balls.repartition(parts).sortWithinPartitions(F.rand(7))
    _same(innings.team_innings_totals(shuffled), innings.team_innings_totals(balls))
    _same(batting.season_batting(shuffled, players), batting.season_batting(balls, players))
    _same(innings.partnerships(shuffled), innings.partnerships(balls))
