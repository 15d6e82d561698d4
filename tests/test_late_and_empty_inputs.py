"""Late arrivals, unfinished iterations and empty answers lose nothing."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from crease import schemas
from crease.operators.graph import connected_components, pagerank
from crease.plans import batting, careers, quality, refresh
from crease.sources.tables import read_table
from crease.streaming.feeds import upsert_rows
from crease.streaming.scoreboard import read_scoreboard, run_scoreboard


def ball(over, number, runs=1, day=1, bowler=5, **more):
    """A delivery made up for the test."""
    row = dict.fromkeys(schemas.BALL_BY_BALL_RAW.fieldNames())
    row |= {"match_id": 1, "innings_no": 1, "over_id": over, "ball_id": number, "runs_scored": runs, "extra_runs": 0}
    row |= {"wides": 0, "noballs": 0, "bowler_extras": 0, "bowler_wicket": 0, "striker": 1, "bowler": bowler, "season": 2016}
    return row | {"out_type": "not out", "ingested_at": dt.datetime(2016, 4, 1) + dt.timedelta(days=day)} | more


def deliveries(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.BALL_BY_BALL_RAW)


def test_a_correction_of_any_age_updates_the_scoreboard(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "scores")
    batches = [[ball(1, n, 4) for n in range(1, 7)], [ball(1, 1, 0, day=300, match_id=2)], [ball(1, 1, 6, day=900)]]
    for batch in batches:
        deliveries(spark, batch).coalesce(1).write.mode("append").parquet(feed)
        run_scoreboard(spark, feed, table, str(tmp_path / "checkpoint"))
    scores = {r.match_id: (r.total_runs, r.legal_balls) for r in read_scoreboard(spark, table).collect()}
    assert scores == {1: (26, 6), 2: (0, 1)}


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "src long, dst long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}
    assert connected_components(edges.limit(0)).count() == 0


def test_unfinished_ranks_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="not settled"):
        pagerank(edges, max_iterations=2)


def test_an_upsert_that_cannot_read_the_table_leaves_it_alone(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "id long, name string, part int")
    upsert_rows(spark, rows, table, ["id"], ["part"], str(tmp_path / "staging"))
    with pytest.raises(Exception, match="extra"):
        upsert_rows(spark, rows.limit(1).withColumn("extra", F.lit(1)), table, ["id"], ["part"], str(tmp_path / "staging"))
    assert spark.read.parquet(table).count() == 2
    assert not [f for f in os.listdir(tmp_path / "staging") if not f.startswith(".")]


def test_refresh_of_one_season_has_an_empty_growth_table(spark, small, tmp_path):
    for name in ("players", "teams", "matches", "player_match", "ball_by_ball"):
        table = read_table(spark, small, name)
        table = table.where("season = 2017") if name == "ball_by_ball" else table
        table.write.parquet(f"{tmp_path}/in/{name}.parquet")
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert counts["season_run_growth"] == 0 < counts["season_batting"]
    assert refresh.read_result_table(spark, f"{tmp_path}/out", "season_run_growth").count() == 0


def test_clean_deliveries_leave_an_empty_quarantine(spark, small, tmp_path):
    balls, players = read_table(spark, small, "ball_by_ball"), read_table(spark, small, "players")
    clean, _ = quality.quarantine_deliveries(balls, players)
    counts = quality.write_quarantine(clean, players, f"{tmp_path}/checked")
    assert {r.failed_rows for r in counts.collect()} == {0}


def test_spells_end_where_the_gap_is_not_two_overs(spark):
    balls = deliveries(spark, [ball(over, 1) for over in (1, 2, 5, 7)])
    got = careers.bowler_spells(balls).orderBy("first_over").select("first_over", "last_over", "overs").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1), (2, 2, 1), (5, 7, 2)]


def test_one_season_is_read_from_the_database(spark, small):
    url = f"jdbc:derby:memory:crease_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    refresh.publish_results_jdbc(spark, small, url, props)
    page = refresh.read_season_from_jdbc(spark, url, 2017, props)
    assert "PushedFilters: [*IsNotNull(season), *EqualTo(season,2017)]" in page._jdf.queryExecution().executedPlan().toString()
    batsmen = page.where("report = 'season_batting'").select("season", "player_id", F.col("player").alias("batsman"), "runs", "balls")
    expected = batting.season_batting_at(spark, small).where("season = 2017")
    assert batsmen.exceptAll(expected).count() == expected.exceptAll(batsmen).count() == 0
    growth = page.where("report = 'season_run_growth'")
    assert growth.where("next_season != 2017").count() == 0 < growth.count()
