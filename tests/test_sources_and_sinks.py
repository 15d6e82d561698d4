"""Round trips through CSV, the landing store, published tables, JDBC and stores."""

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from crease.plans import batting, refresh
from crease.schemas import TABLE_NAMES
from crease.sources.tables import read_table


def _scratch():
    return tempfile.mkdtemp(prefix="crease-test-")


def _same(a, b):
    cols = a.columns
    assert cols == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_dates_outside_january_parse(spark):
    df = spark.createDataFrame([("7/4/1985",), ("12/31/1999",), ("2/30/2000",), ("1985-07-04",), ("00/00/0000",), (None,)], "dob string")
    from crease.functions.dates import parse_mdy_date

    got = [r[0] for r in df.select(parse_mdy_date("dob")).collect()]
    assert [str(g) if g else None for g in got] == ["1985-07-04", "1999-12-31", None, None, None, None]


def test_changes_since_an_arrival_time(spark):
    # Deliveries made up by hand: season, striker, bowler, runs, arrival.
    rows = [
        (2020, 1, 9, 4, "2020-04-01"), (2020, 2, 9, 1, "2020-04-01"), (2021, 1, 9, 6, "2021-04-01"),
        (2020, 1, 9, 2, "2023-06-01"), (2021, 2, 9, 0, "2023-06-01"), (2021, 7, 8, 1, "2023-06-01"),
    ]
    balls = spark.createDataFrame(rows, "season int, striker long, bowler long, runs_scored int, at string").selectExpr(
        "*", "1 as ball_id", "0 as bowler_extras", "0 as bowler_wicket", "cast(at as timestamp_ntz) as ingested_at"
    )
    players = spark.createDataFrame([(1, "a"), (2, "b"), (9, "c")], "player_id long, player_name string")
    found = {(r.table_name, r.season): tuple(r)[2:] for r in refresh.changed_answers(balls, players).collect()}
    assert found == {
        ("season_batting", 2020): (0, 1, 1), ("season_batting", 2021): (1, 0, 1),
        ("season_run_growth", 2020): (1, 1, 0),
        ("season_wickets", 2020): (0, 0, 1), ("season_wickets", 2021): (0, 0, 1),
        ("season_economy", 2020): (0, 1, 0), ("season_economy", 2021): (0, 1, 0),
    }
    for cutoff, column in (("2030-01-01", "unchanged"), ("2000-01-01", "added")):
        found = refresh.changed_answers(balls, players, cutoff)
        assert found.where(f"{column} <> added + changed + unchanged").count() == 0 < found.count()


def test_full_refresh_counts_rerun_and_removed_season(spark, small):
    target = _scratch()
    first = {r["table_name"]: r["row_count"] for r in refresh.full_refresh(spark, small, target).collect()}
    assert set(first) == set(refresh.PUBLISHED)
    assert first["season_batting"] == batting.season_batting_at(spark, small).count()
    assert first["strike_rate_leaders"] == batting.strike_rate_leaders_at(spark, small).count()
    snapshot = {n: refresh.read_result_table(spark, target, n).toPandas() for n in refresh.PUBLISHED}
    second = {r["table_name"]: r["row_count"] for r in refresh.full_refresh(spark, small, target).collect()}
    assert second == first
    for n in refresh.PUBLISHED:
        again = refresh.read_result_table(spark, target, n).toPandas()
        assert again.astype(str).equals(snapshot[n].astype(str)), n

    # Drop the latest season from the source: it disappears from per-season tables.
    src = _scratch()
    balls = read_table(spark, small, "ball_by_ball")
    last = balls.agg(F.max("season")).first()[0]
    for name in TABLE_NAMES:
        df = read_table(spark, small, name)
        if name == "ball_by_ball":
            df = df.where(F.col("season").isNull() | (F.col("season") != last))
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    refresh.full_refresh(spark, src, target)
    seasons = {r[0] for r in spark.read.parquet(os.path.join(target, "season_batting")).select("season").distinct().collect()}
    assert last not in seasons


def test_season_report_reads_one_partition(spark, small):
    target = _scratch()
    answers = refresh.compute_answers(refresh.read_inputs(spark, small))
    refresh.publish_table(answers["season_batting"], target, "season_batting")
    report = refresh.read_season_report(spark, target, "season_batting", 2017)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and "= 2017" in plan
    expected = batting.season_batting_at(spark, small).where("season = 2017")
    _same(report, expected)
    assert refresh.read_season_report(spark, target, "season_batting", 1900).count() == 0


def test_replace_one_season_alone(spark, small):
    target = _scratch()
    answers = refresh.compute_answers(refresh.read_inputs(spark, small))
    refresh.publish_table(answers["season_wickets"], target, "season_wickets")
    before = spark.read.parquet(os.path.join(target, "season_wickets")).groupBy("season").count().toPandas()
    # Replace 2017 with an empty answer: only that season goes.
    refresh.replace_season(answers["season_wickets"].where("player_id < 0"), target, "season_wickets", 2017)
    left = {r.season for r in refresh.read_published(spark, target, "season_wickets").select("season").distinct().collect()}
    assert left == {int(x) for x in before.season} - {2017}
    refresh.replace_season(answers["season_wickets"], target, "season_wickets", 2017)
    after = spark.read.parquet(os.path.join(target, "season_wickets")).groupBy("season").count().toPandas()
    assert sorted(map(tuple, before.values.tolist())) == sorted(map(tuple, after.values.tolist()))


def test_write_by_season_counts(spark, small):
    out = refresh.write_by_season(spark, small, _scratch()).toPandas()
    sb = batting.season_batting_at(spark, small).groupBy("season").count().toPandas()
    got = out[out.table_name == "season_batting"].set_index("season")["row_count"].to_dict()
    assert got == sb.set_index("season")["count"].to_dict()
