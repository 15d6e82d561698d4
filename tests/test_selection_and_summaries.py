"""Form before a match and stored summaries of seasons, by hand and against exact answers."""

import pytest
from pyspark.sql import functions as F

from crease.operators.resolve import resolve_deliveries
from crease.plans import summaries
from crease.plans.form import form_before_match
from crease.sources.tables import read_table

BALL = "match_id long, innings_no int, over_id int, ball_id int, runs_scored int, bowler_wicket int, match_date int, striker long, bowler long, ingested_at long"


def test_form_before_match_by_hand(spark):
    # Made up for the test: player 1 bats in matches 10, 20 and 30 and bowls in 20; match 40 has no date.
    rows = [
        (10, 1, 1, 1, 4, 0, 20200131, 1, 2, 1),
        (20, 1, 1, 1, 6, None, 20200201, 1, 2, 1),
        (20, 2, 1, 1, 0, 1, None, 2, 1, 1),
        (30, 1, 1, 1, None, 1, 20200201, 1, 2, 1),
        (40, 1, 1, 1, 6, 1, None, 1, 2, 1),
    ]
    lineups = [(m, p) for m in (10, 20, 30, 40, 50) for p in (1, 2)] + [(10, 1)]
    found = form_before_match(spark.createDataFrame(lineups, "match_id long, player_id long"), spark.createDataFrame(rows, BALL))
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {
        (10, 1): (None, None, None),
        (10, 2): (None, None, None),
        (20, 1): (10, 4.0, None),
        (20, 2): (None, None, 0.0),
        (30, 1): (20, 5.0, 1.0),
        (30, 2): (20, 0.0, 0.0),
        **{(m, p): (None, None, None) for m in (40, 50) for p in (1, 2)},
    }
    assert found.count() == 10


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranges_are_close_to_exact_answers(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    balls = resolve_deliveries(read_table(spark, root, "ball_by_ball"))
    strikers = balls.select("season", "striker").distinct().toPandas()
    runs = F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))
    firsts = balls.where("innings_no = 1").groupBy("match_id").agg(F.sum(runs).alias("total"), F.max("season").alias("season")).toPandas()
    found = summaries.season_sketches_at(spark, root).collect()
    n_seasons = strikers.season.nunique()
    assert len({(r.from_season, r.to_season) for r in found}) == len(found) == n_seasons * (n_seasons + 1) // 2
    for r in found:
        exact = strikers[strikers.season.between(r.from_season, r.to_season)].striker.nunique()
        assert r.batsmen == pytest.approx(exact, rel=0.05)
        totals = firsts[firsts.season.between(r.from_season, r.to_season)].total
        n = len(totals)
        assert r.innings == n
        if n:
            low, high, middle, slack = (totals < r.median_total).sum() + 1, (totals <= r.median_total).sum(), -(-n // 2), 0.02 * n + 1
            assert low <= high and low - slack <= middle <= high + slack
        else:
            assert r.median_total is None


def test_a_new_season_leaves_other_summaries_as_stored(spark, small, tmp_path):
    balls, store = read_table(spark, small, "ball_by_ball"), str(tmp_path / "store")
    seasons = sorted(r.season for r in balls.select("season").distinct().collect() if r.season)
    summaries.store_summaries(balls.where(F.col("season") < seasons[-1]), store)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*.parquet")}
    summaries.store_summaries(balls.where(F.col("season") == seasons[-1]), store)
    assert before and all(p.stat().st_mtime_ns == at for p, at in before.items())
    assert {r.to_season for r in summaries.season_ranges(spark, store).collect()} == set(seasons)
