"""Hand-built edge cases with known answers.

Rows are made up for the test: four teams, four players, five matches and
deliveries chosen to hit ties in rounding, gaps between seasons, the seventh
ball, null extras, an unknown striker and teams without home games.
"""

import datetime as dt

import pytest

from crease import schemas
from crease.plans import batting, bowling

T0 = dt.datetime(2017, 4, 1, 12, 0, 0)


def _balls(spark, spec):
    names = schemas.BALL_BY_BALL_RAW.fieldNames()
    rows = []
    seq = 0
    for n, match_id, season, ball_id, striker, bowler, runs, extras, wicket in spec:
        for _ in range(n):
            seq += 1
            r = dict.fromkeys(names)
            r.update(
                match_id=match_id, season=season, ball_id=ball_id, striker=striker, bowler=bowler,
                runs_scored=runs, bowler_extras=extras, bowler_wicket=wicket,
                innings_no=1, over_id=1 + seq // 6, ingested_at=T0 + dt.timedelta(seconds=seq),
            )
            rows.append(tuple(r[c] for c in names))
    return spark.createDataFrame(rows, schemas.BALL_BY_BALL_RAW)


@pytest.fixture(scope="module")
def golden(spark):
    teams = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "team_id bigint, team_name string")
    players = spark.createDataFrame(
        [(i, f"P{i}", None, None, None, None) for i in (1, 2, 3, 4)], schemas.PLAYERS_RAW
    )
    m_cols = schemas.MATCHES_RAW.fieldNames()

    def match(mid, season, t1, t2, toss, winner):
        r = dict.fromkeys(m_cols)
        r.update(match_id=mid, season_year=season, team1=t1, team2=t2, toss_winner=toss, match_winner=winner)
        return tuple(r[c] for c in m_cols)

    matches = spark.createDataFrame(
        [
            match(1, 2016, "A", "B", "A", "A"),
            match(2, 2016, "B", "A", "B", "A"),
            match(3, 2017, "A", "C", "C", "C"),
            match(4, 2017, "B", "A", "A", None),
            match(5, 2019, "A", "B", "B", "B"),
        ],
        schemas.MATCHES_RAW,
    )
    balls = _balls(
        spark,
        [
            (100, 1, 2016, 1, 1, 3, 2, 0, 0),
            (1, 2, 2016, 1, 2, 4, 0, 0, 1),
            (67, 3, 2017, 1, 1, 3, 3, 0, 0),
            (99, 4, 2017, 2, 2, 3, 1, 0, 0),
            (1, 4, 2017, 7, 2, 4, 4, 1, 0),
            (1, 5, 2019, 1, 1, 3, 6, None, 0),
            (1, 5, 2019, 2, 99, 3, 1, 0, 1),
        ],
    )
    pm_cols = schemas.PLAYER_MATCH_RAW.fieldNames()

    def lineup(key, mid, season, pid, name, team):
        r = dict.fromkeys(pm_cols)
        r.update(playermatch_key=key, match_id=mid, season_year=season, player_id=pid, player_name=name, player_team=team)
        return tuple(r[c] for c in pm_cols)

    player_match = spark.createDataFrame(
        [
            lineup(1, 1, 2016, 1, "P1", "A"),
            lineup(2, 3, 2017, 1, "P1", "C"),
            lineup(3, 5, 2019, 1, "P1", "A"),
            lineup(4, 2, 2016, 2, "P2", "B"),
            lineup(5, 4, 2017, 2, "P2", "B"),
            lineup(6, 1, 2016, 3, "P3", None),
        ],
        schemas.PLAYER_MATCH_RAW,
    )
    return dict(teams=teams, players=players, matches=matches, balls=balls, player_match=player_match)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_season_batting(golden):
    got = _rows(batting.season_batting(golden["balls"], golden["players"]), ["season", "batsman", "runs", "balls"])
    assert got == [(2016, "P1", 200, 100), (2016, "P2", 0, 1), (2017, "P1", 201, 67), (2017, "P2", 103, 99), (2019, "P1", 6, 1)]


def test_season_run_growth(golden):
    cols = ["season", "batsman", "runs", "next_runs", "average_runs", "growth_ratio"]
    got = _rows(batting.season_run_growth(golden["balls"], golden["players"]), cols)
    assert got == [(2016, "P1", 200, 201, 200.5, 1.01), (2016, "P2", 0, 103, 51.5, None)]


def test_season_wickets(golden):
    got = _rows(bowling.season_wickets(golden["balls"], golden["players"]), ["season", "bowler", "wickets"])
    assert got == [(2016, "P3", 0), (2016, "P4", 1), (2017, "P3", 0), (2017, "P4", 0), (2019, "P3", 1)]


def test_season_economy(golden):
    cols = ["season", "bowler", "runs_given", "overs", "economy"]
    got = _rows(bowling.season_economy(golden["balls"], golden["players"]), cols)
    assert got == [
        (2016, "P3", 200, 16.67, 12.0),
        (2016, "P4", 0, 0.17, 0.0),
        (2017, "P3", 300, 27.67, 10.84),
        (2017, "P4", 5, 0.0, None),
        (2019, "P3", 1, 0.33, 3.03),
    ]


def test_strike_rate_leaders(golden):
    cols = ["batsman", "runs", "balls", "strike_rate"]
    assert _rows(batting.strike_rate_leaders(golden["balls"], golden["players"]), cols) == [("P1", 407, 168, 242.26)]


def test_economy_ranking(golden):
    cols = ["bowler", "runs_given", "overs", "economy", "economy_rank"]
    got = [tuple(r[c] for c in cols) for r in bowling.economy_ranking(golden["balls"], golden["players"]).collect()]
    assert got == [("P4", 5, 0.17, 29.41, 1), ("P3", 501, 44.67, 11.22, 2)]


def test_negative_growth_rounds_magnitude(spark):
    players = spark.createDataFrame([(1, "P1", None, None, None, None)], schemas.PLAYERS_RAW)
    balls = _balls(spark, [(800, 1, 2016, 1, 1, 2, 1, 0, 0), (799, 2, 2017, 1, 1, 2, 1, 0, 0)])
    row = batting.season_run_growth_pct(balls, players).first()
    assert row["growth_pct"] == -0.13 and row["growth_ratio"] == 1.0


def test_namesakes_stay_apart_in_season_batting(spark):
    players = spark.createDataFrame(
        [(1, "AB Same", None, None, None, None), (2, "AB Same", None, None, None, None)], schemas.PLAYERS_RAW
    )
    balls = _balls(spark, [(3, 1, 2016, 1, 1, 9, 1, 0, 0), (5, 1, 2016, 2, 2, 9, 2, 0, 0)])
    got = _rows(batting.season_batting(balls, players), ["player_id", "batsman", "runs"])
    assert got == [(1, "AB Same", 3), (2, "AB Same", 10)]


def test_top_economy_tie_goes_to_smaller_id(spark):
    players = spark.createDataFrame([(i, f"P{i}", None, None, None, None) for i in (1, 2, 3, 4)], schemas.PLAYERS_RAW)
    # Bowlers 4 and 2 concede the same; 3 is worse; 1 best.
    balls = _balls(
        spark,
        [(6, 1, 2016, 1, 9, 1, 0, 0, 0), (6, 1, 2016, 2, 9, 4, 1, 0, 0), (6, 1, 2016, 3, 9, 2, 1, 0, 0), (6, 1, 2016, 4, 9, 3, 2, 0, 0)],
    )
    top = bowling.season_top_economy(balls, players, k=2)
    assert _rows(top, ["rank", "player_id"]) == [(1, 1), (2, 2)]
