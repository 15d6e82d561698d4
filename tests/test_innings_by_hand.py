"""Innings figures of a few deliveries made up for the test, with answers worked out by hand."""

from crease.plans import innings
from crease.schemas import BALL_BY_BALL


def _balls(spark, rows):
    names = ("match_id", "innings_no", "over_id", "ball_id", "runs_scored", "extra_runs", "wides", "noballs", "out_type")
    types = {f.name: f.dataType.simpleString() for f in BALL_BY_BALL}
    schema = ", ".join(f"{n} {types[n]}" for n in names)
    given = spark.createDataFrame(rows, schema)
    return given.selectExpr("*", "timestamp'2020-01-01' as ingested_at", "cast(innings_no as bigint) as team_batting")


def test_chase(spark):
    balls = _balls(spark, [
        (1, 1, 1, 1, 4, 0, 0, 0, "not out"),
        (1, 1, 2, 1, 6, 0, 0, 0, "not out"),  # 10 runs: 11 win
        (1, 2, 1, 1, 1, 0, 0, 0, "not out"),
        (1, 2, 1, 2, 0, 1, 1, 0, "not out"),  # a wide is a run, but no legal ball
        (1, 2, 3, 1, 6, 0, 0, 0, "not out"),
        (1, 2, 4, 1, 4, 0, 0, 0, "not out"),  # 12 runs: won
        (1, 3, 1, 1, 6, 0, 0, 0, "not out"),  # a super over has no part in it
        (2, 2, 1, 1, 6, 0, 0, 0, "not out"),  # no first innings
        (3, 1, 1, 1, 6, 0, 0, 0, "not out"),  # no second innings
    ])
    got = sorted(tuple(r) for r in innings.chase_required_rate(balls).collect())
    # 9 runs off 119 balls are 0.4538 an over, 3 off 118 are 0.1525.
    assert got == [
        (1, 1, 11, 2, 1, 9, 119, 0.45),
        (1, 3, 11, 8, 2, 3, 118, 0.15),
        (1, 4, 11, 12, 3, -1, 117, None),
    ]


def test_innings_totals(spark):
    balls = _balls(spark, [
        (1, 1, 1, 1, 4, 0, 0, 0, "not out"),
        (1, 1, 1, 2, 0, 5, 5, 0, "not out"),
        (1, 1, 1, 3, 0, 0, 0, 0, "bowled"),
        (1, 1, 1, 4, 1, 0, 0, 0, "retired hurt"),  # leaves the field, but is no wicket
        (1, 1, 1, 4, 1, 0, 0, 0, "retired hurt"),  # sent again
    ])
    assert [tuple(r) for r in innings.team_innings_totals(balls).collect()] == [(1, 1, 1, 10, 1, 3)]
