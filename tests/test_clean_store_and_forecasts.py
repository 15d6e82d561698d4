"""The clean store, team strengths and chances in a chase, on rows made up by hand and on tables."""

import math

import numpy as np
import pytest
from crease.plans import clean, quality
from crease.plans.innings import chase_required_rate
from crease.plans.strengths import team_strengths, team_strengths_at
from crease.sources.tables import read_table


def strengths(spark, rows):
    found = team_strengths(spark.createDataFrame(rows, "match_id long, team1 string, team2 string, match_winner string"))
    return {r.team: (r.matches, r.wins, r.strength) for r in found.collect()}


def test_strengths_by_hand(spark):
    # One win: x = 1 - a / (a + b) with b = 1 / a, so x = 1 / (1 + exp(2x)).
    rows = [(1, "A", "B", "A"), (1, "A", "B", "A"), (2, "A", "A", "A"), (3, "A", "B", None), (4, "B", "C ", "C")]
    found = strengths(spark, rows)
    x = math.log(found["A"][2])
    assert set(found) == {"A", "B"} and found["A"][:2] == (1, 1) and found["B"][:2] == (1, 0)
    assert x == pytest.approx(1 / (1 + math.exp(2 * x)), abs=1e-9) and found["B"][2] == pytest.approx(1 / found["A"][2])
    assert strengths(spark, []) == {}


def test_strengths_satisfy_their_equation(spark, medium):
    found = {r.team: r for r in team_strengths_at(spark, medium).collect()}
    matches = read_table(spark, medium, "matches").select("match_id", "team1", "team2", "match_winner").distinct().collect()
    chances = dict.fromkeys(found, 0.0)
    for m in matches:
        if m.team1 != m.team2 and m.match_winner in (m.team1, m.team2):
            a, b = found[m.team1].strength, found[m.team2].strength
            chances[m.team1] += a / (a + b)
            chances[m.team2] += b / (a + b)
    for team, r in found.items():
        assert math.log(r.strength) == pytest.approx(r.wins - chances[team], abs=1e-6)
    assert np.prod([r.strength for r in found.values()]) == pytest.approx(1)
