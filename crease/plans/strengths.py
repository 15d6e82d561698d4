"""Team strengths judged from all results at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.resolve import distinct_copies
from crease.sources.tables import read_table


def team_strengths(matches: DataFrame) -> DataFrame:
    """Strength of each team: one of strength a beats one of strength b with chance a / (a + b).

    The natural logarithm of a team's strength equals its wins minus the sum of
    its chances over its matches. This has one solution, in which an average
    team has about 1 and a team with few matches stays near 1. Only matches
    that one of two different sides won count.

    Results are first added up per pair of teams. Newton's method then takes a
    few steps on these totals, whose number depends on the teams alone, not on
    the matches.
    """
    won = F.col("match_winner") == F.col("team1")
    decided = distinct_copies(matches.select("match_id", "team1", "team2", "match_winner")).where(
        (F.col("team1") != F.col("team2")) & F.col("match_winner").isin(F.col("team1"), F.col("team2"))
    )
    met = decided.select(
        F.least("team1", "team2").alias("a"), F.greatest("team1", "team2").alias("b"), (won == (F.col("team1") < F.col("team2"))).alias("a_won")
    )
    pairs = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.count_if("a_won").alias("wins")).collect()

    teams = sorted({t for p in pairs for t in (p.a, p.b)})
    place = {t: k for k, t in enumerate(teams)}
    played, wins = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for p in pairs:
        played[place[p.a], place[p.b]] = played[place[p.b], place[p.a]] = p.n
        wins[place[p.a]] += p.wins
        wins[place[p.b]] += p.n - p.wins
    logs = _log_strengths(played, wins)
    rows = [(t, int(played[k].sum()), int(wins[k]), float(np.exp(logs[k]))) for k, t in enumerate(teams)]
    return matches.sparkSession.createDataFrame(rows, "team string, matches bigint, wins bigint, strength double")


def _log_strengths(played: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Newton's method with halved steps where a whole one would lead away from the maximum of the likelihood."""

    def likelihood(x: np.ndarray) -> float:
        return float(wins @ x - (played * np.logaddexp(x[:, None], x)).sum() / 2 - x @ x / 2)

    logs = np.zeros(len(wins))
    while True:
        chances = 1 / (1 + np.exp(logs - logs[:, None]))
        slope = wins - (played * chances).sum(axis=1) - logs
        if np.abs(slope).max(initial=0) < 1e-9 * max(1.0, wins.max(initial=0)):
            return logs
        spread = played * chances * (1 - chances)
        step = np.linalg.solve(np.diag(1 + spread.sum(axis=1)) - spread, slope)
        while likelihood(logs + step) < likelihood(logs) - 1e-9 * abs(likelihood(logs)):
            step /= 2
        logs = logs + step


def team_strengths_at(spark: SparkSession, root: str) -> DataFrame:
    return team_strengths(read_table(spark, root, "matches"))
