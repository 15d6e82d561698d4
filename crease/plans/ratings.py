"""Elo ratings of teams from all results, replayed in date order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.dates import parse_mdy_date
from crease.operators.replay import replay_in_order
from crease.operators.resolve import distinct_copies
from crease.sources.tables import read_table

# Elo parameters: starting rating, update factor and logistic scale.
START_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0


def elo_step(state: dict, batch: pd.DataFrame) -> dict:
    """Apply a batch of matches, in order, to {team: [rating, matches]}."""
    for t1, t2, s1 in zip(batch["team1"], batch["team2"], batch["s1"]):
        r1 = state.setdefault(t1, [START_RATING, 0])
        r2 = state.setdefault(t2, [START_RATING, 0])
        expected = 1.0 / (1.0 + 10.0 ** ((r2[0] - r1[0]) / SCALE))
        delta = K_FACTOR * (float(s1) - expected)
        r1[0] += delta
        r2[0] -= delta
        r1[1] += 1
        if t2 != t1:
            r2[1] += 1
    return state


def team_elo_ratings(matches: DataFrame) -> DataFrame:
    """Each team's Elo rating after every decided, dated match, in (date, match) order.

    Matches without a winner or a valid month/day/year date are skipped.
    """
    m = distinct_copies(matches.select("match_id", "match_date", "team1", "team2", "match_winner"))
    events = m.select(
        parse_mdy_date("match_date").alias("day"),
        "match_id",
        "team1",
        "team2",
        (F.col("match_winner") == F.col("team1")).cast("int").alias("s1"),
        "match_winner",
    ).where(F.col("day").isNotNull() & F.col("match_winner").isNotNull()).drop("match_winner")
    return replay_in_order(
        events,
        ["day", "match_id"],
        elo_step,
        "team string, rating double, matches bigint",
        lambda state: [(team, float(v[0]), int(v[1])) for team, v in state.items()],
    )


def team_elo_ratings_at(spark: SparkSession, root: str) -> DataFrame:
    return team_elo_ratings(read_table(spark, root, "matches"))
