"""Attaching player names to per-player figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_players(totals: DataFrame, players: DataFrame, name_as: str, how: str = "inner") -> DataFrame:
    """Join ``players.player_name`` onto ``totals.player_id`` as ``name_as``.

    Inner by default, so null and unknown ids drop out; namesakes stay apart
    because the join is on the id. Figures are aggregated before this join, so
    it joins one row per player rather than one per delivery.
    """
    names = players.select("player_id", F.col("player_name").alias(name_as))
    return totals.join(names, "player_id", how)
