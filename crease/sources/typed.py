"""Typing the raw inputs with their declared schemas.

Values are kept as given (text exactly, repeats included); only the date
texts are parsed, and the delivery table's integer match_date becomes text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease import schemas
from crease.functions.dates import parse_mdy_date
from crease.sources.tables import read_table


def _conform(df: DataFrame, schema: StructType, parsed: dict[str, F.Column]) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = parsed.get(field.name, F.col(field.name))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def typed_players(raw: DataFrame) -> DataFrame:
    """Players with dob parsed from month/day/year text."""
    return _conform(raw, schemas.PLAYERS, {"dob": parse_mdy_date("dob")})


def typed_teams(raw: DataFrame) -> DataFrame:
    """Teams with the declared column types."""
    return _conform(raw, schemas.TEAMS, {})


def typed_matches(raw: DataFrame) -> DataFrame:
    """Matches with match_date parsed from month/day/year text."""
    return _conform(raw, schemas.MATCHES, {"match_date": parse_mdy_date("match_date")})


def typed_player_match(raw: DataFrame) -> DataFrame:
    """Line-ups with dob parsed from month/day/year text."""
    return _conform(raw, schemas.PLAYER_MATCH, {"dob": parse_mdy_date("dob")})


def typed_ball_by_ball(raw: DataFrame) -> DataFrame:
    """Deliveries with match_date kept as the text of its digits."""
    return _conform(raw, schemas.BALL_BY_BALL, {"match_date": F.col("match_date").cast("string")})


TYPERS = {
    "players": typed_players,
    "teams": typed_teams,
    "matches": typed_matches,
    "player_match": typed_player_match,
    "ball_by_ball": typed_ball_by_ball,
}


def read_typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, typed."""
    return TYPERS[name](read_table(spark, root, name))


def typed_players_at(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "players")


def typed_teams_at(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "teams")


def typed_matches_at(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "matches")


def typed_player_match_at(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "player_match")


def typed_ball_by_ball_at(spark: SparkSession, root: str) -> DataFrame:
    return read_typed(spark, root, "ball_by_ball")
