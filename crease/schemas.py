"""Declared schemas of the five inputs.

Raw files carry text dates; the typed forms parse them. Every field is
nullable, as the feed guarantees nothing beyond a few keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "date": DateType(),
        "timestamp": TimestampNTZType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


TEAMS = _schema("team_id bigint, team_name string")

PLAYERS_RAW = _schema(
    "player_id bigint, player_name string, dob string, batting_hand string, "
    "bowling_skill string, country_name string"
)
PLAYERS = _schema(
    "player_id bigint, player_name string, dob date, batting_hand string, "
    "bowling_skill string, country_name string"
)

_MATCH_COLUMNS = (
    "match_id bigint, team1 string, team2 string, match_date {date}, season_year int, "
    "venue_name string, city_name string, country_name string, toss_winner string, "
    "match_winner string, toss_name string, win_type string, outcome_type string, "
    "manofmach string, win_margin int, country_id bigint"
)
MATCHES_RAW = _schema(_MATCH_COLUMNS.format(date="string"))
MATCHES = _schema(_MATCH_COLUMNS.format(date="date"))

_PLAYER_MATCH_COLUMNS = (
    "playermatch_key bigint, match_id bigint, player_id bigint, player_name string, "
    "dob {date}, batting_hand string, bowling_skill string, country_name string, "
    "role_desc string, player_team string, opposite_team string, season_year int, "
    "is_manofthematch int, age_as_on_match int, isplayers_team_won int, "
    "player_captain string, opposite_captain string, player_keeper string, opposite_keeper string"
)
PLAYER_MATCH_RAW = _schema(_PLAYER_MATCH_COLUMNS.format(date="string"))
PLAYER_MATCH = _schema(_PLAYER_MATCH_COLUMNS.format(date="date"))

_BALL_COLUMNS = (
    "match_id bigint, over_id int, ball_id int, innings_no int, team_batting bigint, "
    "team_bowling bigint, striker_batting_position int, extra_type string, runs_scored int, "
    "extra_runs int, wides int, legbyes int, byes int, noballs int, penalty int, "
    "bowler_extras int, out_type string, caught int, bowled int, run_out int, lbw int, "
    "retired_hurt int, stumped int, caught_and_bowled int, hit_wicket int, "
    "obstructingfeild int, bowler_wicket int, match_date {date}, season int, striker bigint, "
    "non_striker bigint, bowler bigint, player_out bigint, fielders bigint, ingested_at timestamp"
)
BALL_BY_BALL_RAW = _schema(_BALL_COLUMNS.format(date="int"))
# The typed delivery table keeps match_date as text: its source format varies.
BALL_BY_BALL = _schema(_BALL_COLUMNS.format(date="string"))

RAW = {
    "teams": TEAMS,
    "players": PLAYERS_RAW,
    "matches": MATCHES_RAW,
    "player_match": PLAYER_MATCH_RAW,
    "ball_by_ball": BALL_BY_BALL_RAW,
}
TYPED = {
    "teams": TEAMS,
    "players": PLAYERS,
    "matches": MATCHES,
    "player_match": PLAYER_MATCH,
    "ball_by_ball": BALL_BY_BALL,
}
TABLE_NAMES = ("players", "teams", "matches", "player_match", "ball_by_ball")
