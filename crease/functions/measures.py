"""Per-delivery measures.

A *valid* ball is the published definition used by the season and career
figures: any delivery with ball_id below 7, wides and no-balls included.
A *legal* ball is the cricket definition: neither a wide nor a no-ball.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal modes that do not end an innings as a wicket for the team total.
NOT_A_WICKET = ("not out", "retired hurt")

# Over ranges of the three scoring phases of a twenty-over innings.
POWERPLAY_OVERS = (1, 6)
MIDDLE_OVERS = (7, 15)
DEATH_OVERS = (16, 20)


def valid_ball(ball_id: str = "ball_id") -> Column:
    """1 when ball_id < 7, else 0 (null only for a null ball_id)."""
    return (F.col(ball_id) < 7).cast("int")


def runs_given() -> Column:
    """Runs charged to the bowler on one delivery: runs_scored + bowler_extras.

    Null when either is null, so such a row adds nothing to a sum while its
    ball still counts.
    """
    return F.col("runs_scored") + F.col("bowler_extras")


def innings_runs() -> Column:
    """Runs a delivery adds to the team total, null terms counting as 0."""
    return F.coalesce(F.col("runs_scored"), F.lit(0)) + F.coalesce(F.col("extra_runs"), F.lit(0))


def is_legal_ball(nulls_as_zero: bool = True) -> Column:
    """Neither a wide nor a no-ball.

    With ``nulls_as_zero`` a null wides or noballs counts as 0; otherwise a
    row with either null is not a legal ball.
    """
    if nulls_as_zero:
        return (F.coalesce(F.col("wides"), F.lit(0)) == 0) & (F.coalesce(F.col("noballs"), F.lit(0)) == 0)
    return F.coalesce((F.col("wides") == 0) & (F.col("noballs") == 0), F.lit(False))


def not_a_wide() -> Column:
    """A ball the striker faced: wides = 0 (a null wides is not counted)."""
    return F.coalesce(F.col("wides") == 0, F.lit(False))


def is_dismissal() -> Column:
    """A wicket for the batting side: out_type other than not out or retired hurt."""
    return F.coalesce(~F.col("out_type").isin(*NOT_A_WICKET), F.lit(False))


def bowler_conceded() -> Column:
    """Runs conceded in bowling averages: runs off the bat plus wides and no-balls."""
    return (
        F.coalesce(F.col("runs_scored"), F.lit(0))
        + F.coalesce(F.col("wides"), F.lit(0))
        + F.coalesce(F.col("noballs"), F.lit(0))
    )


def over_phase(over_id: str = "over_id") -> Column:
    """'powerplay', 'middle' or 'death' for overs 1-6, 7-15 and 16-20."""
    o = F.col(over_id)
    return (
        F.when(o.between(*POWERPLAY_OVERS), F.lit("powerplay"))
        .when(o.between(*MIDDLE_OVERS), F.lit("middle"))
        .when(o.between(*DEATH_OVERS), F.lit("death"))
    )
