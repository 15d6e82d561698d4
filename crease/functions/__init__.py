"""Column expressions shared by every analysis (all JVM-side built-ins)."""

from crease.functions.dates import parse_mdy_date
from crease.functions.measures import (
    innings_runs,
    is_dismissal,
    is_legal_ball,
    over_phase,
    runs_given,
    valid_ball,
)
from crease.functions.rounding import overs_from_balls, round_ratio, economy_from

__all__ = [
    "economy_from",
    "innings_runs",
    "is_dismissal",
    "is_legal_ball",
    "over_phase",
    "overs_from_balls",
    "parse_mdy_date",
    "round_ratio",
    "runs_given",
    "valid_ball",
]
