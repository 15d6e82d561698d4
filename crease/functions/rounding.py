"""Exact rounding of ratios of whole numbers.

Published rates round the exact quotient half away from zero to two places
(201 / 200 gives 1.01). Dividing as doubles first and rounding afterwards can
land on the wrong side of a tie, so the quotient is rounded with integer
arithmetic and only the final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """round(numerator / denominator, digits), half away from zero, as a double.

    Both sides must be integral. Null when either side is null or the
    denominator is 0. The sign is applied after rounding the magnitude, so
    -0.125 gives -0.13.
    """
    scale = 10**digits
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    a = F.abs(n) * (2 * scale) + F.abs(d)
    b = F.abs(d) * 2
    # floor(a / b) with exact integer arithmetic: (a - a mod b) / b.
    quotient = ((a - a % b) / b).cast("long")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return F.when(d != 0, signed / F.lit(float(scale))).cast("double")


def overs_hundredths(balls: Column | str) -> Column:
    """Overs as decimal hundredths: round(balls / 6, 2) * 100, exactly."""
    b = _col(balls).cast("long")
    return ((b * 200 + 6) - (b * 200 + 6) % 12) / 12


def overs_from_balls(balls: Column | str) -> Column:
    """Decimal overs round(balls / 6, 2): 9 balls give 1.5, not cricket's 1.3."""
    return (overs_hundredths(balls).cast("long") / F.lit(100.0)).cast("double")


def economy_from(runs: Column | str, balls: Column | str) -> Column:
    """round(runs / overs, 2) with overs already rounded to two places.

    Five runs off one ball give 29.41 (overs 0.17). Null when overs is 0.
    """
    hundredths = overs_hundredths(balls).cast("long")
    return round_ratio(_col(runs).cast("long") * 100, hundredths)
