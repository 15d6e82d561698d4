"""Parsing of the month/day/year text dates found in the raw inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month and day, four-digit year, nothing else.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_date(c: Column | str) -> Column:
    """Text such as 7/4/1985 to a date; anything else (ISO form included) is null.

    Impossible calendar dates (2/30/2000, 00/00/0000) are null too.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer such as 20080418 to a date; null when not a real date."""
    num = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.lpad(num.cast("string"), 8, "0"), "yyyyMMdd")
