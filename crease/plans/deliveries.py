"""Per-delivery derived measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.functions.measures import runs_given, valid_ball
from crease.sources.tables import read_table


def delivery_measures(balls: DataFrame) -> DataFrame:
    """Each delivery with its valid-ball flag and runs charged to the bowler.

    One row per input row, repeats kept; a narrow projection that stays in
    one code-generated stage with the scan.
    """
    return balls.select(
        "match_id",
        "innings_no",
        "over_id",
        "ball_id",
        "season",
        "striker",
        "bowler",
        valid_ball().alias("valid_ball"),
        runs_given().alias("runs_given"),
    )


def delivery_measures_at(spark: SparkSession, root: str) -> DataFrame:
    return delivery_measures(read_table(spark, root, "ball_by_ball"))
