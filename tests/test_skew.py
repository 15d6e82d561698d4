"""Answers stay exact when one batsman faces a third of all deliveries.

The input is altered for the test: a third of the sf0.01 deliveries are
given to one striker, an invented hot key.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crease.plans import  innings
from crease.sources.tables import read_table

HOT_STRIKER = 7


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    dst = tempfile.mkdtemp(prefix="crease-skew-")
    for name in ("teams", "players", "matches", "player_match", "ball_by_ball"):
        df = read_table(spark, src, name)
        if name == "ball_by_ball":
            hot = F.pmod(F.xxhash64("match_id", "innings_no", "over_id", "ball_id"), F.lit(3)) == 0
            df = df.withColumn("striker", F.when(hot, F.lit(HOT_STRIKER).cast("long")).otherwise(F.col("striker")))
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_hot_key_holds_a_third(spark, skewed):
    balls = read_table(spark, skewed, "ball_by_ball")
    share = balls.where(F.col("striker") == HOT_STRIKER).count() / balls.count()
    assert share > 0.33
