"""The chunked sequence and ranking operators agree with plain single-pass versions."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from crease.operators.resolve import latest_per_key, resolve_deliveries
from crease.operators.sequence import count_changes, prefix_sums, trailing_mean

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Rows: (key, chunk, order, value); keys and chunks are few so chunks hold several rows.
rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 4), st.integers(0, 10_000), st.integers(-5, 50)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k long, c long, o long, v long")


@SETTINGS
@given(rows=rows_strategy)
def test_prefix_sums(spark, rows):
    got = prefix_sums(_frame(spark, rows), ["k"], "c", ["o"], {"s": F.col("v"), "n": F.lit(1).cast("long")}).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "c", "o", "v"]).sort_values(["k", "c", "o"])
    pdf["s"] = pdf.groupby("k").v.cumsum()
    pdf["n"] = pdf.groupby("k").cumcount() + 1
    merged = got.merge(pdf, on=["k", "c", "o", "v"], suffixes=("", "_e"))
    assert len(merged) == len(rows)
    assert (merged.s == merged.s_e).all() and (merged.n == merged.n_e).all()


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 6))
def test_trailing_mean(spark, rows, width):
    got = trailing_mean(_frame(spark, rows), ["k"], "c", ["o"], "v", width, "m").toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "c", "o", "v"]).sort_values(["k", "c", "o"])
    pdf["m_e"] = pdf.groupby("k").v.transform(lambda s: s.rolling(width, min_periods=1).mean())
    merged = got.merge(pdf, on=["k", "c", "o", "v"])
    assert len(merged) == len(rows)
    assert ((merged.m - merged.m_e).abs() < 1e-9).all()


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 500), st.sampled_from("ABC")),
                     min_size=1, max_size=50, unique_by=lambda r: (r[0], r[1], r[2])))
def test_count_changes(spark, rows):
    df = spark.createDataFrame(rows, "k long, c long, o long, t string")
    got = count_changes(df, ["k"], ["c"], ["o"], "t").toPandas().set_index("k")
    pdf = pd.DataFrame(rows, columns=["k", "c", "o", "t"]).sort_values(["k", "c", "o"])
    for k, grp in pdf.groupby("k"):
        seq = grp.t.tolist()
        assert got.loc[k, "rows"] == len(seq)
        assert got.loc[k, "changes"] == sum(1 for a, b in zip(seq, seq[1:]) if a != b)
        assert got.loc[k, "first_value"] == seq[0] and got.loc[k, "last_value"] == seq[-1]


def test_latest_per_key_prefers_latest_then_largest(spark):
    # Made-up versions of two keys: a correction arriving later, and a tie at the same instant.
    rows = [(1, 10, 5), (1, 20, 7), (1, 20, 3), (2, 5, 1), (2, 5, 1)]
    df = spark.createDataFrame(rows, "k long, ingested_at long, v long")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"]).collect())
    assert got == [(1, 20, 7), (2, 5, 1)]


def test_resolution_fills_all_shuffle_partitions(spark):
    # Made-up deliveries: few, so that merging small partitions would leave a single one.
    balls = spark.range(400).selectExpr("id as match_id", "1 innings_no", "1 over_id", "1 ball_id", "id as ingested_at", "4 runs_scored")
    assert resolve_deliveries(balls).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
