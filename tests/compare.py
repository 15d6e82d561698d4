"""Helpers that compare a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("teams", "players", "matches", "player_match", "ball_by_ball")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
        e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
        assert g == e
    else:
        g, e = rows(got, cols), rows(expected, cols)
        assert len(g) == len(e), (len(g), len(e))
        for a, b in zip(g, e):
            assert a == b, (a, b)
