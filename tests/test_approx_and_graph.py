"""Approximate and graph queries against exact or brute-force answers."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators.resolve import resolve_deliveries
from crease.plans import approx, graphs
from crease.sources.tables import read_table
from tests.compare import duckdb_result


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_batsmen_within_five_percent(spark, root):
    got = {r["season"]: r["batsmen"] for r in approx.approx_distinct_batsmen_at(spark, root).collect()}
    exact = duckdb_result(root, "select season, count(distinct striker) n from ball_by_ball where season is not null group by 1")
    for season, n in zip(exact.season, exact.n):
        if n == 0:
            assert got.get(season, 0) == 0
        else:
            assert abs(got[season] - n) <= 0.05 * n


def test_innings_quantiles_hit_allowed_positions(spark, root):
    r = resolve_deliveries(read_table(spark, root, "ball_by_ball"))
    totals = (
        r.where("innings_no = 1")
        .groupBy("match_id")
        .agg(F.sum(F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))).alias("t"), F.max("season").alias("s"))
        .where("s is not null")
        .toPandas()
    )
    got = approx.approx_innings_total_quantiles_at(spark, root).toPandas().set_index("season")
    for season, grp in totals.groupby("s"):
        vals = sorted(grp.t.tolist())
        n = len(vals)
        assert got.loc[season, "innings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ok = {vals[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n + 1}
            assert got.loc[season, col] in ok


def test_stratified_sample_sizes_and_rerun(spark, root):
    sample = approx.stratified_delivery_sample_at(spark, root)
    rows = sample.toPandas()
    assert not rows.duplicated(["match_id", "innings_no", "over_id", "ball_id"]).any()
    resolved = resolve_deliveries(read_table(spark, root, "ball_by_ball"), approx.SAMPLE_COLUMNS)
    per_season = resolved.groupBy("season").count().toPandas()
    for season, n in zip(per_season.season, per_season["count"]):
        k = (rows.season.isna() if season != season or season is None else rows.season == season).sum()
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    # Sampled rows are resolved deliveries, values unchanged.
    cols = sample.columns
    assert sample.exceptAll(resolved.select(*cols)).count() == 0
    again = approx.stratified_delivery_sample_at(spark, root)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_heavy_hitters_bounds(spark, root):
    balls = read_table(spark, root, "ball_by_ball")
    got = approx.approx_matchup_heavy_hitters(balls).toPandas()
    exact = (
        resolve_deliveries(balls).where("striker is not null and bowler is not null")
        .groupBy("striker", "bowler").count().toPandas()
    )
    n = exact["count"].sum()
    found = {(a, b): c for a, b, c in zip(got.striker, got.bowler, got.deliveries)}
    truth = {(a, b): c for a, b, c in zip(exact.striker, exact.bowler, exact["count"])}
    for pair, c in truth.items():
        if c >= 0.001 * n:
            assert pair in found
    for pair, est in found.items():
        assert truth[pair] >= 0.0005 * n
        assert abs(est - truth[pair]) <= 0.0005 * n


def _power_iteration(edges, damping=0.85):
    ids = sorted(set(edges.src) | set(edges.dst))
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, d, w in zip(edges.src, edges.dst, edges.weight):
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = (1 - damping) / n + damping * (m @ r + dangling / n)
    return dict(zip(ids, r))


def test_pagerank_matches_dense_power_iteration(spark, root):
    r = resolve_deliveries(read_table(spark, root, "ball_by_ball"))
    edges = (
        r.where("bowler_wicket = 1 and player_out is not null and bowler is not null")
        .groupBy(F.col("player_out").alias("src"), F.col("bowler").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .toPandas()
    )
    expected = _power_iteration(edges)
    got = {r["player_id"]: r["rank"] for r in graphs.dismissal_pagerank_at(spark, root).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_teammate_components_match_union_find(spark, root):
    pm = read_table(spark, root, "player_match").select("player_id", "match_id", "player_team").toPandas()
    parent = {p: p for p in pm.player_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in pm.dropna(subset=["player_team"]).groupby(["match_id", "player_team"]):
        ids = grp.player_id.tolist()
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = {}
    for p in parent:
        root_id = find(p)
        smallest[root_id] = min(smallest.get(root_id, p), p)
    expected = {p: smallest[find(p)] for p in parent}
    got = {r["player_id"]: r["component_id"] for r in graphs.teammate_components_at(spark, root).collect()}
    assert got == expected


def test_elo_matches_a_plain_replay(spark, root):
    from crease.functions.dates import parse_mdy_date
    from crease.plans import ratings

    m = (
        read_table(spark, root, "matches").distinct()
        .select(parse_mdy_date("match_date").alias("day"), "match_id", "team1", "team2", "match_winner")
        .where("day is not null and match_winner is not null")
        .orderBy("day", "match_id")
        .toPandas()
    )
    rating, played = {}, {}
    for t1, t2, w in zip(m.team1, m.team2, m.match_winner):
        ra, rb = rating.get(t1, 1500.0), rating.get(t2, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        d = 20 * ((1.0 if w == t1 else 0.0) - ea)
        rating[t1] = ra + d
        rating[t2] = rating.get(t2, 1500.0) - d
        played[t1] = played.get(t1, 0) + 1
        played[t2] = played.get(t2, 0) + 1
    got = {r["team"]: (r["rating"], r["matches"]) for r in ratings.team_elo_ratings_at(spark, root).collect()}
    assert set(got) == set(rating)
    for t in rating:
        assert abs(got[t][0] - rating[t]) < 1e-9 and got[t][1] == played[t]


def test_elo_replay_over_several_partitions(spark, root):
    from crease.functions.dates import parse_mdy_date
    from crease.operators.replay import replay_in_order
    from crease.plans import ratings

    one = {r["team"]: r["rating"] for r in ratings.team_elo_ratings_at(spark, root).collect()}
    events = (
        read_table(spark, root, "matches").distinct()
        .select(parse_mdy_date("match_date").alias("day"), "match_id", "team1", "team2",
                (F.col("match_winner") == F.col("team1")).cast("int").alias("s1"), "match_winner")
        .where("day is not null and match_winner is not null")
        .drop("match_winner")
    )
    # Tiny steps: the state must carry correctly from partition to partition.
    out = replay_in_order(
        events, ["day", "match_id"], ratings.elo_step, "team string, rating double, matches bigint",
        lambda s: [(k, float(v[0]), int(v[1])) for k, v in s.items()], rows_per_step=37,
    )
    many = {r["team"]: r["rating"] for r in out.collect()}
    assert set(one) == set(many)
    for t in one:
        assert abs(one[t] - many[t]) < 1e-9


def test_quarantine_split_is_the_input(spark, root):
    from crease.plans.quality import DELIVERY_RULES, quarantine_deliveries

    balls = read_table(spark, root, "ball_by_ball")
    players = read_table(spark, root, "players")
    passed, quarantined = quarantine_deliveries(balls, players)
    back = passed.unionByName(quarantined.drop("failed_rules"))
    assert back.exceptAll(balls).count() == 0 and balls.exceptAll(back).count() == 0
    # Each quarantined row names exactly the rules it breaks (checked in pandas).
    known = set(players.toPandas().player_id)
    q = quarantined.toPandas()
    for rec in q.itertuples(index=False):
        rules = []
        if rec.striker != rec.striker or rec.striker is None:
            rules.append("null_striker")
        if rec.bowler != rec.bowler or rec.bowler is None:
            rules.append("null_bowler")
        if rec.striker == rec.striker and rec.striker is not None and rec.striker not in known:
            rules.append("unknown_striker")
        if rec.bowler == rec.bowler and rec.bowler is not None and rec.bowler not in known:
            rules.append("unknown_bowler")
        if rec.season != rec.season or rec.season is None:
            rules.append("null_season")
        if rec.runs_scored != rec.runs_scored or rec.runs_scored is None:
            rules.append("null_runs")
        elif not 0 <= rec.runs_scored <= 6:
            rules.append("runs_out_of_range")
        if not (1 <= rec.ball_id <= 10 and 1 <= rec.over_id <= 20):
            rules.append("ball_out_of_range")
        assert sorted(rules) == sorted(rec.failed_rules) and rules
    counts = {r["rule"]: r["failed_rows"] for r in quality_counts(spark, root).collect()}
    assert list(counts) == list(DELIVERY_RULES)
    exploded = q.explode("failed_rules").failed_rules.value_counts().to_dict()
    assert {k: v for k, v in counts.items() if v} == exploded


def quality_counts(spark, root):
    from crease.plans.quality import validate_deliveries_at

    return validate_deliveries_at(spark, root)


def test_written_quarantine_matches_rule_counts(spark, root):
    import tempfile

    from crease.plans.quality import read_checked, validate_deliveries, write_quarantine

    balls = read_table(spark, root, "ball_by_ball")
    players = read_table(spark, root, "players")
    folder = tempfile.mkdtemp(prefix="crease-quarantine-")
    counts = write_quarantine(balls, players, folder)
    assert [tuple(r) for r in counts.collect()] == [tuple(r) for r in validate_deliveries(balls, players).collect()]
    back = read_checked(balls, folder, passed=True).unionByName(read_checked(balls, folder, passed=False).drop("failed_rules"))
    assert back.exceptAll(balls).count() == 0 and balls.exceptAll(back).count() == 0


def test_deliveries_are_read_once_besides_the_search_for_unknown_ids(spark, root):
    from crease.plans.quality import tag_deliveries

    tagged = tag_deliveries(read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players"))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [match_id") == 1
    assert "SortMergeJoin" not in plan
