"""Plan shape: what Spark will run for each batch analysis.

No Cartesian products and no Python evaluation in the batch analyses; no
window without a partition except over a bounded top-k; scans read only the
columns an analysis uses; and building a plain analysis runs no Spark job.
"""

import importlib
import re

import pytest

from crease.plans import batting, careers, innings

MODULES = ["batting", "bowling", "results", "deliveries", "innings", "careers", "teams", "quality", "form", "approx"]
# Windows without a partition that run over at most k rows (after a top-k limit).
BOUNDED_GLOBAL_WINDOWS = {"lowest_economy", "highest_individual_innings", "death_over_economy_leaders"}


def _analyses():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"crease.plans.{m}")
        for name in dir(mod):
            if name.endswith("_at") and not name.startswith("_"):
                out.append((m, name[:-3]))
    return out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", _analyses())
def test_plan_has_no_cartesian_product_or_python(spark, small, module, name):
    df = getattr(importlib.import_module(f"crease.plans.{module}"), f"{name}_at")(spark, small)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name not in BOUNDED_GLOBAL_WINDOWS:
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", df._jdf.queryExecution().optimizedPlan().toString()):
            assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), (name, spec)


def test_scans_read_only_needed_columns(spark, small):
    df = careers.boundary_counts_at(spark, small)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"^ReadSchema: struct<(.*)>$", text, re.M)
    delivery_scan = [s for s in schemas if "ball_id" in s][0]
    assert set(c.split(":")[0] for c in delivery_scan.split(",")) == {
        "match_id", "over_id", "ball_id", "innings_no", "runs_scored", "striker", "ingested_at"
    }


def test_resolution_and_innings_totals_share_one_shuffle(spark, small):
    plan = _plan(innings.team_innings_totals_at(spark, small))
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("analysis", [innings.chase_required_rate_at, batting.season_run_growth_at, batting.season_run_growth_pct_at])
def test_deliveries_are_read_once(spark, small, analysis):
    assert _plan(analysis(spark, small)).count("ball_by_ball.parquet") == 1


def test_age_bands_do_not_send_all_line_ups_to_every_task(spark, tmp_path):
    balls = spark.createDataFrame(
        [(1, 1, 1, 1, "2020-01-01", 7, 4, 0)],
        "match_id long, innings_no int, over_id int, ball_id int, ingested_at string, striker long, runs_scored int, wides int",
    )
    lineups = spark.createDataFrame([(1, 7, 23)], "match_id long, player_id long, age_as_on_match int")
    # Spark knows the size of files, and would take this one for small.
    lineups.write.parquet(f"{tmp_path}/player_match.parquet")
    bands = careers.age_band_batting(balls, spark.read.parquet(f"{tmp_path}/player_match.parquet"))
    assert "Broadcast" not in _plan(bands)
    assert [tuple(r) for r in bands.collect()] == [(20, 4, 1, 400.0)]


def test_building_an_analysis_runs_no_job(spark, small):
    sc = spark.sparkContext
    # Read the inputs first (schema discovery may list files).
    balls = spark.read.parquet(f"{small}/ball_by_ball.parquet")
    players = spark.read.parquet(f"{small}/players.parquet")
    sc.setJobGroup("crease-build", "plan building only")
    try:
        batting.season_run_growth(balls, players)
        batting.strike_rate_leaders(balls, players)
        careers.batting_averages(balls, players)
        innings.partnerships(balls)
        jobs = sc.statusTracker().getJobIdsForGroup("crease-build")
    finally:
        sc.setJobGroup("", "")
    assert jobs == []
