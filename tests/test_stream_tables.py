"""Tables that a stream keeps up to date."""

import glob

from crease.plans.quality import delivery_key_conflicts
from crease.streaming.feeds import upsert_rows


def test_an_upsert_writes_one_file_for_each_partition(spark, tmp_path):
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    for factor in (1, 2):
        changed = spark.range(0, 400 * factor, 1, 8).selectExpr("id", f"id * {factor} as v", "cast(id % 3 as int) as bucket")
        upsert_rows(spark, changed, table, ["id"], ["bucket"], staging)
        assert [len(glob.glob(f"{table}/bucket={b}/*.parquet")) for b in range(3)] == [1, 1, 1]
    assert {(r.id, r.v) for r in spark.read.parquet(table).collect()} == {(k, 2 * k) for k in range(800)}


def test_an_upsert_works_its_rows_out_once(spark, tmp_path):
    table, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    for _ in range(2):
        seen = spark.sparkContext.accumulator(0)

        def row(i, seen=seen):
            seen.add(1)
            return i, i % 3

        changed = spark.createDataFrame(spark.sparkContext.parallelize(range(60), 4).map(row), "id long, bucket int")
        upsert_rows(spark, changed, table, ["id"], ["bucket"], staging)
        assert seen.value == 60
    assert spark.read.parquet(table).count() == 60


def test_versions_that_differ_in_the_place_of_a_null_conflict(spark):
    rows = spark.sql(
        "select 1L match_id, 1 innings_no, 1 over_id, ball_id, timestamp_ntz'2020-01-01' ingested_at, runs, extras "
        "from values (1, 4, null), (1, null, 4), (1, null, 4), (2, 4, null), (2, 4, null) t(ball_id, runs, extras)"
    )
    assert [(r.ball_id, r.versions, r.copies) for r in delivery_key_conflicts(rows).collect()] == [(1, 2, 3)]
