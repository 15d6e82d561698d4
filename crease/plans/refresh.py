"""The daily refresh: recompute the ten published answers and replace them.

Deliveries are scanned once per refresh: batting and bowling totals per
season and player come out of one aggregate, checkpointed to the session's
checkpoint folder (which also cuts their lineage), and every season and
career answer is derived from them. Per-season answers are one
table each, partitioned by season, so a season read prunes to its folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import batting, bowling, results
from crease.schemas import TABLE_NAMES
from crease.session import checkpoint_root
from crease.sources.staging import read_source, read_staged, stage_dataset
from crease.sources.tables import read_table
from crease.sources.typed import TYPERS
from crease.sources.workspace import new_folder, scratch_copy


@dataclass(frozen=True)
class Published:
    """How one answer is published: its columns, order and whether per season."""

    columns: tuple[str, ...]
    # Sort keys; a leading "-" means descending. Nulls sort last either way.
    order: tuple[str, ...]
    per_season: bool = False

    def sort_columns(self) -> list[Column]:
        return [F.col(k[1:]).desc_nulls_last() if k.startswith("-") else F.col(k).asc_nulls_last() for k in self.order]


PUBLISHED: dict[str, Published] = {
    "most_winning_team": Published(("most_winning_team",), ()),
    "season_batting": Published(
        ("season", "player_id", "batsman", "runs", "balls"),
        ("season", "-runs", "player_id"),
        per_season=True,
    ),
    "season_run_growth": Published(
        tuple(batting.GROWTH_COLUMNS),
        ("season", "-average_runs", "player_id"),
        per_season=True,
    ),
    "season_wickets": Published(
        ("season", "player_id", "bowler", "wickets"),
        ("season", "-wickets", "player_id"),
        per_season=True,
    ),
    "season_economy": Published(
        ("season", "player_id", "bowler", "runs_given", "overs", "economy"),
        ("season", "-economy", "player_id"),
        per_season=True,
    ),
    "player_teams": Published(
        ("player_name", "teams", "team_count"),
        ("-team_count", "player_name"),
    ),
    "strike_rate_leaders": Published(
        ("player_id", "batsman", "runs", "balls", "strike_rate"),
        ("-strike_rate", "player_id"),
    ),
    "economy_ranking": Published(
        ("player_id", "bowler", "runs_given", "overs", "economy", "economy_rank"),
        ("-economy", "player_id"),
    ),
    "toss_win_chance": Published(("winning_chance_for_toss_win",), ()),
    "home_away_win_share": Published(("team_id", "team_name", "home_win", "away_win"), ("team_id",)),
}
COLUMN_TYPES = {
    "season": "int", "next_season": "int", "player_id": "bigint", "batsman": "string", "bowler": "string",
    "runs": "bigint", "balls": "bigint", "next_runs": "bigint", "average_runs": "double", "growth_ratio": "double",
    "wickets": "bigint", "runs_given": "bigint", "overs": "double", "economy": "double", "economy_rank": "int",
    "player_name": "string", "teams": "array<string>", "team_count": "int", "strike_rate": "double",
    "most_winning_team": "string", "winning_chance_for_toss_win": "double",
    "team_id": "bigint", "team_name": "string", "home_win": "double", "away_win": "double",
}
#: Answers that are computed from deliveries.
FROM_DELIVERIES = {"season_batting", "season_run_growth", "season_wickets", "season_economy", "strike_rate_leaders", "economy_ranking"}
TOTALS = "role string, season int, player_id bigint, runs bigint, wickets bigint, runs_given bigint, balls bigint"
PER_SEASON = tuple(n for n, p in PUBLISHED.items() if p.per_season)
# Published tables written at the same time.
PUBLISH_THREADS = 4


def read_inputs(spark: SparkSession, src_root: str, source_format: str = "parquet") -> dict[str, DataFrame]:
    """The five inputs, typed with their declared schemas."""
    names = ("players", "teams", "matches", "player_match", "ball_by_ball")
    return {n: TYPERS[n](read_source(spark, src_root, n, source_format)) for n in names}


def player_season_totals(balls: DataFrame, *keys: str) -> DataFrame:
    """Batting and bowling totals per (role, season, player) and further ``keys`` from one scan.

    Each delivery becomes a batting row for its striker and a bowling row
    for its bowler; one partial-then-final aggregate computes both sets of
    totals with a single shuffle.
    """
    both = balls.select(
        "season",
        *keys,
        F.explode(
            F.array(
                F.struct(
                    F.lit("bat").alias("role"), F.col("striker").alias("player_id"),
                    F.col("runs_scored").alias("runs"), F.lit(None).cast("int").alias("wicket"),
                    F.lit(None).cast("int").alias("given"),
                ),
                F.struct(
                    F.lit("bowl").alias("role"), F.col("bowler").alias("player_id"),
                    F.lit(None).cast("int").alias("runs"), F.col("bowler_wicket").alias("wicket"),
                    (F.col("runs_scored") + F.col("bowler_extras")).alias("given"),
                ),
            )
        ).alias("r"),
        (F.col("ball_id") < 7).alias("valid"),
    )
    return both.groupBy("r.role", "season", "r.player_id", *keys).agg(
        F.sum("r.runs").alias("runs"),
        F.sum("r.wicket").alias("wickets"),
        F.sum("r.given").alias("runs_given"),
        F.count_if("valid").alias("balls"),
    )


def compute_answers(
    inputs: dict[str, DataFrame], names: tuple[str, ...] = tuple(PUBLISHED), totals: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Published answers by name as lazy DataFrames; nothing is computed for answers that are not asked for.

    ``totals`` are those of ``player_season_totals``, by default over the
    input's deliveries; they are checkpointed, since several answers share them.
    """
    players = inputs["players"]
    if totals is None and set(names) & FROM_DELIVERIES:
        totals = player_season_totals(inputs["ball_by_ball"]).checkpoint(eager=True)
    if totals is None:
        totals = inputs["players"].sparkSession.createDataFrame([], TOTALS)
    bat = totals.where(F.col("role") == "bat").select("season", "player_id", "runs", "balls")
    bowl = totals.where(F.col("role") == "bowl").select("season", "player_id", "wickets", "runs_given", "balls")
    ways = {
        "most_winning_team": lambda: results.most_winning_team(inputs["matches"]),
        "season_batting": lambda: batting.season_batting(None, players, totals=bat),
        "season_run_growth": lambda: batting.season_run_growth(None, players, totals=bat),
        "season_wickets": lambda: bowling.season_wickets(None, players, totals=bowl),
        "season_economy": lambda: bowling.season_economy(None, players, totals=bowl),
        "player_teams": lambda: results.player_teams(inputs["player_match"]),
        "strike_rate_leaders": lambda: batting.strike_rate_leaders(None, players, totals=bat),
        "economy_ranking": lambda: bowling.economy_ranking(None, players, totals=bowl),
        "toss_win_chance": lambda: results.toss_win_chance(inputs["matches"]),
        "home_away_win_share": lambda: results.home_away_win_share(inputs["matches"], inputs["teams"]),
    }
    return {name: ways[name]() for name in names}


def publish_table(df: DataFrame, target: str, name: str) -> int:
    """Replace published table ``name`` under ``target``; returns rows written.

    A whole-table overwrite, so seasons no longer in the answer disappear.
    Rows are counted from the written files' footers.
    """
    spec = PUBLISHED[name]
    writer = df.select(*spec.columns).write.mode("overwrite")
    if spec.per_season:
        writer = writer.partitionBy("season")
    writer.parquet(f"{target.rstrip('/')}/{name}")
    return read_published(df.sparkSession, target, name).count()


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Published table ``name``, read with its declared types, so that an empty one can be read too."""
    schema = ", ".join(f"{c} {COLUMN_TYPES[c]}" for c in PUBLISHED[name].columns)
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{name}").select(*PUBLISHED[name].columns)


def replace_season(df: DataFrame, target: str, name: str, season: int) -> int:
    """Replace one season of a per-season table, leaving the other seasons as they are.

    If the new answer has no rows for the season, the old ones go: the other
    seasons are written again, as a dynamic overwrite cannot empty a partition.
    """
    one = df.where(F.col("season") == season).select(*PUBLISHED[name].columns)
    path = f"{target.rstrip('/')}/{name}"
    if one.isEmpty():
        others = read_published(df.sparkSession, target, name).where(F.col("season") != season)
        with scratch_copy(others, ["season"]) as kept:
            kept.write.mode("overwrite").partitionBy("season").parquet(path)
    else:
        one.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(path)
    return read_published(df.sparkSession, target, name).where(F.col("season") == season).count()


def full_refresh(spark: SparkSession, src_root: str, target: str, source_format: str = "parquet") -> DataFrame:
    """Read all inputs, recompute the ten answers and overwrite them under ``target``.

    Returns (table_name, row_count). Running it twice on the same inputs
    gives the same tables.
    """
    checkpoint_root(spark)
    answers = compute_answers(read_inputs(spark, src_root, source_format))
    # The ten writes are independent jobs; running a few at once keeps the
    # cluster busy while small tables finish.
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        futures = {name: pool.submit(publish_table, df, target, name) for name, df in answers.items()}
        counts = [(name, futures[name].result()) for name in answers]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_by_season(spark: SparkSession, src_root: str, target: str) -> DataFrame:
    """Write the four per-season answers as season-partitioned tables.

    Returns one row per (table_name, season) written, with its row count.
    """
    checkpoint_root(spark)
    answers = compute_answers(read_inputs(spark, src_root), PER_SEASON)
    out = None
    for name in PER_SEASON:
        publish_table(answers[name], target, name)
        counts = (
            read_published(spark, target, name)
            .groupBy("season")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col("season").cast("int"), "row_count")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def read_result_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A published answer read back whole, in its published order."""
    spec = PUBLISHED[name]
    df = read_published(spark, target, name)
    return df.orderBy(*spec.sort_columns()) if spec.order else df


def read_season_report(spark: SparkSession, target: str, name: str, season: int = 2017) -> DataFrame:
    """One season of a per-season answer; for growth, the pair ending in ``season``.

    The season filter is on the partition column, so only that folder is read.
    """
    spec = PUBLISHED[name]
    wanted = season - 1 if name == "season_run_growth" else season
    df = read_published(spark, target, name).where(F.col("season") == wanted)
    return df.select(*spec.columns).orderBy(*spec.sort_columns())


def publish_results_jdbc(
    spark: SparkSession,
    src_root: str,
    url: str,
    properties: dict[str, str],
    max_connections: int = 4,
    source_format: str = "parquet",
    names: tuple[str, ...] = tuple(PUBLISHED),
) -> DataFrame:
    """Replace published answers (by default all ten) in a relational database, one table each.

    Arrays are written as JSON text. Writers use at most ``max_connections``
    connections at once. Returns (table_name, row_count) as read back.
    """
    checkpoint_root(spark)
    answers = compute_answers(read_inputs(spark, src_root, source_format), names)
    return spark.createDataFrame(_write_jdbc(answers, url, properties, max_connections), "table_name string, row_count bigint")


def _write_jdbc(answers: dict[str, DataFrame], url: str, properties: dict[str, str], max_connections: int) -> list[tuple[str, int]]:
    """Overwrite a database table with each answer; the tables' names and their rows as read back."""
    counts = []
    for name, df in answers.items():
        spec = PUBLISHED[name]
        cols = [F.to_json(c).alias(c) if c == "teams" else F.col(c) for c in spec.columns]
        (
            df.select(*cols)
            .write.option("numPartitions", str(max_connections))
            .jdbc(url, name, mode="overwrite", properties=properties)
        )
        counts.append((name, df.sparkSession.read.jdbc(url, name, properties=properties).count()))
    return counts


def refresh_database(
    spark: SparkSession, csv_root: str, landing: str, url: str, properties: dict[str, str], max_connections: int = 4
) -> DataFrame:
    """The daily job from raw CSV files to the database.

    The five files in ``csv_root`` replace the landing store as a whole. The
    ten answers are then computed from the landing store alone, and each
    replaces one database table. Returns (stage, table_name, row_count): what
    was landed and what was published. A second run on the same files gives the
    same tables.
    """
    checkpoint_root(spark)
    landed = [("landed", *r) for r in stage_dataset(spark, csv_root, landing, "csv").collect()]
    answers = compute_answers({name: read_staged(spark, landing, name) for name in TABLE_NAMES})
    published = [("published", *r) for r in _write_jdbc(answers, url, properties, max_connections)]
    return spark.createDataFrame(landed + published, "stage string, table_name string, row_count bigint")


def changed_answers(balls: DataFrame, players: DataFrame, cutoff: str = "2023-05-01 00:00:00") -> DataFrame:
    """What deliveries that arrived from ``cutoff`` on changed in the per-season answers.

    Returns for each answer and season the number of rows ``added``, ``changed``
    (in any value) and ``unchanged`` since then. Both states come from one scan:
    deliveries are totalled apart by whether they had arrived.
    """
    checkpoint_root(balls.sparkSession)
    known = F.coalesce(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    totals = player_season_totals(balls.withColumn("known", known), "known").checkpoint()
    sums = [F.sum(c).alias(c) for c in ("runs", "wickets", "runs_given", "balls")]
    after = totals.groupBy("role", "season", "player_id").agg(*sums)
    states = [compute_answers({"players": players}, PER_SEASON, t) for t in (totals.where("known").drop("known"), after)]
    parts = []
    for name in PER_SEASON:
        keys = ("season", "player_id")
        old, new = (state[name].select(*keys, F.struct(*(c for c in PUBLISHED[name].columns if c not in keys)).alias(v)) for state, v in zip(states, ("old", "new")))
        both = new.join(old, list(keys), "left")
        parts.append(both.groupBy(F.lit(name).alias("table_name"), "season").agg(
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
            F.count_if(F.col("old").eqNullSafe(F.col("new"))).alias("unchanged"),
        ))
    return reduce(DataFrame.unionByName, parts)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str]) -> DataFrame:
    """A published answer read back from the database, arrays parsed, in published order."""
    spec = PUBLISHED[name]
    df = spark.read.jdbc(url, name, properties=properties)
    cols = [F.from_json(c, "array<string>").alias(c) if c == "teams" else F.col(c) for c in spec.columns]
    df = df.select(*cols)
    return df.orderBy(*spec.sort_columns()) if spec.order else df


def read_season_from_jdbc(spark: SparkSession, url: str, season: int, properties: dict[str, str]) -> DataFrame:
    """The four per-season answers of one season, read from the database in one table.

    ``report`` names the answer and ``player`` the batsman or bowler; columns
    that an answer lacks are null. For growth, ``season`` is the later one of
    the pair. The database applies the filter and sends that season only.
    """
    numbers = ("player_id", "runs", "balls", "next_runs", "average_runs", "growth_ratio", "wickets", "runs_given", "overs", "economy")
    parts = []
    for name in PER_SEASON:
        columns = PUBLISHED[name].columns
        wanted = "next_season" if "next_season" in columns else "season"
        rows = spark.read.jdbc(url, name, properties=properties).where(F.col(wanted) == season)

        def given(column: str, columns: tuple[str, ...] = columns) -> Column:
            return (F.col(column) if column in columns else F.lit(None)).cast(COLUMN_TYPES[column]).alias(column)

        player = "batsman" if "batsman" in columns else "bowler"
        first, *rest = numbers
        parts.append(
            rows.select(
                F.lit(name).alias("report"), given("season"), given("next_season"), given(first),
                F.col(player).alias("player"), *(given(c) for c in rest),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Entry points over a table folder. Outputs go to fresh folders under the
# session's checkpoint folder; the in-process database lives in this JVM.


def full_refresh_at(spark: SparkSession, root: str) -> DataFrame:
    return full_refresh(spark, root, new_folder(spark, "published"))


def write_by_season_at(spark: SparkSession, root: str) -> DataFrame:
    return write_by_season(spark, root, new_folder(spark, "by-season"))


def read_result_table_at(spark: SparkSession, root: str) -> DataFrame:
    target = new_folder(spark, "published")
    publish_table(compute_answers(read_inputs(spark, root), ("economy_ranking",))["economy_ranking"], target, "economy_ranking")
    return read_result_table(spark, target, "economy_ranking")


def read_season_report_at(spark: SparkSession, root: str) -> DataFrame:
    target = new_folder(spark, "published")
    answers = compute_answers(read_inputs(spark, root), ("season_batting",))
    publish_table(answers["season_batting"], target, "season_batting")
    return read_season_report(spark, target, "season_batting", 2017)


def publish_results_jdbc_at(spark: SparkSession, root: str) -> DataFrame:
    url = f"jdbc:derby:memory:crease_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return publish_results_jdbc(spark, root, url, props)


def season_page_from_database_at(spark: SparkSession, root: str, season: int = 2017) -> DataFrame:
    """Publish the answers to an in-process database and read one season of the per-season ones back."""
    url = f"jdbc:derby:memory:crease_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    publish_results_jdbc(spark, root, url, props, names=PER_SEASON)
    return read_season_from_jdbc(spark, url, season, props)


def changed_answers_at(spark: SparkSession, root: str) -> DataFrame:
    return changed_answers(*(read_table(spark, root, name) for name in ("ball_by_ball", "players")))


def stage_dataset_at(spark: SparkSession, root: str) -> DataFrame:
    return stage_dataset(spark, root, new_folder(spark, "landing"))
