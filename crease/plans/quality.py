"""Data-quality reports and cleaning of the raw feed.

Counting reports aggregate before they compare with a dimension table: rows
are reduced to one row per distinct referenced value (with its row count),
and only those values are checked, so a value that appears on a third of
all rows never turns into a skewed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from crease.functions.dates import parse_mdy_date
from crease.operators.resolve import DELIVERY_KEY, distinct_copies, resolve_deliveries
from crease.plans.innings import INNINGS_COLUMNS, innings_totals
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

# Delivery rules, in report order.
DELIVERY_RULES = (
    "null_striker",
    "null_bowler",
    "unknown_striker",
    "unknown_bowler",
    "null_season",
    "null_runs",
    "runs_out_of_range",
    "ball_out_of_range",
)

# Fixed relabelling of player attributes: variant labels and misspelt countries.
BATTING_HAND_FIXES = {"Right-handed": "Right-hand bat"}
BOWLING_SKILL_FIXES = {"Right-arm medium fast": "Right-arm medium-fast"}
COUNTRY_FIXES = {"Austrailia": "Australia", "Sri lanka": "Sri Lanka", "Newzealand": "New Zealand"}
# Placeholder texts that mean "no value" in bowling_skill (compared in any case).
BOWLING_SKILL_PLACEHOLDERS = ("N/A", "NULL")


def _row_rules(known_strikers: Column, known_bowlers: Column) -> list[tuple[str, Column]]:
    return [
        ("null_striker", F.col("striker").isNull()),
        ("null_bowler", F.col("bowler").isNull()),
        ("unknown_striker", F.col("striker").isNotNull() & ~known_strikers),
        ("unknown_bowler", F.col("bowler").isNotNull() & ~known_bowlers),
        ("null_season", F.col("season").isNull()),
        ("null_runs", F.col("runs_scored").isNull()),
        ("runs_out_of_range", F.col("runs_scored").isNotNull() & ~F.col("runs_scored").between(0, 6)),
        (
            "ball_out_of_range",
            F.coalesce(~F.col("ball_id").between(1, 10) | ~F.col("over_id").between(1, 20), F.lit(True)),
        ),
    ]


def _rules_frame(spark: SparkSession) -> DataFrame:
    """The eight rule names as a small inline table, with their report position."""
    return spark.createDataFrame(
        [(r, i) for i, r in enumerate(DELIVERY_RULES)],
        StructType([StructField("rule", StringType(), False), StructField("_pos", LongType(), False)]),
    )


def _unknown_ids(balls: DataFrame, players: DataFrame) -> DataFrame:
    """(role, player_id, failed_rows): non-null strikers and bowlers absent from players, from one scan."""
    ids = balls.select(
        F.explode(F.array(*(F.struct(F.lit(r).alias("role"), F.col(r).alias("player_id")) for r in ("striker", "bowler")))).alias("x")
    ).select("x.role", "x.player_id")
    counted = ids.where(F.col("player_id").isNotNull()).groupBy("role", "player_id").agg(F.count(F.lit(1)).alias("failed_rows"))
    return counted.join(players.select("player_id"), "player_id", "left_anti")


def validate_deliveries(balls: DataFrame, players: DataFrame) -> DataFrame:
    """Rows failing each of eight fixed rules; all rules present, zero included.

    A row failing several rules counts under each. Rules that need players
    are counted from the distinct ids (an anti-join of ids, not of rows).
    """
    spark = balls.sparkSession
    local_rules = [(n, c) for n, c in _row_rules(F.lit(True), F.lit(True)) if not n.startswith("unknown_")]
    counts = balls.agg(*[F.count_if(c).alias(n) for n, c in local_rules])
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed_rows")) for n, _ in local_rules])).alias("s")
    ).select("s.rule", "s.failed_rows")
    unknown = (
        _unknown_ids(balls, players)
        .groupBy(F.concat(F.lit("unknown_"), "role").alias("rule"))
        .agg(F.sum("failed_rows").cast("long").alias("failed_rows"))
    )
    found = stacked.unionByName(unknown)
    return (
        _rules_frame(spark)
        .join(found, "rule", "left")
        .select("rule", F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def tag_deliveries(balls: DataFrame, players: DataFrame) -> DataFrame:
    """The input rows, unchanged, with ``failed_rules``: the names of the rules that each fails.

    Unknown ids (normally a handful) are found first and saved, so that Spark
    knows how few they are when it joins them to the rows.
    """
    folder = new_folder(balls.sparkSession, "unknown-ids")
    _unknown_ids(balls, players).write.parquet(folder)
    unknown = balls.sparkSession.read.schema("role string, player_id long, failed_rows long").parquet(folder)
    tagged = balls
    for role in ("striker", "bowler"):
        ids = unknown.where(F.col("role") == role).select(F.col("player_id").alias(f"_unknown_{role}"))
        tagged = tagged.join(ids, F.col(role) == F.col(f"_unknown_{role}"), "left")
    rules = _row_rules(F.col("_unknown_striker").isNull(), F.col("_unknown_bowler").isNull())
    failed = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules]))
    return tagged.select(*balls.columns, failed.alias("failed_rules"))


def quarantine_deliveries(balls: DataFrame, players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into (passed, quarantined), which together are exactly the input.

    Passed rows fail no rule. Quarantined rows have ``failed_rules`` too.
    """
    flagged = tag_deliveries(balls, players)
    return flagged.where(F.size("failed_rules") == 0).select(*balls.columns), flagged.where(F.size("failed_rules") > 0)


def write_quarantine(balls: DataFrame, players: DataFrame, path: str) -> DataFrame:
    """Write passing deliveries and quarantined ones (with rule names) as two partitions of one Parquet table.

    Rows are read and tagged once. The rule counts then come from the
    quarantine, so they describe exactly what was written. Returns (rule,
    failed_rows) for all rules. See ``read_checked``.
    """
    flagged = tag_deliveries(balls, players)
    flagged.withColumn("passed", F.size("failed_rules") == 0).write.mode("overwrite").partitionBy("passed").parquet(path)
    counts = (
        read_checked(balls, path, passed=False)
        .select(F.explode("failed_rules").alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )
    return (
        _rules_frame(balls.sparkSession)
        .join(counts, "rule", "left")
        .select("rule", F.coalesce("failed_rows", F.lit(0)).cast("long").alias("failed_rows"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def read_checked(balls: DataFrame, path: str, passed: bool) -> DataFrame:
    """The written deliveries that passed, with the columns of ``balls``, or those in quarantine, with ``failed_rules`` too."""
    # With the schema given, since an empty table leaves nothing to infer it from.
    schema = StructType([*balls.schema.fields, StructField("failed_rules", ArrayType(StringType())), StructField("passed", BooleanType())])
    rows = balls.sparkSession.read.schema(schema).parquet(path).where(F.col("passed") == passed)
    return rows.select(*balls.columns, *([] if passed else ["failed_rules"]))


def dedupe_matches(matches: DataFrame) -> DataFrame:
    """One row per match: re-sent rows are exact copies."""
    return distinct_copies(matches)


def _clean_text(c: Column) -> Column:
    stripped = F.regexp_replace(c, "^\ufffd", "")
    trimmed = F.regexp_replace(stripped, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def _relabel(c: Column, fixes: dict[str, str]) -> Column:
    out = c
    for wrong, right in fixes.items():
        out = F.when(c == wrong, F.lit(right)).otherwise(out)
    return out


def clean_player_attributes(players: DataFrame) -> DataFrame:
    """Standardised players: stray characters and spaces, dates, labels, countries."""
    name = _clean_text(F.col("player_name"))
    hand = _relabel(_clean_text(F.col("batting_hand")), BATTING_HAND_FIXES)
    skill_text = _clean_text(F.col("bowling_skill"))
    skill = F.when(F.upper(skill_text).isin(*BOWLING_SKILL_PLACEHOLDERS), F.lit(None).cast("string")).otherwise(
        _relabel(skill_text, BOWLING_SKILL_FIXES)
    )
    country = _relabel(_clean_text(F.col("country_name")), COUNTRY_FIXES)
    return players.select(
        "player_id",
        name.alias("player_name"),
        parse_mdy_date(_clean_text(F.col("dob"))).alias("dob"),
        hand.alias("batting_hand"),
        skill.alias("bowling_skill"),
        country.alias("country_name"),
    )


def _orphans(child: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Rows and distinct values per relation whose value has no parent.

    ``child`` has (relation, value); ``parent_keys`` has (relation, value).
    """
    values = child.where(F.col("value").isNotNull()).groupBy("relation", "value").agg(F.count(F.lit(1)).alias("_rows"))
    missing = values.join(parent_keys, ["relation", "value"], "left_anti")
    return missing.groupBy("relation").agg(
        F.sum("_rows").cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )


def _tagged(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One (relation, value) row per listed column of each row."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(rel).alias("relation"), F.col(col).alias("value")) for rel, col in pairs])).alias("t")
    ).select("t.relation", "t.value")


ID_RELATIONS = (
    ("ball_by_ball.striker", "ball_by_ball", "striker", "players"),
    ("ball_by_ball.non_striker", "ball_by_ball", "non_striker", "players"),
    ("ball_by_ball.bowler", "ball_by_ball", "bowler", "players"),
    ("ball_by_ball.team_batting", "ball_by_ball", "team_batting", "teams"),
    ("ball_by_ball.team_bowling", "ball_by_ball", "team_bowling", "teams"),
    ("ball_by_ball.match_id", "ball_by_ball", "match_id", "matches"),
    ("player_match.player_id", "player_match", "player_id", "players"),
    ("player_match.match_id", "player_match", "match_id", "matches"),
)
NAME_RELATIONS = (
    ("matches.team1", "matches", "team1", "teams"),
    ("matches.team2", "matches", "team2", "teams"),
)
_PARENT_KEY = {"players": "player_id", "teams": "team_id", "matches": "match_id"}


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """References that point at no row, per relation; every relation listed.

    Each child table is scanned once: its referencing columns are unpivoted
    into (relation, value), reduced to distinct values, and anti-joined with
    the parent keys.
    """
    spark = tables["players"].sparkSession
    parts = []
    for rels, value_type in ((ID_RELATIONS, "long"), (NAME_RELATIONS, "string")):
        children = []
        parents = []
        for child_table in sorted({r[1] for r in rels}):
            pairs = [(rel, col) for rel, t, col, _ in rels if t == child_table]
            tagged = _tagged(tables[child_table], pairs)
            children.append(tagged.select("relation", F.col("value").cast(value_type).alias("value")))
        for rel, _, _, parent in rels:
            key = "team_name" if value_type == "string" else _PARENT_KEY[parent]
            parents.append(
                tables[parent].select(F.lit(rel).alias("relation"), F.col(key).cast(value_type).alias("value"))
            )
        child = children[0]
        for c in children[1:]:
            child = child.unionByName(c)
        parent_keys = parents[0]
        for p in parents[1:]:
            parent_keys = parent_keys.unionByName(p)
        parts.append(_orphans(child, parent_keys.distinct()))
    found = parts[0].unionByName(parts[1])
    names = [r[0] for r in ID_RELATIONS + NAME_RELATIONS]
    listing = spark.createDataFrame([(n,) for n in names], "relation string")
    return listing.join(found, "relation", "left").select(
        "relation",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.col("orphan_values"), F.lit(0)).cast("long").alias("orphan_values"),
    )


def namesake_players(players: DataFrame) -> DataFrame:
    """Names held by two or more player ids, with the ids ascending."""
    t = players.groupBy("player_name").agg(F.array_sort(F.collect_set("player_id")).alias("player_ids"))
    t = t.withColumn("player_count", F.size("player_ids").cast("long")).where(F.col("player_count") >= 2)
    return t.select("player_name", "player_count", "player_ids")


def delivery_key_conflicts(balls: DataFrame) -> DataFrame:
    """Delivery keys sent in two or more distinct versions.

    Rows are first counted per distinct version, then versions are counted
    per key. 128 bits of hashes stand for the other columns of a version, so
    that tasks hold a few numbers for each instead of a whole row.
    """
    # Each value comes with whether it is null, since hashes pass over nulls.
    values = [c for name in balls.columns if name not in (*DELIVERY_KEY, "ingested_at") for c in (F.col(name).isNull(), F.col(name))]
    rows = balls.select(*DELIVERY_KEY, "ingested_at", F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *values).alias("_h2"))
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    t = versions.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").cast("long").alias("copies"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
    )
    return t.where(F.col("versions") >= 2).select(
        "match_id", "innings_no", "over_id", "ball_id", "versions", "copies", "first_arrival", "last_arrival"
    )


def player_match_result_mismatch(player_match: DataFrame, matches: DataFrame) -> DataFrame:
    """Line-up rows whose won flag disagrees with the match result (null-safe)."""
    results = distinct_copies(matches.select("match_id", "match_winner"))
    lineups = distinct_copies(
        player_match.select("playermatch_key", "match_id", "player_id", "player_team", "isplayers_team_won")
    ).where(F.col("player_team").isNotNull())
    joined = lineups.join(results, "match_id")
    expected = F.when(F.col("match_winner").isNull(), F.lit(None).cast("int")).otherwise(
        (F.col("match_winner") == F.col("player_team")).cast("int")
    )
    return joined.where(~F.col("isplayers_team_won").eqNullSafe(expected)).select(
        "playermatch_key", "match_id", "player_id", "player_team", "match_winner", "isplayers_team_won"
    )


def match_result_reconciliation(matches: DataFrame, balls: DataFrame, teams: DataFrame) -> DataFrame:
    """Each match's recorded winner beside the side that its deliveries make the winner.

    ``status`` says whether both agree, or why they cannot be compared. Equal
    totals are left to the super over.
    """
    totals = innings_totals(resolve_deliveries(balls, INNINGS_COLUMNS))
    score = F.struct(F.col("total_runs").alias("runs"), F.col("team_batting").alias("side"))
    scores = totals.groupBy("match_id").agg(*[F.max(F.when(F.col("innings_no") == i, score)).alias(f"_{i}") for i in (1, 2)])
    scores = scores.select(
        "match_id",
        F.col("_1.runs").alias("runs_1"),
        F.col("_2.runs").alias("runs_2"),
        F.expr("CASE WHEN _1.runs > _2.runs THEN _1.side WHEN _2.runs > _1.runs THEN _2.side END").alias("team_id"),
    )
    named = scores.join(teams.select("team_id", F.col("team_name").alias("scored_winner")), "team_id", "left")
    status = (
        F.when(F.col("match_winner").isNull(), "no winner recorded")
        .when(F.col("runs_1").isNull() | F.col("runs_2").isNull(), "no score")
        .when(F.col("runs_1") == F.col("runs_2"), "level")
        .when(F.col("scored_winner").isNull(), "unknown side")
        .when(F.col("match_winner") == F.col("scored_winner"), "agrees")
        .otherwise("differs")
    )
    found = distinct_copies(matches.select("match_id", "match_winner")).join(named, "match_id", "left")
    return found.select("match_id", "match_winner", "runs_1", "runs_2", "scored_winner", status.alias("status"))


def resolve_deliveries_at(spark: SparkSession, root: str) -> DataFrame:
    """Write the resolved deliveries as a table in the shared folder, and read it back."""
    resolved = resolve_deliveries(read_table(spark, root, "ball_by_ball"))
    folder = new_folder(spark, "resolved")
    resolved.write.parquet(folder)
    return spark.read.schema(resolved.schema).parquet(folder)


def validate_deliveries_at(spark: SparkSession, root: str) -> DataFrame:
    """Write passing and quarantined deliveries into the shared folder; return the failed rows of each rule."""
    balls, players = read_table(spark, root, "ball_by_ball"), read_table(spark, root, "players")
    return write_quarantine(balls, players, new_folder(spark, "checked"))


def dedupe_matches_at(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_matches(read_table(spark, root, "matches"))


def clean_player_attributes_at(spark: SparkSession, root: str) -> DataFrame:
    return clean_player_attributes(read_table(spark, root, "players"))


def orphan_references_at(spark: SparkSession, root: str) -> DataFrame:
    names = ("ball_by_ball", "players", "teams", "matches", "player_match")
    return orphan_references({n: read_table(spark, root, n) for n in names})


def namesake_players_at(spark: SparkSession, root: str) -> DataFrame:
    return namesake_players(read_table(spark, root, "players"))


def delivery_key_conflicts_at(spark: SparkSession, root: str) -> DataFrame:
    return delivery_key_conflicts(read_table(spark, root, "ball_by_ball"))


def player_match_result_mismatch_at(spark: SparkSession, root: str) -> DataFrame:
    return player_match_result_mismatch(read_table(spark, root, "player_match"), read_table(spark, root, "matches"))


def match_result_reconciliation_at(spark: SparkSession, root: str) -> DataFrame:
    return match_result_reconciliation(*(read_table(spark, root, t) for t in ("matches", "ball_by_ball", "teams")))
