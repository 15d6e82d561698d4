"""One clean, consistent copy of the five tables for later analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.resolve import DELIVERY_KEY, distinct_copies, resolve_deliveries
from crease.plans.quality import clean_player_attributes
from crease.schemas import TABLE_NAMES
from crease.sources.tables import read_table
from crease.sources.typed import typed_matches, typed_player_match
from crease.sources.versions import replace_store
from crease.sources.workspace import new_folder

PLAYER_ATTRIBUTES = ("player_name", "dob", "batting_hand", "bowling_skill", "country_name")


def clean_lineups(player_match: DataFrame, players: DataFrame) -> DataFrame:
    """One row per line-up entry, with the attributes that the clean ``players`` have; unknown players keep theirs."""
    known = players.select(F.col("player_id").alias("_id"), F.struct(*PLAYER_ATTRIBUTES).alias("_known"))
    joined = typed_player_match(distinct_copies(player_match)).join(known, F.col("player_id") == F.col("_id"), "left")
    given = {c: F.when(F.col("_id").isNotNull(), F.col(f"_known.{c}")).otherwise(F.col(c)) for c in PLAYER_ATTRIBUTES}
    return joined.withColumns(given).drop("_id", "_known")


def build_clean_store(tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Write the clean tables as one version of a store, and account for every input row.

    Returns per table: ``input_rows``, ``repeated_rows`` (exact copies of
    others), ``superseded_rows`` (deliveries of which a later version arrived)
    and ``clean_rows``, those written. The last three add up to the first.
    """
    players = clean_player_attributes(tables["players"])
    clean = {
        "players": players,
        "teams": tables["teams"],
        "matches": typed_matches(distinct_copies(tables["matches"])),
        "player_match": clean_lineups(tables["player_match"], players),
        "ball_by_ball": resolve_deliveries(tables["ball_by_ball"]),
    }
    written = replace_store(store, clean)
    rows = []
    for name in TABLE_NAMES:
        given, distinct = tables[name].count(), written[name]
        if name == "ball_by_ball":
            # A hash stands for the whole row, so that few bytes are shuffled. It skips nulls, so their places are hashed too.
            columns = tables[name].columns
            versions = tables[name].select(*DELIVERY_KEY, F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).alias("version"))
            distinct = versions.distinct().count()
        rows.append((name, given, given - distinct, distinct - written[name], written[name]))
    spark = tables["players"].sparkSession
    return spark.createDataFrame(rows, "table_name string, input_rows bigint, repeated_rows bigint, superseded_rows bigint, clean_rows bigint")


def build_clean_store_at(spark: SparkSession, root: str) -> DataFrame:
    return build_clean_store({n: read_table(spark, root, n) for n in TABLE_NAMES}, new_folder(spark, "clean"))
