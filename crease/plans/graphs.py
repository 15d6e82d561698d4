"""Graph measures over players: dismissal PageRank and teammate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.graph import bipartite_components, pagerank
from crease.operators.resolve import resolve_deliveries
from crease.sources.tables import read_table


def dismissal_pagerank(balls: DataFrame) -> DataFrame:
    """PageRank on the graph of dismissals: an edge from the dismissed player to the bowler.

    Edge weight is the number of such resolved deliveries; damping 0.85.
    A bowler who dismisses players who themselves dismiss many ranks high.
    """
    r = resolve_deliveries(balls, ("bowler", "player_out", "bowler_wicket")).where(
        (F.col("bowler_wicket") == 1) & F.col("player_out").isNotNull() & F.col("bowler").isNotNull()
    )
    edges = r.groupBy(F.col("player_out").alias("src"), F.col("bowler").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    return pagerank(edges)


def teammate_components(player_match: DataFrame) -> DataFrame:
    """Groups of players linked by playing in the same side of a match.

    component_id is the smallest player id in the group; a player who never
    shared a side is alone.
    """
    members = player_match.select(
        F.col("player_id").alias("member"),
        F.when(F.col("player_team").isNotNull(), F.struct("match_id", "player_team")).alias("grp"),
    )
    linked = bipartite_components(members.where(F.col("grp").isNotNull()))
    everyone = player_match.select(F.col("player_id").alias("member")).distinct()
    out = everyone.join(linked, "member", "left")
    return out.select(
        F.col("member").alias("player_id"), F.coalesce(F.col("component"), F.col("member")).alias("component_id")
    )


def dismissal_pagerank_at(spark: SparkSession, root: str) -> DataFrame:
    return dismissal_pagerank(read_table(spark, root, "ball_by_ball"))


def teammate_components_at(spark: SparkSession, root: str) -> DataFrame:
    return teammate_components(read_table(spark, root, "player_match"))
