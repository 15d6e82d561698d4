"""Iterative graph algorithms as repeated joins and aggregates.

Vertices and edges are DataFrames; every iteration is one shuffle join and
one aggregate. Lineage is cut regularly with reliable checkpoints into the
session's checkpoint folder, so a lost executor costs at most the
iterations since the last checkpoint, and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import checkpoint_root

def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank of a weighted directed graph, iterated to its fixed point.

    ``edges`` has (src, dst, weight). Nodes are every id on an edge. Each
    node keeps (1 - damping) / N; it passes damping times its rank along its
    out-edges in proportion to their weight; the rank of nodes without
    out-edges is spread evenly over all nodes. Stops when the total absolute
    change of an iteration is below ``tolerance``, and raises if that takes
    more than ``max_iterations``. Ranks sum to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
    ).checkpoint(eager=True)
    nodes = (
        edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        .join(out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out")), "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    ).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("player_id"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    # Rank held by nodes without out-edges: spread evenly over all nodes.
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        incoming = (
            shares.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.join(incoming, "id", "left")
            .select(
                "id",
                "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_old"),
            )
            .checkpoint(eager=True)
        )
        # Two numbers per iteration, from one pass over the checkpointed ranks.
        change, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("_old")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not settled after {max_iterations} iterations")
    return ranks.select(F.col("id").alias("player_id"), "rank")


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """The component of every vertex on an edge, as (id, component): the smallest id it is linked with.

    Each round links all larger neighbours of a vertex to its smallest one,
    then each vertex and its smaller neighbours to the smallest of these.
    Paths shorten fast, so that even a long chain takes few rounds. The
    rounds end when every component is a star around its smallest id.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.select(F.greatest(source, target).alias("a"), F.least(source, target).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        # Counts and sums of hashes tell whether a round changed anything.
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = seen
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (
            both.join(lowest, F.col("a") == F.col("u")).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        large = large.distinct()
        lowest = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(lowest, F.col("a") == F.col("u")).where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.union(lowest.select("u", "m")).distinct().checkpoint()


def bipartite_components(membership: DataFrame) -> DataFrame:
    """Connected components of members linked through shared groups.

    ``membership`` has (member, grp): two members are linked when they share
    a group. Each member is linked to the smallest one of its group, which
    avoids forming all pairs of a group. Returns (member, component).
    """
    links = membership.distinct()
    hubs = links.groupBy("grp").agg(F.min("member").alias("hub"))
    found = connected_components(links.join(hubs, "grp").select("member", "hub"), "member", "hub")
    everyone = membership.select("member").distinct()
    return everyone.join(found.withColumnRenamed("id", "member"), "member", "left").select(
        "member", F.coalesce("component", "member").alias("component")
    )
