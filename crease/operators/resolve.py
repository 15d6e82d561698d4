"""Resolving the raw feed into one row per real-world entity.

The delivery feed re-sends rows and sends corrections of a ball later. A
delivery is identified by (match_id, innings_no, over_id, ball_id); its true
version is the one that arrived last. Matches and line-ups are re-sent as
exact copies only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_KEY = ("match_id", "innings_no", "over_id", "ball_id")

def latest_per_key(
    df: DataFrame,
    key: tuple[str, ...] | list[str],
    arrival: str = "ingested_at",
    cluster_by: str | None = None,
) -> DataFrame:
    """Keep one row per key: the latest by ``arrival``.

    Ties between distinct rows arriving at the same instant are broken by the
    remaining columns (largest first), so the choice is the same on every run
    and exact copies collapse to one row. Each key group holds only the few
    versions of one entity, so the shuffle on the key cannot skew.
    """
    others = [c for c in df.columns if c not in key and c != arrival]
    order = [F.col(arrival).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*key).orderBy(*order)
    if cluster_by is not None:
        # Hash-partitioning on one key column also clusters the full key, so
        # the window adds no exchange of its own and later aggregates on that
        # column reuse the same partitioning.
        df = df.repartition(cluster_by)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def resolve_deliveries(balls: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Drop re-sent copies and keep the latest correction of each ball.

    One row per (match_id, innings_no, over_id, ball_id), the input columns
    unchanged. Idempotent: resolving resolved deliveries changes nothing.

    ``columns`` names the columns a caller needs; only those, the key and
    the arrival time are read and shuffled (the scan prunes the rest), and a
    tie between versions arriving at the same instant is broken on them, so
    the choice is stable and differs only in columns nobody reads.
    Deliveries are hash-partitioned by match_id (a match holds a few hundred
    rows, so no partition can run hot), which also serves every later
    aggregate by match or innings without another shuffle. They fill all of
    the session's shuffle partitions: merging small ones would save little,
    while a task that sorts several of them needs the memory for all.

    Input of any mixture is fine: rows that are resolved already, such as
    those of the resolved store, together with newly arrived ones.
    """
    if columns is not None:
        keep = set(columns) | set(DELIVERY_KEY) | {"ingested_at"}
        balls = balls.select(*[c for c in balls.columns if c in keep])
    partitions = int(balls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest_per_key(balls.repartition(partitions, "match_id"), DELIVERY_KEY).select(*balls.columns)


def distinct_copies(df: DataFrame) -> DataFrame:
    """Drop re-sent exact copies.

    For matches (copies share a match_id) and line-ups (copies share a
    playermatch_key) this leaves one row per key. Grouping on every column is
    a hash aggregate with map-side combining, with no sort.
    """
    return df.distinct()
