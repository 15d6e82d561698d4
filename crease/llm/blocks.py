"""Comparing the members of groups with each other, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(members: DataFrame, group: list[str], member: str, weight: Column, limit: int, wide: bool = False) -> DataFrame:
    """Deal the members of each group into blocks and each block to all pairs that it is part of.

    A group of a total ``weight`` up to ``limit`` is one block. The result has
    the columns of ``members`` and ``block``, ``low`` and ``high``. Rows that
    are equal in ``group``, ``low`` and ``high`` belong together: there, the
    members of block ``low`` are to be compared with those of ``high``. Each
    pair of members so meets once, and no task holds more than two blocks.

    With ``wide``, for large members, these are not shuffled to learn the
    number of their blocks: the groups of more than one, few as they are, are
    sent to all tasks instead.
    """
    key = F.struct(*group)
    # The key differs from the grouping's, so that both sides are shuffled and Spark can split a very large group.
    sizes = members.groupBy(*group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    sizes = sizes.select(key.alias("_group"), F.greatest("blocks", F.lit(1)).alias("blocks"))
    if wide:
        several = F.broadcast(sizes.where("blocks > 1"))
        joined = members.join(several, key == F.col("_group"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    else:
        joined = members.join(sizes, key == F.col("_group"))
    dealt = joined.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("_group", "blocks", "other")
    )


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest of ``ids`` that it is connected with."""
    found = ids.copy()
    top = np.iinfo(found.dtype).max
    while True:
        nearest = np.minimum(found, np.where(linked, found, top).min(axis=1, initial=top))
        if (nearest == found).all():
            return found
        found = nearest
