"""Deterministic sampling by hashing row keys.

A row is kept when a 53-bit hash of its key and a seed, read as a number in
[0, 1), falls below the fraction. Unlike ``rand()``, the decision does not
depend on partitioning or task order, so a rerun (or a retried task) keeps
exactly the same rows, and every key has the same chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def uniform_hash(cols: list[str], seed: int) -> Column:
    """A value in [0, 1) that is uniform across distinct keys and fixed per key."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return (h.bitwiseAND(F.lit(_MASK)) / F.lit(float(1 << 53))).cast("double")


def keep_fraction(cols: list[str], fraction: float | Column, seed: int) -> Column:
    """True for a ``fraction`` of keys, chosen by hash."""
    return uniform_hash(cols, seed) < fraction
