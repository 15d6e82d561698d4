"""Samples of bounded size, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def chosen(df: DataFrame, rows: int) -> DataFrame:
    """All rows of ``df`` if there are at most ``rows``, else mostly fewer than that, chosen by a hash of ``id``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(0.9 * rows / total * (1 << 40)))


def about(df: DataFrame, rows: int) -> DataFrame:
    """All rows of ``df`` if there are at most ``rows``, else nearly as many, chosen by a hash of ``id``.

    Only chosen rows leave their tasks, however many tasks there are.
    """
    return chosen(df, rows).limit(rows)


def about_each(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, dealt evenly among the values of ``label``; at least one of each.

    What a rare label cannot use goes to the others.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    found = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).collect()
    parts, left = [], rows
    for k, r in enumerate(sorted(found, key=lambda r: r.n)):
        part = max(1, left // (len(found) - k))
        left -= min(part, r.n)
        # Somewhat more than the part, since a share by hash varies; the ranks below cut it.
        share = min(1, (part + 5 * part**0.5) / r.n)
        parts.append((r.label, part, max(r.first, int(share * (1 << 40)))))
    bounds = df.sparkSession.createDataFrame(parts, "label string, part long, last long")
    near = df.join(F.broadcast(bounds), "label").where(place <= F.col("last"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(place, "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= F.col("part")).select(df.columns)


def from_all_over(text: Column, chars: int, pieces: int = 20) -> Column:
    """Texts of at most ``chars`` characters, and of longer ones as many in equal pieces from the beginning to the end."""
    size = chars // pieces
    step = (F.length(text) - size) / (pieces - 1)
    starts = F.sequence(F.lit(0), F.lit(pieces - 1))
    parts = F.transform(starts, lambda k: F.substr(text, F.floor(k * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(parts, "\n"))


def training_texts(labelled: DataFrame, rows: int, chars: int, even: bool = False) -> list[tuple[str, object]]:
    """Text and label of at most ``rows`` rows of (id, text, label); of longer texts, ``chars`` characters from all over them.

    With ``even``, each label has an equal part of the rows, as far as it has
    so many, and at least one. Rows without text or label are left out. The
    order is the same whatever the partitioning.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("label").isNotNull()).select("id", "text", "label")
    picked = (about_each if even else about)(known, rows).select("id", from_all_over(F.col("text"), chars).alias("text"), "label").collect()
    return [(r.text, r.label) for r in sorted(picked, key=lambda r: (str(r.id), r.text, str(r.label)))]
