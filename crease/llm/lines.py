"""Removal of lines that several documents share.

Lines are normalised, hashed and counted over all documents; a line found in
too many documents stays only in the one with the smallest id.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crease.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines: without blanks at the ends, A-Z in lower case."""

    def lower(line: Column) -> Column:
        # lower() is much faster than translate(), but also changes letters beyond ASCII.
        return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
            F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
        )

    # One step after another: a lambda computes its argument once, but an expression each time it is used.
    return F.transform(F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS))), lower)


def _hashes(text: Column, min_chars: int) -> Column:
    """128 bits of hash of each line's key; null if the key is shorter than ``min_chars``."""
    return F.transform(
        line_keys(text),
        lambda key: F.when(
            F.char_length(key) >= min_chars,
            F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("second"), key).alias("b")),
        ),
    )


@F.pandas_udf(StringType())
def _without_lines(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, dropped in parts:
        out = []
        for text, gone in zip(texts, dropped):
            if gone is not None and len(gone):
                gone = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        yield pd.Series(out, dtype=object)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2
) -> DataFrame:
    """Each document without the lines that ``min_docs`` or more documents hold.

    A line counts by its key (``line_keys``) and only if that has
    ``min_chars`` characters. The document with the smallest id that holds a
    shared line keeps all its occurrences.

    Returns one row per input row: the id, ``text`` (the lines left, joined
    by newlines), ``n_lines`` before dropping and ``n_dropped``. A null or
    empty text is one empty line. Ids should be unique: rows that repeat an
    id count as further documents, and all of them keep what that id keeps.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashes = _hashes(F.col("text"), min_chars)
    # Once per document, so that counting rows counts documents; Spark adds up each task's share before the shuffle.
    shared = (
        texts.select("id", F.explode(F.array_distinct(F.filter(hashes, lambda h: h.isNotNull()))).alias("h"))
        .groupBy("h")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        # Other keys than the grouping's, so that both sides are shuffled and Spark can split a very common line.
        .select("h.a", "h.b", "keeper")
    )
    dropped = (
        texts.select("id", F.posexplode(hashes).alias("pos", "h"))
        .where(F.col("h").isNotNull())
        .select("id", "pos", "h.a", "h.b")
        .join(shared, ["a", "b"])
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    return texts.join(dropped, "id", "left").select(
        F.col("id").alias(id_col),
        _without_lines("text", "dropped").alias("text"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


def drop_shared_lines_at(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped, and the SHA-256 of what is left, of every document."""
    kept = drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
