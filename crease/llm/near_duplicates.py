"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every document is posted under its (coordinate, value) pairs. Two documents
whose shingle sets are similar agree in most coordinates, hence also in one
of the few rarest that each has (its prefix). For documents that meet there,
the postings of all coordinates are merged to count in how many they agree.
Pairs that cannot reach the threshold any more are skipped. Only documents
with a partner above it are sent on with their texts, and compared on their
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.batches import small_slices
from crease.llm.blocks import in_block_pairs, smallest_linked
from crease.llm.shingles import MinHash, shingle_set
from crease.operators.graph import connected_components
from crease.session import checkpoint_root
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

COORDINATES = 64
#: A pair of similarity 0.8 agrees in 51 of 64 coordinates on average, and in fewer than this about once in 100,000 times.
MATCHES = 36
BLOCK_SIGNATURES, BLOCK_SHINGLES = 1500, 300_000


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, digest, signature) of (id, text); the digest tells equal sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(COORDINATES)
        for batch in small_slices(batches):
            sizes, digests, rows = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                rows.append(minhash.signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(rows, pa.list_(pa.int32()))],
                names=["id", "n_shingles", "digest", "signature"],
            )

    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "id long, n_shingles long, digest binary, signature array<int>"
    )


def meeting_groups(signed: DataFrame) -> DataFrame:
    """(id, hub): documents with the same hub may be similar; similar documents share a hub.

    The hub of a posting is its smallest document, so the many postings of a
    group of copies mostly have the same one.
    """
    posts = signed.select("id", F.posexplode("signature").alias("k", "v"))
    token = F.shiftleft(F.col("k").cast("long"), 32) + F.col("v")
    shared = posts.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(token.alias("token"), "n")
    # Pairs that one document has alone come first in its prefix, but lead to no partner.
    own = Window.partitionBy("id")
    prefix = (
        posts.select("id", token.alias("token")).join(shared, "token")
        .withColumns({"place": F.row_number().over(own.orderBy("n", "token")), "others": F.count(F.lit(1)).over(own)})
        .where(F.col("place") + COORDINATES - F.col("others") <= COORDINATES - MATCHES + 1)
        .select("id", "token")
        .checkpoint()
    )
    hubs = prefix.groupBy("token").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return prefix.join(hubs, "token").select("id", "hub").distinct()


def colliding_pairs(signs: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs of rows ``a`` and ``b`` that agree in enough coordinates."""
    count = np.zeros(len(a), np.int8)
    for at in range(0, COORDINATES, 8):
        count += (signs[a, at : at + 8] == signs[b, at : at + 8]).sum(axis=1, dtype=np.int8)
        within_reach = count >= MATCHES - (COORDINATES - at - 8)
        a, b, count = a[within_reach], b[within_reach], count[within_reach]
    return a, b


def _with_partner(table: pa.Table) -> pa.Table:
    """The documents of two blocks that collide often enough with another one there."""
    signs = pc.list_flatten(table.column("signature")).to_numpy().reshape(-1, COORDINATES)
    block = table.column("block").to_numpy()
    low, high = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("low", "high"))
    within = block[low[0]] == block[high[0]] if len(low) and len(high) else False
    found = np.zeros(len(block), bool)
    for k, row in enumerate(low.tolist()):
        others = high[k + 1 :] if within else high
        for rows in colliding_pairs(signs, np.full(len(others), row), others):
            found[rows] = True
    return table.filter(pa.array(found)).select(["id", "hub"])


def _compare(words: int, percent: int):
    """Links among the documents of two blocks, as (id, smallest id that it is linked with there)."""

    def compare(table: pa.Table) -> pa.Table:
        ids, size = table.column("id").to_numpy(), table.column("n_shingles").to_numpy()
        signs = np.stack(table.column("signature").to_pylist()).astype(np.int32)
        agree = np.zeros((len(ids), len(ids)), np.uint8)
        for coordinate in signs.T:
            agree += coordinate[:, None] == coordinate
        alike = (agree >= MATCHES) & (100 * size >= percent * size[:, None]) & (100 * size[:, None] >= percent * size)
        np.fill_diagonal(alike, False)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            block = table.column("block").to_numpy()
            alike &= block != block[:, None]
        rows = np.flatnonzero(alike.any(axis=1))
        ids, size, alike = ids[rows], size[rows], alike[np.ix_(rows, rows)]
        texts = table.column("text")
        common = _intersections([shingle_set(texts[int(k)].as_py(), words) for k in rows])
        linked = alike & (100 * common >= percent * (size + size[:, None] - common))
        lowest = smallest_linked(linked, ids)
        other = lowest != ids
        return pa.table({"id": ids[other], "with": lowest[other]}, pa.schema([("id", pa.int64()), ("with", pa.int64())]))

    return compare


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The number of elements that each two sets have in common."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    if not sets:
        return common
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, (at, at + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], column[part] - at] = 1
        common += held @ held.T
    return common


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles are similar.

    Two documents are linked if the intersection of their sets has at least
    ``percent`` (80 or more) hundredths of the elements of their union.
    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether it is its own).

    Words are separated by ASCII blanks and A-Z count as a-z. A text of fewer
    words is one shingle. A null or empty text has none and no links. Ids are
    whole numbers; rows that repeat an id and text get equal results. Other
    columns are ignored.
    """
    if percent < 80:
        raise ValueError("signatures find pairs of a similarity of 80 percent or more only")
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Saved, since reading and hashing all texts is most of the work.
    folder = new_folder(spark, "signatures")
    signatures(texts, words).write.parquet(folder)
    signed = spark.read.parquet(folder)

    # Documents with equal sets are compared as one.
    alike = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first")).select(F.hex("digest").alias("key"), "first")
    firsts = signed.where("n_shingles > 0").join(
        alike, (F.hex("digest") == F.col("key")) & (F.col("id") == F.col("first")), "left_semi"
    )
    meeting = meeting_groups(firsts).checkpoint()
    matching = (
        in_block_pairs(meeting, ["hub"], "id", F.lit(1), BLOCK_SIGNATURES)
        .join(signed.select("id", "signature"), "id")
        .groupBy("hub", "low", "high")
        .applyInArrow(_with_partner, "id long, hub long")
        .join(signed.select("id", "n_shingles"), "id")
        .distinct()
        .checkpoint()
    )
    groups = in_block_pairs(matching, ["hub"], "id", F.col("n_shingles") + 200, BLOCK_SHINGLES)
    links = (
        groups.join(signed.select("id", "signature"), "id")
        .join(texts.withColumn("text", F.col("text").cast("binary")), "id")
        .groupBy("hub", "low", "high")
        .applyInArrow(_compare(words, percent), "id long, with long")
    )
    components = connected_components(links, "id", "with")

    first = F.coalesce("first", "id")
    return (
        signed.select("id", "n_shingles", F.hex("digest").alias("digest"))
        .join(alike, F.col("digest") == F.col("key"), "left")
        .select("id", "n_shingles", first.alias("first"))
        .join(components.select(F.col("id").alias("first"), "component"), "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def near_duplicates_at(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents by their pairs of neighbouring words."""
    return near_duplicates(read_table(spark, root, "documents"), words=2)
