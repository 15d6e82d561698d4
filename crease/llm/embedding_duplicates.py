"""Near-duplicate embeddings, compared within the cells of a spherical k-means.

Each vector belongs to the cell of its nearest centre. It is also brought to
those other cells whose border is so near that a vector behind it may be
similar enough. Comparing within cells so misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.blocks import in_block_pairs
from crease.llm.samples import about
from crease.operators.graph import connected_components
from crease.session import checkpoint_root
from crease.sources.tables import read_table

BLOCK_ROWS = 30_000  # a vector is sent once for each block of its cell
STRIP_ROWS = 500


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-300)[:, None]


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """``k`` centres (or as many as there are rows) of unit rows, by cosine."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        filled = np.abs(sums).max(axis=1) > 1e-9
        centres = np.where(filled[:, None], unit(sums), centres)
    return centres


def _cells(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit row, and a table of the cells that the row is compared in."""
    reach = float(np.sqrt(1 - cosine * cosine)) + 1e-6
    gap = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    close = vectors @ centres.T
    home, row = close.argmax(axis=1), np.arange(len(vectors))
    # Sine of the angle between the vector and the border to each other cell.
    near = (close[row, home][:, None] - close) / gap[home] <= reach
    # A pair of two cells meets in the one with the smaller number.
    near &= np.arange(len(centres)) < home[:, None]
    near[row, home] = True
    return home, near


def fitted_centres(vectors: np.ndarray, k: int, cosine: float) -> np.ndarray:
    """Up to ``k`` centres of unit rows, but no more than bring a row to two cells on average.

    Where vectors lie evenly in all directions, nearly all are near a border,
    and more cells would only mean more copies.
    """
    while True:
        centres = spherical_kmeans(vectors, k)
        if k == 1 or _cells(vectors, centres, cosine)[1].sum() <= 2 * len(vectors):
            return centres
        k //= 2


def _assign(centres: np.ndarray, cosine: float):
    """Adds ``cell`` and ``home``; a row comes once for each cell that it is compared in."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector")
            fits = pc.equal(pc.list_value_length(vectors), centres.shape[1]).to_numpy(zero_copy_only=False)
            near = np.zeros((len(vectors), len(centres)), bool)
            near[~fits, 0] = True
            home = np.zeros(len(vectors), np.int64)
            if fits.any():
                home[fits], near[fits] = _cells(_matrix(vectors.filter(pa.array(fits))), centres, cosine)
            row, cell = np.nonzero(near)
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(cell, pa.int64()), pa.array(home[row] == cell)], names=[*batch.schema.names, "cell", "home"]
            )

    return assign


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    return unit(pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1))


def _stars(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a table of links between ``rows`` and ``columns`` connects: each to the smallest one."""
    low_row, low_column = rows, columns
    top = np.iinfo(np.int64).max
    while True:
        new_row = np.minimum(low_row, np.where(linked, low_column, top).min(axis=1))
        new_column = np.minimum(low_column, np.where(linked, new_row[:, None], top).min(axis=0))
        if (new_row == low_row).all() and (new_column == low_column).all():
            return np.append(rows, columns), np.append(low_row, low_column)
        low_row, low_column = new_row, new_column


def _compare(cosine: float):
    """Links between the vectors of two blocks: for each, how many vectors and the smallest id.

    The table of all pairs is made and forgotten a strip at a time.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")  # a smaller place is a smaller id
        ids, copies = table.column("id"), table.column("copies").to_numpy()
        home, block = table.column("home").to_numpy(), table.column("block").to_numpy()
        vectors = _matrix(table.column("vector"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        others = vectors[right]
        n, lowest = np.zeros(len(ids), np.int64), np.arange(len(ids))
        stars = []
        for at in range(0, len(left), STRIP_ROWS):
            rows = left[at : at + STRIP_ROWS]
            first = at if low == high else 0  # within a block, a pair is looked at once
            linked = vectors[rows] @ others[first:].T >= cosine
            if low == high:
                linked[:, : len(rows)] &= ~np.tri(len(rows), dtype=bool)
            some_rows, some = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            linked = linked[np.ix_(some_rows, some)]
            rows, columns = rows[some_rows], right[first:][some]
            linked &= home[rows][:, None] | home[columns]
            if linked.any():
                n[rows] += linked @ copies[columns]
                n[columns] += copies[rows] @ linked
                stars.append(_stars(linked, rows, columns))
        if stars:
            a, b = (np.concatenate(c) for c in zip(*stars))
            while (lowest[a] != lowest[b]).any():
                both = np.minimum(lowest[a], lowest[b])
                np.minimum.at(lowest, a, both)
                np.minimum.at(lowest, b, both)
        some = np.flatnonzero(n)
        return pa.table({"id": ids.take(pa.array(some)), "with": ids.take(pa.array(lowest[some])), "n": pa.array(n[some])})

    return compare


def similar_embeddings(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000, cell_rows: int = 30_000) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least ``cosine``.

    Takes (vec_id, embedding, label); other columns are ignored. Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether it is its own). A vector links with nothing if it or
    its label is null, if it is zero, or if a component is null or not
    finite; vectors of different lengths do not link. Rows that repeat an id
    count as further vectors.

    The centres are fitted on at most ``sample`` vectors. They only decide
    where vectors meet, not which are linked.
    """
    checkpoint_root(vectors.sparkSession)
    element = vectors.schema["embedding"].dataType.elementType.simpleString()
    element = element if element == "float" else "double"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").cast(f"array<{element}>").alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Equal vectors are compared as one. 128 bits of hashes stand for a vector, so that rows find their class without it.
    hashes = {"h1": F.when(usable, F.xxhash64("vector")), "h2": F.when(usable, F.xxhash64(F.lit(1), "vector"))}
    rows = rows.withColumns(hashes)
    classes = (
        rows.where("h1 is not null").groupBy("label", "h1", "h2")
        .agg(F.min("id").alias("id"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
        .select("id", "label", "h1", "h2", "vector", "copies")
        .checkpoint()
    )
    fitted = [r.vector for r in sorted(about(classes.select("id", "vector"), sample).collect(), key=lambda r: r.id or 0)]
    sizes = [len(v) for v in fitted]
    length = max(set(sizes), key=sizes.count, default=1)
    fitted = np.array([v for v in fitted if len(v) == length]).reshape(-1, length)
    # How many vectors the label of a vector has, on average.
    usual = classes.groupBy("label").count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 0
    centres = fitted_centres(unit(fitted), 1 + int(usual) // cell_rows, cosine) if len(fitted) else np.ones((1, length))

    compared = classes.select("id", "label", "vector", "copies")
    schema = compared.select("*", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("home")).schema
    placed = compared.mapInArrow(_assign(centres, cosine), schema).withColumn("length", F.size("vector"))
    pairs = in_block_pairs(placed, ["label", "length", "cell"], "id", F.lit(1), BLOCK_ROWS, wide=True)
    links = (
        pairs.groupBy("label", "length", "cell", "low", "high").applyInArrow(_compare(cosine), "id long, with long, n long").checkpoint()
    )
    found = (
        classes.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(connected_components(links, "id", "with"), "id", "left")
        .select(
            F.struct("label", "h1", "h2").alias("class"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.select("id", F.struct("label", "h1", "h2").alias("own")).join(found, F.col("own") == F.col("class"), "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"),
    )


def similar_embeddings_at(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings of one label."""
    return similar_embeddings(read_table(spark, root, "embeddings"))
