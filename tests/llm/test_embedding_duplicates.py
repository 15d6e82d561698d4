import os

import numpy as np
import pytest

from crease.llm.embedding_duplicates import _cells, fitted_centres, similar_embeddings, similar_embeddings_at, unit

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, cosine=0.98):
    usable = [
        (i, np.array(v, float), label)
        for i, v, label in rows
        if label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
    ]
    near = {i: [] for i, _, _ in rows}
    for k, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:k]:
            if label == other and len(v) == len(w) and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= cosine:
                near[i].append(j)
                near[j].append(i)
    lowest = {i: i for i in near}
    changed = True
    while changed:
        new = {i: min([lowest[i], *(lowest[j] for j in near[i])]) for i in near}
        changed, lowest = new != lowest, new
    return {i: (len(near[i]), lowest[i], lowest[i] == i) for i in near}


def random_rows(n, length):
    rng = np.random.default_rng(8)
    bases = rng.normal(size=(12, length))
    vectors = bases[rng.integers(0, 12, n)] + rng.normal(size=(n, length)) * rng.choice([0.0, 0.05, 0.15, 0.5], (n, 1))
    return [(k, [float(np.float32(x)) for x in v], int(rng.integers(0, 2))) for k, v in enumerate(vectors)]


@pytest.mark.parametrize(("length", "cell_rows", "block"), [(3, 10, 2000), (16, 25, 2000), (16, 2000, 30)])
def test_cells_and_blocks_miss_no_pair(spark, monkeypatch, length, cell_rows, block):
    monkeypatch.setattr("crease.llm.embedding_duplicates.BLOCK_ROWS", block)
    rows = random_rows(300, length)
    nan, inf = float("nan"), float("inf")
    for v in (None, [], [0.0] * length, [1.0, None], [nan] * length, [inf, 1.0], [1.0, 2.0], [2.0, 4.0]):
        rows.append((len(rows), v, 1))
    rows.append((len(rows), rows[0][1], None))
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as copies")
    got = similar_embeddings(vectors, cell_rows=cell_rows)
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == brute_force(rows)


def test_cells_do_not_multiply_vectors_of_all_directions():
    rng = np.random.default_rng(9)
    even = unit(rng.normal(size=(4000, 64)))
    grouped = unit(np.repeat(even[:40], 100, axis=0) + 0.01 * rng.normal(size=(4000, 64)))
    for vectors in (even, grouped):
        centres = fitted_centres(vectors, 40, 0.98)
        assert _cells(vectors, centres, 0.98)[1].sum() <= 2 * len(vectors)
    assert len(centres) > 10


def test_strips_connect_long_chains(spark, monkeypatch):
    monkeypatch.setattr("crease.llm.embedding_duplicates.STRIP_ROWS", 7)
    turns = np.random.default_rng(5).permutation(100) * 0.15
    rows = [(k, [float(np.cos(a)), float(np.sin(a)), float(a)], 1) for k, a in enumerate(turns)]
    got = similar_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == brute_force(rows)


def test_empty_table(spark):
    assert similar_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in similar_embeddings_at(spark, root).collect()} == brute_force(rows)
