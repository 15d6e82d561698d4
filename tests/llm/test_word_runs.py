import os
import random

import numpy as np
import pytest

from crease.llm.word_runs import periodic_words, periodic_words_at

SCHEMA = "doc_id long, text string, runs string"


def brute_force(words, least=12):
    """All maximal runs: every period is tried at every place, the smallest first."""
    numbers = {}
    a = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    found = {}
    for period in range(1, len(a) // 2 + 1):
        equal = np.concatenate(([False], a[period:] == a[:-period], [False])).astype(int)
        edges = np.flatnonzero(np.diff(equal)).tolist()
        for start, end in zip(edges[::2], edges[1::2]):
            length = end - start + period
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def check(rows, found):
    got = sorted((r.doc_id is not None, r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found)
    expected = []
    for doc, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words)
        expected.append((doc is not None, doc or 0, runs, collapsed(words, runs)))
    assert got == sorted(expected)


def test_odd_rows(spark):
    tail = "one two three four " * 5
    rows = [
        (1, "start " + tail + "end", "x"),
        (1, "start " + tail + "end", "x"),
        (2, None, "x"),
        (3, "", None),
        (4, "a " * 11, "x"),
        (5, "a " * 12, "x"),
        (6, " \t\n    " * 12, "x"),
        (7, "a b a b c " * 4 + "a b a b a b a b a b a b", "x"),
        (None, "é É " * 9, "x"),
    ]
    check(rows, periodic_words(spark.createDataFrame(rows, SCHEMA)).collect())
    assert periodic_words(spark.createDataFrame([], SCHEMA)).count() == 0


def test_random_words(spark):
    draw = random.Random(4)
    rows = []
    for doc in range(600):
        words = [draw.choice("abcde"[: draw.randint(1, 5)]) for _ in range(draw.randint(0, 70))]
        if words and draw.random() < 0.5:
            at, period = draw.randrange(len(words)), draw.randint(1, 20)
            words = [words[min(k, at + (k - at) % period)] if k >= at else w for k, w in enumerate(words)]
        rows.append((doc, " ".join(words), None))
    check(rows, periodic_words(spark.createDataFrame(rows, SCHEMA)).collect())


def test_long_texts(spark):
    # Of more than one slice, periodic from the beginning to the end and without any period.
    rows = [(1, " ".join(f"w{k % 7001}" for k in range(300_000)), None), (2, " ".join(f"w{k}" for k in range(900_000)), None)]
    found = {r.doc_id: r for r in periodic_words(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 300_000, 7001)]
    assert found[1].collapsed == " ".join(f"w{k}" for k in range(7001))
    assert found[2].runs == [] and found[2].collapsed == rows[1][1]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    n = spark.read.parquet(f"{root}/documents.parquet").count()
    found = periodic_words_at(spark, root).collect()
    assert len(found) == n
    assert all((r.n_runs == 0) == (r.start is None) and r.runs_sha256 and r.collapsed_sha256 for r in found)
