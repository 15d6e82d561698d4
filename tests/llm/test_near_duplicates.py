import os
import random
import re
from itertools import combinations

import pytest

from crease.llm.near_duplicates import near_duplicates, near_duplicates_at

SCHEMA = "doc_id long, text string"


def shingles(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent=80):
    sets = {i: shingles(t, n) for i, t in rows}
    label = {i: i for i in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for a, b in {p for h in holders.values() for p in combinations(sorted(h), 2)}:
        if root(a) != root(b):
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                a, b = sorted((root(a), root(b)))
                label[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_copies_of_many_degrees(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, "two"), (1006, "x y"), (999, "X\tY")]
    for group in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([12, 60, 300]))]
        for copy in range(20):
            edited = [rng.choice(words) if rng.random() < 0.008 * group else w for w in words]
            rows.append((group * 20 + copy, " ".join(edited)))
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "'x' as digest", "2 as hub")
    expected = brute_force(rows, 2)
    assert 20 < len({c for _, c, _ in expected.values()}) < 200
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, words=2).collect()} == expected
    # The same in many small blocks.
    monkeypatch.setattr("crease.llm.near_duplicates.BLOCK_SHINGLES", 1000)
    monkeypatch.setattr("crease.llm.near_duplicates.BLOCK_SIGNATURES", 3)
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, words=2).collect()} == expected


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c")], SCHEMA)
    assert sorted(tuple(r) for r in near_duplicates(twice).collect()) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in near_duplicates_at(spark, root).collect()} == brute_force(rows, 2)
