import hashlib
import os
import random
import re

import pytest

from crease.llm.decontaminate import find_benchmark_passages, find_benchmark_passages_at

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(item)
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (of := windows.get(tuple(w[k : k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= of
        out[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


@pytest.mark.parametrize("block_bytes", [16_000_000, 40])
def test_random_word_sequences(spark, block_bytes):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "c,", "Éa"]) for _ in range(n))
    items = [(k, text(rng.randint(1, 9))) for k in range(12)] + [(None, "a a a a a"), (90, None), (91, "!!"), (3, "b b c")]
    docs = [(k, text(rng.randint(0, 60))) for k in range(60)] + [(100, None), (101, ""), (102, items[0][1]), (103, "zz")]
    got = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as items", "2 as n_hit"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=4,
        block_bytes=block_bytes,
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == brute_force(docs, items, 4)
    for r in got:
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_passages(docs, items).collect()] == [(2, 0)]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_match_brute_force(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    read = lambda t, i: [tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(i, "text").collect()]
    expected = brute_force(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert sum(bool(h) for _, h, _ in expected.values()) > 5
    got = {r.doc_id: tuple(r)[1:] for r in find_benchmark_passages_at(spark, root).collect()}
    assert got == {
        i: (n, h, len(f), hashlib.sha256(",".join(f).encode()).hexdigest(), h > 0 and 20 * h >= n)
        for i, (n, h, f) in expected.items()
    }
