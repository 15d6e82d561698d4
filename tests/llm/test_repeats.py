import hashlib
import os
import random

import numpy as np
import pytest

from crease.llm.repeats import drop_repeated_passages, drop_repeated_passages_at, first_holders, snippets


def brute_force(rows, length):
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1):
            part = raw[k : k + length]
            first[part] = min(i, first.get(part, i))
    out = {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw) + 1)
        for k in range(len(raw) - length + 1):
            if first[raw[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(1 for k in range(len(raw)) if gone[k] and not (k and gone[k - 1]))
        out[i] = (len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [20, 300, 10**6])
def test_merged_orders_find_the_first_holder(shard_bytes):
    rng = random.Random(shard_bytes)
    texts = [bytes(rng.choice(b"\0ab\xff") for _ in range(rng.randint(6, 40))) for _ in range(60)]
    docs = np.array([rng.randint(0, 30) for _ in texts])
    got, starts = first_holders(texts, docs, 6, shard_bytes)
    for text, start in zip(texts, starts):
        want = [min(d for d, t in zip(docs, texts) if text[k : k + 6] in t) for k in range(len(text) - 5)]
        assert got[start : start + len(want)].tolist() == want


def test_short_phrases_in_common_bring_no_texts_together():
    rng = random.Random(3)
    texts = [rng.randbytes(200) + b"in the course of the" + rng.randbytes(200) for _ in range(200)]
    anchors = [set(snippets(text, 50)[0].tolist()) for text in texts]
    assert len(set().union(*anchors)) == sum(len(a) for a in anchors)


def collected(found):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found.collect()}


def test_odd_rows(spark):
    rng = random.Random(6)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(15, 90))) for _ in range(12)]
    rows = [(k, "".join(rng.choice(passages)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 6)))) for k in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 500), (103, "x" * 49), (104, "x" * 50), (-1, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as anchor")
    for length in (50, 20):
        assert collected(drop_repeated_passages(docs, length=length)) == brute_force(rows, length)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in drop_repeated_passages_at(spark, root).collect()} == brute_force(rows, 50)
