import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm.mixing import find_topics, largest_size, missed, mix, mix_at, rake, targets_of, word_profile

SCHEMA = "doc_id long, text string, source string, lang string"


def test_raking_meets_all_margins():
    rng = np.random.default_rng(2)
    tokens = rng.integers(1, 1000, 60).astype(float)
    codes = [np.arange(60) % 3, np.arange(60) // 3 % 4, np.arange(60) // 12]
    targets = [np.array([0.2, 0.3, 0.5]), np.full(4, 0.25), np.array([0.1, 0.1, 0.2, 0.3, 0.3])]
    for most in (np.inf, 1):
        weights = rake(tokens, codes, [5000 * t for t in targets], most)
        assert weights.max() <= most
        for code, target in zip(codes, targets):
            assert np.allclose(np.bincount(code, tokens * weights), 5000 * target)


def test_odd_rows(spark):
    rows = [(k, "some words here", "big" if k % 3 else "small", "en") for k in range(300)]
    rows += [(900, None, None, None), (901, "", "big", "en"), (902, "x", None, None), (902, "x", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as topic", "0 as weight")
    got = {r.doc_id: r for r in mix(docs).collect()}
    assert len(got) == 303
    assert not got[900].sampled and not got[901].sampled
    assert 0 < got[1].probability < got[0].probability <= 1
    assert mix(docs.limit(0)).count() == 0


def test_a_rare_value_does_not_shrink_the_sample(spark):
    rows = [(k, "some words here", "ab"[k % 2], "en") for k in range(2000)]
    docs = spark.createDataFrame([*rows, (2000, "some words here", "rare", None)], SCHEMA)
    found = {r.doc_id: r.probability for r in mix(docs).collect()}
    assert sum(found.values()) > 0.95 * len(found)
    assert found[2000] > 0.95


def test_every_source_has_a_target(spark):
    # One source has half of all documents, and a hundred others have the rest.
    rows = [(k, "some words here", f"site{k % 100}" if k % 2 else "big", None if k // 100 % 4 else "(none)") for k in range(20_000)]
    found = mix(spark.createDataFrame(rows, SCHEMA))
    kept = {r.source: r.n for r in found.groupBy("source").agg(F.sum("probability").alias("n")).collect()}
    small = [n for source, n in kept.items() if source != "big"]
    assert len(small) == 50 and np.allclose(small, np.mean(small), rtol=0.02)
    assert kept["big"] == pytest.approx(np.mean(small) * 50**0.5, rel=0.05) and np.mean(small) > 150


def test_targets_add_up_and_keep_to_what_there_is():
    held = np.array([1.0, 4, 100, 10_000])
    for size in (3, 50, 300, 10_105):
        targets = targets_of(held, 0.5, size)
        assert targets.sum() == pytest.approx(size) and (targets <= held + 1e-9).all()
    assert largest_size(np.array([1.0, 4, 2500, 10_000]), 0.5, 0.02) == pytest.approx(1 + 4 + 2500 + 5000)


def test_missed_targets_are_measured():
    codes, targets = [np.array([0, 1]), np.array([0, 1])], [np.array([1.0, 9]), np.array([9.0, 1])]
    assert missed(np.ones(2), rake(np.ones(2), codes, targets), codes, targets) > 0.5


def test_topics_know_the_mean_of_every_language(spark):
    rows = [(k, f"some words {k % 7}", "a", "en") for k in range(3000)]
    rare = [(3000 + k, f"{'x ' * 9000} andere woorden {k}", "a", lang) for k, lang in enumerate(["nl", "", None, "nl"])]
    docs = spark.createDataFrame(rows + rare, SCHEMA).withColumn("text", F.col("text").cast("binary"))
    topics = find_topics(docs, k=3, rows=20)
    assert set(topics.usual) == {"en", "nl", "", None}
    mean = np.mean([word_profile(r[1].encode())[0] for r in (rare[0], rare[3])], axis=0)
    assert np.allclose(topics.usual["nl"], topics.centres @ mean, atol=1e-5)


def test_topics_are_the_middle_of_all_texts(spark):
    themes = ["ball bat run pitch", "flour egg oven salt", "ship sail wind port", "court law judge case"]
    rng = np.random.default_rng(5)
    texts = [f"{themes[k % 4]} {' '.join(f'word{w}' for w in rng.integers(0, 40, 6))}" for k in range(1200)]
    docs = spark.createDataFrame([(k, t, "a", "en") for k, t in enumerate(texts)], SCHEMA).withColumn("text", F.col("text").cast("binary"))
    topics = find_topics(docs, k=4, rows=30)
    profiles = np.array([word_profile(t.encode())[0] for t in texts])
    nearest = np.array([topics.nearest("en", row) for row in profiles])
    for k, centre in enumerate(topics.centres):
        middle = (profiles - profiles.mean(axis=0))[nearest == k].sum(axis=0)
        assert centre @ middle / np.linalg.norm(middle) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_expected_margins_follow_their_targets(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    found = mix_at(spark, root).cache()
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    for d in ("source", "lang", "topic"):
        rows = found.groupBy(d).agg(F.sum("n_tokens").alias("n"), F.sum(F.col("n_tokens") * F.col("probability")).alias("e")).collect()
        total = sum(r.n for r in rows)
        rows = [r for r in rows if r.n >= 0.02 * total]
        have, want = np.array([r.e for r in rows]), np.array([r.n for r in rows]) ** 0.5
        assert np.allclose(have / have.sum(), want / want.sum(), atol=0.02)
    kept = found.where("sampled").agg(F.sum("n_tokens")).first()[0]
    expected = found.agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    assert kept == pytest.approx(expected, rel=0.25)
