import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm.language import LanguageModel, identify, identify_at, trained_on
from crease.llm.language import train as train_languages
from crease.llm.samples import training_texts
from crease.llm.text_quality import score_quality, score_quality_at, train

# Made-up texts, not taken from any corpus.
ODD = [(1, None), (2, ""), (3, "12 345 !?"), (4, "a"), (5, "é" * 70_000), (6, "The cat. " * 9)]


@pytest.fixture(scope="module")
def documents(spark, medium):
    return spark.read.parquet(f"{medium}/documents.parquet")


def test_backpropagation_matches_numerical_gradients():
    model = LanguageModel(["x", "y", "z"], hidden=3)
    weights = [model.ahead.table, model.ahead.state, model.back.table, model.back.state]
    rng = np.random.default_rng(1)
    data, upstream = rng.integers(1, 5, (9, 4)).astype(np.uint8), rng.normal(size=(9, 3, 4)).astype(np.float32)
    for gru in (model.ahead, model.back):
        trace = []
        gru.forward(data, trace)
        for weight, gradient in zip((gru.table, gru.state), gru.backward(data, trace, upstream)):
            for at in [(0, 1), (4, 2), (8, 2)]:
                kept, losses = weight[at], []
                for step in (1e-2, -1e-2):
                    weight[at] = kept + step
                    losses.append(float((gru.forward(data).astype(float) * upstream).sum()))
                weight[at] = kept
                assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, abs=0.02)
    assert len(weights) == 4


def test_held_out_languages_are_found(spark, medium, documents):
    found = identify_at(spark, medium).join(documents, "doc_id").where("held_out and lang is not null").toPandas()
    assert len(found) > 150
    assert (found.lang_pred == found.lang).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_rare_languages_are_learned(spark):
    # Made-up texts: two common languages, and three with one lettered text each.
    common = spark.range(20_000).selectExpr("id", "'some words here' as text", "if(id % 2 = 0, 'aa', 'bb') as label")
    rare = [(20_000 + k, text, label) for k, label in enumerate(("cc", "dd", "ee")) for text in ("andere woorden", "12 345")]
    labelled = common.union(spark.createDataFrame(rare, "id long, text string, label string"))
    assert train_languages(labelled, rows=100).languages == ["aa", "bb", "cc", "dd", "ee"]
    assert len(train_languages(labelled, rows=2).languages) == 5
    got = [label for _, label in training_texts(labelled, 100, 50, even=True)]
    assert len(got) == 100 and got.count("aa") == 47 and got.count("cc") == 2


def test_long_texts_are_learned_to_their_end(spark):
    # Made-up texts that differ only far behind their beginning.
    rows = [(k, "same " * 10_000 + ("fine " if k % 2 else "poor ") * 10_000, k % 2) for k in range(20)]
    labelled = spark.createDataFrame([*rows, (20, "short", 1)], "id long, text string, label int")
    got = training_texts(labelled, 100, 2000)
    assert ("short", 1) in got and max(len(text) for text, _ in got) < 2000 + 20
    assert all(text.startswith("same ") and text.endswith(("fine ", "poor ")) for text, _ in got if text != "short")
    scores = {r.id: r.score for r in score_quality(labelled, train(labelled)).collect()}
    assert min(scores[k] for k in range(1, 20, 2)) > 0.5 > max(scores[k] for k in range(0, 20, 2))


def test_language_of_odd_rows(spark, documents):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as lang_pred")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, trained_on(documents)).collect()}
    assert {i for i, (lang, _) in got.items() if lang == "und"} == {1, 2, 3}
    assert got[6][0] == "en"
    assert identify(docs.limit(0), None).count() == 0
    assert {r.lang_pred for r in identify(docs, trained_on(documents.limit(0))).collect()} == {"und"}


def test_held_out_quality_is_ranked(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = score_quality_at(spark, root).join(labels, "doc_id").where("held_out and quality is not null").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.97
    assert good.predicted.mean() > 0.97 and bad.predicted.mean() < 0.2


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' as score")
    none = train(spark.createDataFrame([], "id long, text string, label int"))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    labelled = [(k, "good words here" if k % 2 else "bad !! stuff", k % 2) for k in range(40)] + [(50, None, 1), (51, "x", None)]
    model = train(spark.createDataFrame(labelled, "id long, text string, label int"))
    got = [r.score for r in score_quality(docs, model).collect()]
    assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got)
    assert got[0] == got[1]
    assert score_quality(docs.limit(0), model).agg(F.count("score")).first()[0] == 0


def test_numerals_are_no_letters(spark, documents):
    docs = spark.createDataFrame([(1, "\u00b2 \u00bd \u2460 \u2167 12"), (2, "a")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in identify(docs, trained_on(documents)).collect()} == {1: True, 2: False}
