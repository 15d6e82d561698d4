import os
import random
import re
from collections import Counter

from crease.llm import spelling
from crease.llm.spelling import Acceptor, near_words, one_edit_apart, spelling_variants

SCHEMA = "doc_id long, text string, word string"
TO_LOWER = str.maketrans(spelling.UPPER, spelling.LOWER)


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def brute_force(texts):
    counts = Counter(w.translate(TO_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    form, links = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        links[word] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, links[w], counts.get(form.get(w))) for w, n in counts.items()}


def test_composition_finds_all_pairs_once():
    draw = random.Random(6)
    for _ in range(300):
        words = sorted({"".join(draw.choices("abc", k=draw.randint(2, 6))) for _ in range(25)})
        acceptor = Acceptor(words)
        found = sorted(tuple(sorted(p)) for p in set(one_edit_apart(acceptor, acceptor, "")))
        assert found == [(a, b) for k, a in enumerate(words) for b in words[k + 1 :] if near(a, b)]
        after_a = one_edit_apart(Acceptor(words[::2]), Acceptor(words[1::2]), "a")
        assert set(after_a) == {(a, b) for a in words[::2] for b in words[1::2] if near(a, b) and a[0] == b[0] == "a"}


def test_odd_rows(spark):
    rows = [
        (1, "wonderful " * 200 + "Wonderfull wonderfull wonderfuls wonderfuls", "x"),
        (1, "wonderfull", None),
        (2, None, "x"),
        (3, "", "x"),
        (4, "wondefull wonderfulls,wonderfulls" + " wondefulls" * 2, "x"),
        (5, "Übermut übermut übermuts übermuts ÷÷÷÷÷÷÷ ÷÷÷÷÷÷÷ short short", "x"),
        (6, "onederful " * 20 + "onederfu " * 2 + "nederfu nederfu", "x"),
        (7, "tiebreaka tiebreakb " * 30 + "tiebreakc tiebreakc", "x"),
        (None, "x" * 50_000 + " " + "x" * 50_000 + " " + "x" * 49_999 + " " + "x" * 49_999, "x"),
    ]
    found = spelling_variants(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == brute_force([t for _, t, _ in rows])
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 40)
    draw = random.Random(8)
    words = sorted({"same" + "".join(draw.choices("abcd", k=draw.randint(3, 5))) for _ in range(400)})
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string"), 7).collect()
    assert {tuple(r) for r in found} == {(a, b) for a in words for b in words if near(a, b)}
    assert len(found) == len(set(found))


def test_tables(spark, data_dir):
    for tables in ("sf0.001", "odd"):
        root = os.path.join(data_dir, tables)
        texts = [r.text for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]
        found = {tuple(r) for r in spelling.spelling_variants_at(spark, root).where("n >= 20").collect()}
        counts = Counter(w.translate(TO_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
        assert {(r[0], r[3]) for r in found} == {(w, n) for w, n in counts.items() if n >= 20}
