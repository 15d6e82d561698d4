import hashlib
import os
import re

import pytest

from crease.llm.personal_data import find_personal_data, personal_data_at

SCHEMA = "doc_id long, text string, kind string, spans string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def sure_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if passes(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


# All addresses, numbers and keys here are made up for the test.
TEXTS = [
    "write to a.b@mail.example.com, or call +1 (323) 555-9830",
    "a@b.c_d@e.f @@a@b..c a@b.c-_x@y.z%%@q.r",
    "😀 1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.01 é 10.0.0.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 5--3 1",
    "+1 (((( +12 +1 (826) 555-4081 190.137.223.204",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" password=e3b3ed3cc8548923d6',
    "Licensed under version 3.0 of 2015, see section 4.",
    "", None, "\n", "no data at all",
]


def test_sure_matches_and_odd_rows(spark):
    rows = [(k, t, "x", None) for k, t in enumerate(TEXTS)] + [(0, TEXTS[0], None, "x"), (None, TEXTS[3], "x", "x")]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA))
    got = [(r.doc_id, [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.base]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(((i, sure_spans(t)) for i, t, *_ in rows), key=str)
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_runs_take_linear_time(spark):
    rows = [(k, c * 400_000, None, None) for k, c in enumerate(("a", "7", "7 ", "7.", "+7", "a1", "(", "a@", "a.", "_1"))]
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.base] for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == found[2] == [] and len(found[3]) == 100_000


def test_classifier_adds_secrets_and_leaves_clean_texts(spark):
    rows = []
    for k in range(120):
        key = hashlib.sha1(str(k).encode()).hexdigest()
        rows.append((k, f"some words before token = \"{key}\" and after, mail{k}@host{k}.example.com", None, None))
        rows.append((1000 + k, f"the {k}th text of version 3.{k} names order {k * 977} and nothing else", None, None))
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k in range(120):
        assert [(s.kind, s.start, s.base) for s in found[k]][0] == ("secret", 27, False)
        assert found[1000 + k] == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_match_plain_patterns(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = personal_data_at(spark, root).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = sure_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}
        assert r.n_email == sum(s.startswith("email") for s in spans)
