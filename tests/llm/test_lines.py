import hashlib
import os
import re
from collections import defaultdict

import pytest

from crease.llm.lines import drop_shared_lines, drop_shared_lines_at

SCHEMA = "doc_id long, text string, n_lines string"


def brute_force(rows):
    def key(line):
        line = line.strip(" \t\n\x0b\f\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(holders[key(x)]) > 1 and min(holders[key(x)]) != i)]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_odd_rows(spark):
    rows = [
        (1, "Shared line one\nown line of one\nshort", "x"),
        (2, "  SHARED LINE ONE\t\nshort\nShared line one\r", "x"),
        (3, None, "x"),
        (4, "", "x"),
        (5, "\n\nÉCLAIR ÉCLAIR\n", "x"),
        (6, "Éclair éclair\nÉclair Éclair", "x"),
        (7, " Shared line one", None),
        (8, "repeated repeated\nrepeated repeated", None),
    ]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force([r[:2] for r in rows])
    assert got[2] == ("short", 3, 2)
    assert got[8][2] == 0


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_match_brute_force(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    expected = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (t, n, d) in brute_force(rows).items()}
    assert {r[0]: tuple(r[1:]) for r in drop_shared_lines_at(spark, root).collect()} == expected
