import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm.token_files import WordCache, default_tokenizer, pack, read_token_files, token_files_at, unpack, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.mark.parametrize(
    "ids",
    [[5], [0, 2**32 - 1], [7] * 900, list(range(100)) + [2**31], [2**32 - 1] * 3, [3, 1, 4, 1, 5, 90000]],
)
def test_block_round_trip(ids):
    assert unpack(pack(np.array(ids, "<u4"))).tolist() == ids


def test_outliers_are_exceptions():
    ids = np.array([10, 11, 12, 13] * 500 + [49_000] * 5, "<u4")
    assert len(pack(ids)) < len(ids) / 3


def test_words_give_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(1)
    marks = "aB_.,'s é!9\t\n\r\x0b\x1c\x1f\x85\xa0  ́​Σİ<|endoftext|>"
    words = WordCache(tokenizer)
    for _ in range(3000):
        text = "".join(rng.choice(marks) for _ in range(rng.randint(0, 30)))
        assert words.encode([text]) == [words.whole(text)], repr(text)
    # Capitals that join with a mark only in lower case, and the other way round.
    for text in ("H\u0331 h\u0331", "a T\u0308b", "J\u030c", "W\u030a and more", "\u2126\u0301\u0345 x", "\u212b"):
        assert words.encode([text]) == [words.whole(text)], repr(text)


def expected(rows, tokenizer):
    out, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        out.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_odd_rows(spark, tokenizer, tmp_path):
    rows = [(9, "words " * 30_000), (3, None), (4, ""), (-5, "Repeated"), (7, "Repeated"), (7, "Another"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as file", "1 as start")
    files = write_token_files(docs, default_tokenizer(), str(tmp_path / "ids"), by_word=True, file_ids=5)
    assert files.count() > 2
    assert sorted(tuple(r) for r in read_token_files(files).where("doc_id is not null").collect()) == sorted(expected(rows, tokenizer)[1:])
    assert read_token_files(files).where("doc_id is null").count() == 1


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, default_tokenizer(), str(tmp_path / "ids"))).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tables_round_trip(spark, data_dir, tables, tokenizer):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in token_files_at(spark, root).collect()) == expected(rows, tokenizer)
