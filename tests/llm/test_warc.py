import gzip
import hashlib
import os

import pytest

from crease.llm.warc import archive_pages_at, read_records, write_archives


def expected(rows):
    first = {}
    for page, html in rows:
        html = (html or "").encode()
        if len(html) >= 100 and page is not None:
            first[html] = min(page, first.get(html, page))
    out = []
    for page, html in rows:
        html = (html or "").encode()
        to = first.get(html, page)
        revisit = page is not None and to != page
        out.append((page, len(html), hashlib.sha256(html).hexdigest(), "revisit" if revisit else "response", to if revisit else None))
    return sorted(out, key=str)


COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def test_odd_rows(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 20
    rows = [(5, "http://a/x y\n", long), (2, None, long), (9, "u", long), (1, "u", "short"), (3, "u", "short"), (4, "u", None)]
    rows += [(6, "u", ""), (9, "u", long), (7, "u", "x" * 3_000_000), (None, "u", "nobody")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as file")
    index = write_archives(pages, str(tmp_path / "warc"))
    records = read_records(index)
    assert sorted((tuple(r) for r in records.select(COLUMNS).collect()), key=str) == expected([(r[0], r[2]) for r in rows])
    assert bytes(records.where("page_id = 2").first().payload) == long.encode()
    # A part of the index reads those records only.
    assert {r.page_id for r in read_records(index.where("page_id in (1, 7)")).collect()} == {1, 7}
    # The files are ordinary archives, with the records at the offsets in the index.
    for row in index.collect():
        with open(row.file.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            assert gzip.decompress(file.read(row.length)).startswith(b"WARC/1.1\r\nWARC-Type: " + row.record_type.encode())


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(pages, str(tmp_path / "warc"))).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tables_round_trip(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()]
    got = archive_pages_at(spark, root)
    assert got.columns == COLUMNS
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows)
