"""Web archives: written with an index, read by byte ranges.

Pages go into WARC files of separately compressed records. An index row per
record has its file, offset, length, URL and payload digest. Readers select
index rows, sort them by place and fetch neighbouring records in one read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.files import create, open_file
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

FILE_BYTES = 64_000_000
READ_BYTES, READ_GAP = 8_000_000, 64_000
INDEX = "page_id long, url string, payload_digest string, record_type string, refers_to long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def encode_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed WARC record. A revisit has the HTTP header of its response, but no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    lines.append(f"WARC-Record-ID: <urn:page:{'none' if page is None else page}>")
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", url))
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if refers_to is None:
        block += payload
    else:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def decode_record(raw: bytes) -> dict:
    """The fields and payload of a record; the digest is that of the payload as it was read."""
    text = gzip.decompress(raw)
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if "none" in fields[name] else int(fields[name][10:-1])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To") if revisit else None,
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100, date: str | None = None) -> DataFrame:
    """Write a record for each row of (page_id, url, html) and return the index, which is saved in ``folder`` too.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one
    with the smallest id is a response and the others revisit it. A null
    html is an empty payload; a null url has no header. Rows that repeat an
    id and payload are of the same type. Pages without id are responses.
    Other columns are ignored.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")
    )
    hashed = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = (
        hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where(F.col("refers_to") < F.col("last"))
        # Another key than the grouping's, so that both sides are shuffled and Spark can split a very common payload.
        .select(F.unhex("digest").alias("key"), "refers_to")
    )
    # Decided on ids and digests; the pages themselves are shuffled once, by their own id.
    revisits = (
        hashed.join(firsts, F.unhex("digest") == F.col("key"))
        .where(F.col("page_id") > F.col("refers_to"))
        .groupBy("page_id", "digest").agg(F.min("refers_to").alias("refers_to"))
    )
    typed = (
        pages.withColumn("digest", F.sha2("html", 256))
        .join(revisits, ["page_id", "digest"], "left")
        .select("page_id", "url", "html", "digest", "refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, rows = None, None, []

        def finished() -> pa.RecordBatch:
            # A file's index rows follow once it is complete, so that none points into an unfinished file.
            nonlocal out, rows
            out.close()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), index_types)]
            out, rows = None, []
            return pa.RecordBatch.from_arrays(columns, names=index_names)

        for batch in batches:
            for page, url, html, digest, refers_to in zip(*batch.columns):
                if out is None:
                    path, out = create(folder, ".warc.gz")
                page, url, digest, refers_to = page.as_py(), url.as_py(), digest.as_py(), refers_to.as_py()
                record = encode_record(page, url, html.as_py(), digest, refers_to, date)
                kind = "response" if refers_to is None else "revisit"
                rows.append((page, url, digest, kind, refers_to, path, out.tell(), len(record)))
                out.write(record)
                if out.tell() >= FILE_BYTES:
                    yield finished()
        if out is not None:
            yield finished()

    names = [part.split(" ") for part in INDEX.split(", ")]
    index_names = [n for n, _ in names]
    index_types = [pa.int64() if t == "long" else pa.string() for _, t in names]
    typed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/index.parquet")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to.

    Each task takes a stretch of the archives in their own order. Records
    less than READ_GAP bytes apart come with one read of up to READ_BYTES.
    """

    def fetch(path: str, places: list[tuple[int, int]]) -> Iterator[dict]:
        begin = places[0][0]
        with open_file(path) as file:
            raw = file.read_at(places[-1][0] + places[-1][1] - begin, begin)
        for offset, length in places:
            yield decode_record(raw[offset - begin : offset - begin + length])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        path, places = None, []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if places and (
                    file != path
                    or offset - sum(places[-1]) > READ_GAP
                    or offset + length - places[0][0] > READ_BYTES
                ):
                    yield path, places
                    places = []
                path = file
                places.append((offset, length))
        if places:
            yield path, places

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, places in ranges(batches):
            yield pa.RecordBatch.from_pylist(list(fetch(path, places)), schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[t]) for n, t in (part.split(" ") for part in RECORD.split(", "))])
    # By the size of the records: to Spark, these short rows would look like work for one task.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // (2 * READ_BYTES)
    placed = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, RECORD)


def archive_pages_at(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the session's shared folder and report every record as read back."""
    index = write_archives(read_table(spark, root, "pages"), new_folder(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
