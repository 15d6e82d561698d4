"""Token ids of a corpus in compressed binary files.

A file holds the ids of whole documents, one after another, in blocks:

    blocks      each: minimum (4 bytes), values and exceptions (4 each), bit
                width (4); the values less the minimum, cut to the width and
                packed; the exceptions' positions (4 each) and the bits above
                the width (4 each)
    documents   their ids, then their numbers of tokens (8 bytes each)
    index       where each block starts (8 bytes each)
    footer      numbers of documents and of blocks (8 bytes each), b"CREASEID"

Numbers are little-endian. The width is the one that most values of a block
need; the few larger ones are its exceptions.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.batches import small_slices
from crease.llm.files import create, open_file
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

BLOCK = 8192
MAGIC = b"CREASEID"
NO_ID = -(2**63)  # stands for a null document id
_HEADER = struct.Struct("<IIII")
_FOOTER = struct.Struct("<QQ8s")


def pack(ids: np.ndarray, percentile: float = 95) -> bytes:
    """One block of ids."""
    low = int(ids.min())
    rest = (ids - low).astype("<u4")
    width = int(np.partition(rest, k := min(len(rest) - 1, int(len(rest) * percentile / 100)))[k]).bit_length()
    octets = rest.view(np.uint8).reshape(-1, 4)[:, : -(-width // 8)]
    bits = np.unpackbits(octets, axis=1, bitorder="little")[:, :width]
    odd = np.flatnonzero(rest >> width) if width < 32 else np.zeros(0, np.int64)
    return b"".join((
        _HEADER.pack(low, len(ids), len(odd), width),
        np.packbits(bits, bitorder="little").tobytes(),
        odd.astype("<u4").tobytes(),
        (rest[odd] >> width if width < 32 else rest[odd]).astype("<u4").tobytes(),
    ))


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block."""
    low, count, odd, width = _HEADER.unpack_from(block)
    size = -(-count * width // 8)
    # Each value lies within the 8 bytes from the one in which it begins.
    room = block[_HEADER.size : _HEADER.size + size] + bytes(8)
    bits = np.arange(0, count * width, width) if width else np.zeros(count, np.int64)
    ids = np.ndarray((size + 1,), "<u8", room, strides=(1,))[bits >> 3] >> (bits & 7).view(np.uint64)
    ids = (ids & np.uint64((1 << width) - 1)).astype("<u4")
    at, above = np.frombuffer(block, "<u4", 2 * odd, _HEADER.size + size).reshape(2, odd)
    ids[at] |= above << width
    return ids + np.uint32(low)


class TokenFile:
    """Writes documents into one file."""

    def __init__(self, folder: str):
        self.path, self.out = create(folder, ".ids")
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0
        self.docs, self.lengths, self.starts = [], [], []

    def add(self, doc: int, ids: np.ndarray) -> None:
        self.docs.append(doc)
        self.lengths.append(len(ids))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= 64 * BLOCK:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, "<u4")])
        end = len(ids) // BLOCK * BLOCK if whole else len(ids)
        for at in range(0, end, BLOCK):
            self.starts.append(self.out.tell())
            self.out.write(pack(ids[at : min(end, at + BLOCK)]))
        self.waiting, self.n_waiting = [ids[end:]], len(ids) - end

    def close(self) -> dict:
        self._flush(whole=False)
        self.starts.append(self.out.tell())
        for numbers in (self.docs, self.lengths, self.starts):
            self.out.write(np.array(numbers, "<i8").tobytes())
        self.out.write(_FOOTER.pack(len(self.docs), len(self.starts) - 1, MAGIC))
        self.out.close()
        return {"file": self.path, "first_doc": self.docs[0], "n_ids": self.n_ids}


def read_file(path: str) -> Iterator[tuple[int, int, int, list[np.ndarray]]]:
    """Document id, ids before it in the file, number of ids, and the ids in parts; a few blocks are held at a time."""
    with open_file(path) as file:
        size = file.size()
        n_docs, n_blocks, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        tail = 8 * (2 * n_docs + n_blocks + 1)
        numbers = np.frombuffer(file.read_at(tail, size - _FOOTER.size - tail), "<i8")
        docs, lengths, starts = numbers[:n_docs], numbers[n_docs : 2 * n_docs], numbers[2 * n_docs :]

        held, at, block = np.zeros(0, "<u4"), 0, 0
        for doc, length, before in zip(docs.tolist(), lengths.tolist(), (np.cumsum(lengths) - lengths).tolist()):
            parts, missing = [], length
            while missing:
                if at == len(held):
                    upto = min(n_blocks, block + 16)
                    raw = file.read_at(int(starts[upto] - starts[block]), int(starts[block]))
                    cuts = (starts[block : upto + 1] - starts[block]).tolist()
                    held, at, block = np.concatenate([unpack(raw[a:b]) for a, b in zip(cuts, cuts[1:])]), 0, upto
                parts.append(held[at : at + missing])
                at += len(parts[-1])
                missing -= len(parts[-1])
            yield doc, before, length, parts


#: A stop or comma at a word's end that follows another symbol, with which it is one token.
_JOINED_MARK = re.compile(r"[.,](?<=[^\w\s].|_.)(?:\s|\Z)")


class WordCache(dict):
    """Token ids of words as bytes, each encoded once while it stays here."""

    LIMIT = 400_000
    #: ASCII punctuation that always begins a symbol of its own after a letter; an apostrophe may not.
    MARKS = string.punctuation.replace("'", "")

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        vocabulary, suffix = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # whether an id ends a word
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def learn(self, words: list[str]) -> None:
        """Encode words of letters as one text, which takes less time than each by itself."""
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):  # else the words are encoded one by one when they are looked up
                raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.update(zip(part, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))

    def words(self, text: str) -> list[str] | None:
        """Words that give, one after another, the ids of the text. Most are in lower case and without punctuation.

        None if the text has to be encoded as a whole.
        """
        # str.split() also splits at \x1c to \x1f, which tokenizers take for symbols.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return None
        lower = text.lower()
        # Tokenizers join letters with the marks that follow, and then lower them. The other order may give other letters.
        if not (text.isascii() or is_normalized("NFC", text) and is_normalized("NFC", lower)):
            return None
        # A special token may only arise from the text as it is. Sigma's lower case depends on its place.
        if len(lower) == len(text) and not ("<|" in text or "\u03a3" in text or _JOINED_MARK.search(text)):
            text = lower
            for mark, apart in ((". ", " . "), (", ", " , "), (".\n", " . ")):
                text = text.replace(mark, apart)
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text. New words are encoded together, which is faster than one by one."""
        if len(self) > self.LIMIT:
            self.clear()
        rows, new = [], set()
        for text in texts:
            words = self.words(text)
            if words is None:
                rows.append(([self.whole(text)], {}))
                continue
            ids = list(map(self.get, words))
            gaps = {k: words[k] for k, found in enumerate(ids) if found is None} if None in ids else {}
            rows.append((ids, gaps))
            new.update(gaps.values())
        self.learn([word for word in new if word.isalpha()])
        for ids, gaps in rows:
            for k, word in gaps.items():
                ids[k] = self[word]
        return [b"".join(ids) for ids, _ in rows]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(self.MARKS)
        lower = letters.lower()
        # The lower case of some letters has further marks, and is no letter.
        if lower != word and lower.isalpha() and "\u03a3" not in letters:
            marks = word[len(letters) :]
            ids = self[lower] + self[marks] if marks else self[lower]
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def word_cache(vocabulary: str) -> WordCache:
    """One for all tasks of a Python worker, since reading a vocabulary takes time."""
    from tokenizers import Tokenizer

    return WordCache(Tokenizer.from_str(vocabulary))


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    by_word: bool = False,
    file_ids: int = 1 << 25,
) -> DataFrame:
    """Encode all texts and write their ids, in ascending order of document id, into files in ``folder``.

    Each document ends with ``end_id``; a null or empty text is that id
    alone. A file closes after the document that takes it to ``file_ids``
    ids. ``by_word`` encodes each word once and reuses its ids. It is right
    only for tokenizers that lower all letters, drop white space, and join
    neither across it nor from letters to punctuation.
    The order of rows that repeat an id is by text; null ids come first.
    Other columns are ignored.

    Returns the list of files: ``file``, ``first_doc``, ``n_ids`` and
    ``start``, the ids in all files before. It is also saved in ``folder``.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        vocabulary = source.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        cache, end = word_cache(vocabulary), array("I", [end_id]).tobytes()
        file, closed = None, []
        for batch in small_slices(batches):
            texts = batch.column(1).fill_null("").to_pylist()
            encoded = cache.encode(texts) if by_word else map(cache.whole, texts)
            for doc, ids in zip(batch.column(0).fill_null(NO_ID).to_pylist(), encoded):
                file = file or TokenFile(folder)
                file.add(doc, np.frombuffer(ids + end, "<u4"))
                if file.n_ids >= file_ids:
                    closed.append(file.close())
                    file = None
        if file:
            closed.append(file.close())
        cache.clear()  # the worker may go on to tasks of another kind
        yield pa.RecordBatch.from_pylist(closed, pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_ids", pa.int64())]))

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    listed = f"{folder}/files.parquet"
    ordered.mapInArrow(write, "file string, first_doc long, n_ids long").write.parquet(listed)
    files = docs.sparkSession.read.parquet(listed)
    # One row for each file, of millions of ids: few enough to number in one task.
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document in ``files``: its id, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(id_col, pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc, before, length, parts in read_file(path):
                    crc = 0
                    for part in parts:
                        crc = zlib.crc32(part, crc)
                    rows.append((None if doc == NO_ID else doc, start + before, length, crc))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    # A number of partitions keeps Spark from merging these few but heavy rows into one task.
    each = files.select("file", "start").repartition(max(1, files.count()), "file")
    return each.mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def token_files_of(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token files of ``docs`` into the session's shared folder and read every document back."""
    folder = new_folder(docs.sparkSession, "token-ids")
    return read_token_files(write_token_files(docs, tokenizer_file, folder, by_word=True))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_at(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts, positions and checksums of all documents, read back from the files that hold their ids.

    ``tokenizer_file`` is by default word_bpe_49k.json in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    return token_files_of(read_table(spark, root, "documents"), tokenizer_file or default_tokenizer())
