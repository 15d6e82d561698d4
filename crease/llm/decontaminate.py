"""Finding benchmark passages in a corpus with an FM-index per shard of text.

Each Arrow batch of documents is a shard. Its words become numbers, a
Burrows-Wheeler transform with wavelet-tree ranks indexes them, and all
benchmark phrases are searched backwards at once. Sampled suffix positions
locate the occurrences, whose spans are merged per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import read_table

#: Maps A-Z to a-z and every other ASCII character but a-z and 0-9 to a space; bytes from 0x80 stay.
_WORD_BYTES = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)
SAMPLE_EVERY = 8


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of ASCII letters and digits and of other characters from U+0080."""
    return text.translate(_WORD_BYTES).split() if text else []


class WaveletRanks:
    """How often a symbol occurs before a position, for arrays of symbols and positions."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = []
        for shift in range(max(1, top.bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.zeros(len(bits) // 64 + 1, np.uint64)
            raw = np.packbits(bits, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((shift, packed, before, len(bits) - int(before[-1])))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(at), at
        for shift, packed, before, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start, end = (
                np.where(one, zeros + (n := self._ones(packed, before, x)), x - n) for x in (start, end)
            )
        return end - start

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & mask)


class FMIndex:
    """Searches phrases in a sequence of symbols; 0 separates pieces and is never matched."""

    def __init__(self, symbols: np.ndarray):
        suffixes = _suffix_array(symbols)
        self.last = symbols[suffixes - 1]
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.ranks = WaveletRanks(self.last, int(symbols.max()))
        # A piece's first position is sampled too, so that no walk leaves its piece.
        self.rows = np.flatnonzero((suffixes % SAMPLE_EVERY == 0) | (self.last == 0))
        self.positions = suffixes[self.rows]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase; phrases are rows, filled up with 0 on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.flatnonzero((phrases[:, -1] > 0) & (phrases[:, -1] < len(self.smaller) - 1))
        high[np.setdiff1d(np.arange(len(phrases)), live)] = 0
        for column in phrases.T[::-1]:
            live = live[column[live] > 0]
            symbol = column[live]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            for edge in (low, high):
                edge[live] = self.smaller[symbol] + self.ranks.rank(symbol, edge[live])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back in the text up to a sampled one."""
        found, open_, rows = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows.copy()
        steps = 0
        while len(open_):
            k = np.searchsorted(self.rows, rows)
            hit = (k < len(self.rows)) & (self.rows[np.minimum(k, len(self.rows) - 1)] == rows)
            found[open_[hit]] = self.positions[k[hit]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return found


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling. Separators differ from each other, so no comparison passes one."""
    breaks = symbols == 0
    n, rank = len(symbols), symbols + int(breaks.sum())
    rank[breaks] = np.arange(breaks.sum())
    step = 0
    while True:
        ahead = np.zeros(n, np.int64)
        if step:
            ahead[: max(0, n - step)] = rank[step:] + 1
        key = rank * (n + int(symbols.max()) + 2) + ahead
        order = np.argsort(key)
        ranked = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if ranked[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = ranked
        step = max(1, step * 2)


class Phrases:
    """The distinct windows of some benchmark items, with their words as numbers from 1."""

    def __init__(self, items: list[tuple[str, bytes | None]], size: int):
        self.items = sorted({i for i, _ in items if i is not None})
        number, self.vocabulary, windows = {x: k for k, x in enumerate(self.items)}, {}, {}
        for item, text in items:
            codes = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text))
            for k in range(max(1, len(codes) - size + 1) if codes else 0):
                of = windows.setdefault(codes[k : k + size], set())
                if item is not None:
                    of.add(number[item])
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.rows = np.zeros((len(windows), size), np.int64)
        for row, w in zip(self.rows, windows):
            row[size - len(w) :] = w
        self.owners = [np.array(sorted(x), np.int64) for x in windows.values()]
        self.base = len(self.vocabulary) + 1
        a, b = self.rows[:, :-1], self.rows[:, 1:]
        self.pairs = np.unique((a * self.base + b)[(a > 0) & (b > 0)])
        self.singles = np.unique(self.rows[self.lengths == 1, -1])

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in a sequence of word numbers (0: a word of no item): window and start."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.rows) or not len(codes):
            return none
        # Text is cut where two neighbouring words are neighbours in no item; only what may match is indexed.
        at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        joined = np.zeros(len(codes) + 1, bool)  # with the word before
        if len(self.pairs):
            pair = codes[at] * self.base + codes[at + 1]
            k = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[at[self.pairs[k] == pair] + 1] = True
        kept = joined[:-1] | joined[1:]
        if len(self.singles):
            kept |= np.isin(codes, self.singles)
        origin = np.flatnonzero(kept)
        firsts = np.flatnonzero(~joined[origin])
        long_enough = np.diff(np.append(firsts, len(origin))) >= self.lengths.min()
        piece = np.cumsum(~joined[origin]) - 1
        origin = origin[long_enough[piece]] if len(origin) else origin
        if not len(origin):
            return none
        firsts = np.flatnonzero(~joined[origin])
        symbols = np.append(np.insert(codes[origin], firsts, 0), 0)
        origin = np.append(np.insert(origin, firsts, -1), -1)
        index = FMIndex(symbols)
        low, high = index.search(self.rows)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return window, origin[index.locate(rows)]


def _search(phrases: Phrases):
    """Adds to each document's spans and items those of ``phrases``."""

    def shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, ends, get = [], [0], phrases.vocabulary.get
        for text in batch.column("text"):
            found = words(text.as_py())
            codes += [np.fromiter(map(get, found, repeat(0)), np.int64, len(found)), np.zeros(1, np.int64)]
            ends.append(ends[-1] + len(found) + 1)
        ends = np.array(ends)
        window, start = phrases.find(np.concatenate(codes))
        doc = np.searchsorted(ends, start, "right") - 1
        spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
        order = np.lexsort((start, doc))
        cuts = np.flatnonzero(np.diff(doc[order])) + 1
        for part in np.split(order, cuts) if len(order) else []:
            d = int(doc[part[0]])
            begin = start[part] - ends[d]
            spans[d] = merged(spans[d] + [{"start": int(a), "end": int(b)} for a, b in zip(begin, begin + phrases.lengths[window[part]])])
            owners = np.unique(np.concatenate([phrases.owners[w] for w in np.unique(window[part])]))
            items[d] = sorted({*items[d], *(phrases.items[k] for k in owners)})
        new = {"n_words": np.diff(ends) - 1, "spans": spans, "items": items}
        return pa.RecordBatch.from_arrays(
            [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
            schema=batch.schema,
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield shard(batch)

    return search


def merged(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans joined, in ascending order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Where ``window`` consecutive words of a benchmark item occur in each document.

    An item of fewer words, but not none, is looked for as a whole. Returns
    one row per document row: the id, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``spans`` (word positions, end exclusive, merged) and
    ``items`` (ids of the items found, as text, sorted).

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of
    text, each searched in turn, so it may be of any size. Null and empty
    texts have no words. An item with a null id is searched for but not
    listed; repeated items and documents are treated like others. Further
    columns are ignored.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        phrases = Phrases([(r.item, bytes(r.text) if r.text is not None else None) for r in part], window)
        found = found.mapInArrow(_search(phrases), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), "spans", "items")


def is_contaminated():
    """A document of which at least a twentieth of the words lies inside benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def find_benchmark_passages_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, words inside benchmark passages, and the items they come from."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
