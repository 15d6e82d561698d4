"""Stretches of words that repeat with a period, found by longest common extensions.

A run of period q agrees with itself when it is moved by q words. Every run
has a Lyndon root: the longest Lyndon word at some position, in the order of
words or in the reverse one. Each root is therefore tried as a candidate. How
far it extends in both directions follows from the suffix trees of the text
and of its reversal: the common extension of two positions is the depth of
the lowest common ancestor of their leaves.

Trees are built only for stretches in which runs are possible. A run of at
least 12 words consists of 6-word sequences that occur twice within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.batches import small_slices
from crease.llm.shingles import mixed
from crease.sources.tables import read_table

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class SuffixTree:
    """Ukkonen's tree of a sequence of the numbers 1 to ``size - 1``. An end mark of 0 is added."""

    def __init__(self, letters: list[int], size: int):
        self.text, self.size = [*letters, 0], size
        text, count = self.text, 1
        begins, ends, links = [0], [0], [0]  # of each node: its edge's part of the text, and its suffix link
        self.children = children = {}  # node * size + first letter of the edge -> node
        whole = len(text)
        node = edge = reach = waiting = 0
        for at, letter in enumerate(text):
            waiting += 1
            last = 0
            while waiting:
                if not reach:
                    edge = at
                key = node * size + text[edge]
                child = children.get(key)
                if child is None:
                    children[key] = count
                    begins.append(at), ends.append(whole), links.append(0)
                    count += 1
                    if last:
                        links[last] = node
                    last = 0
                else:
                    begin = begins[child]
                    length = (ends[child] if ends[child] < at + 1 else at + 1) - begin
                    if reach >= length:
                        edge += length
                        reach -= length
                        node = child
                        continue
                    if text[begin + reach] == letter:
                        if last:
                            links[last] = node
                        reach += 1
                        break
                    children[key] = split = count
                    begins.append(begin), ends.append(begin + reach), links.append(0)
                    begins[child] = begin + reach
                    children[split * size + letter] = count + 1
                    children[split * size + text[begin + reach]] = child
                    begins.append(at), ends.append(whole), links.append(0)
                    count += 2
                    if last:
                        links[last] = split
                    last = split
                waiting -= 1
                if node:
                    node = links[node]
                elif reach:
                    reach -= 1
                    edge = at - waiting + 1
        self.lengths = np.array(ends) - np.array(begins)

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of their leaves, and the depth of the lowest common ancestor of each leaf and the next.

        Letters are in their order, or in the reverse one; the end mark always comes first.
        """
        keys = np.fromiter(self.children.keys(), np.int64, len(self.children))
        nodes = np.fromiter(self.children.values(), np.int64, len(self.children))
        parent, letter = keys // self.size, keys % self.size
        # Pushed last, the first child comes off the stack first.
        order = np.lexsort((np.where(letter == 0, self.size, letter) if backwards else -letter, parent))
        edges = np.searchsorted(parent[order], np.arange(len(self.lengths) + 1)).tolist()
        below, lengths = nodes[order].tolist(), self.lengths.tolist()
        depth, above = [0] * len(lengths), [0] * len(lengths)
        stack, leaves, shared, turned = below[edges[0] : edges[1]], [], [], False
        whole = len(self.text)
        while stack:
            node = stack.pop()
            if turned:
                shared.append(above[node])
            deep = depth[node] = above[node] + lengths[node]
            first, last = edges[node], edges[node + 1]
            turned = first == last
            if turned:
                leaves.append(whole - deep)
            else:
                for child in below[first:last]:
                    above[child] = deep
                stack += below[first:last]
        return np.array(leaves), np.array(shared, np.int32)


class Extensions:
    """How many letters from two positions on are equal, for arrays of positions."""

    def __init__(self, leaves: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [shared]  # the smallest of 1, 2, 4 ... neighbours
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``a`` and ``b`` must differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            found[rows] = np.minimum(self.least[k][low[rows]], self.least[k][high[rows] - (1 << k)])
        return found


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each position: the way to the next smaller suffix."""
    ranks, n = rank.tolist(), len(rank)
    after = [n] * n
    for at in range(n - 2, -1, -1):
        other, own = at + 1, ranks[at]
        while other < n and ranks[other] > own:
            other = after[other]
        after[at] = other
    return np.array(after) - np.arange(n)


def runs_of(letters: np.ndarray, least: int) -> np.ndarray:
    """(start, length, period) of each run of at least ``least`` letters and two periods, by start and period."""
    n = len(letters)
    _, compact = np.unique(letters, return_inverse=True)
    compact, size = compact + 1, int(compact.max()) + 2
    tree = SuffixTree(compact.tolist(), size)
    leaves, shared = tree.tour()
    ahead = Extensions(leaves, shared)
    reverse_rank = np.empty(n + 1, np.int64)
    reverse_rank[tree.tour(backwards=True)[0]] = np.arange(n + 1)
    del tree
    back = Extensions(*SuffixTree(compact[::-1].tolist(), size).tour())

    at = np.tile(np.arange(n), 2)
    period = np.concatenate((lyndon_lengths(ahead.rank[:n]), lyndon_lengths(reverse_rank[:n])))
    inside = at + period < n
    at, period = at[inside], period[inside]
    # Reversed, the letter before a position stands at n minus the position; the end mark at n ends all.
    before = back(n - at, n - at - period)
    found = np.column_stack((at - before, before + period + ahead(at, at + period), period))
    return np.unique(found[found[:, 1] >= np.maximum(least, 2 * period)], axis=0)[:, :3]


def repetitive_stretches(letters: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches that may hold a run of ``least`` letters. ``texts`` numbers the text of each letter.

    Half of such a run occurs in it twice, so all its letters lie in sequences
    of that length that its stretch has twice. What does not is cut out, again
    and again, until nothing changes.
    """
    size = least // 2
    places, part = np.arange(len(letters)), texts
    hashes = mixed(letters.astype(np.uint64))
    while True:
        if len(places) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        gram = np.zeros(len(places) - size + 1, np.uint64)
        for k in range(size):
            gram = gram * np.uint64(0x9E3779B97F4A7C15) + hashes[places[k : len(gram) + k]]
        whole = np.flatnonzero(part[: len(gram)] == part[size - 1 :])
        gram = mixed(gram[whole] + mixed(part[whole].astype(np.uint64)))
        order = np.argsort(gram)
        same = gram[order][1:] == gram[order][:-1]
        twice = whole[order[np.append(False, same) | np.append(same, False)]] if len(whole) else whole
        cover = np.zeros(len(places) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + size, -1)
        kept = np.cumsum(cover[:-1]) > 0
        if kept.all():
            edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            ends = np.append(edges[1:], len(part))
            long = ends - edges >= least
            return places[edges[long]], places[ends[long] - 1] + 1
        # A gap or a former border separates the stretches that are left.
        places, part = places[kept], part[kept]
        part = np.cumsum(np.append(True, (np.diff(places) > 1) | (part[1:] != part[:-1])))


def periodic_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Runs of each text's words, and the text with each run cut to its first period.

    A run is a stretch of at least ``least`` (4 or more) words whose smallest
    period is at most half of it, and which no neighbouring word extends.
    Words are separated by ASCII blanks and numbered from 0; case counts.
    Returns one row per input row: the id, ``runs`` (by start and period) and
    ``collapsed``: the words joined by one blank, without those that a run
    contains after its first period.

    A null or empty text has no runs and an empty ``collapsed``. Repeated rows
    and null ids are judged like others. Other columns are ignored. A task holds
    a few megabytes of texts, or one text that is longer.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            runs, collapsed = _runs_in([t.split() if t else [] for t in batch.column(1).to_pylist()], least)
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, collapsed], names=[id_col, "runs", "collapsed"])

    kept = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    schema = kept.select(id_col, F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return kept.mapInArrow(find, schema)


def _runs_in(texts: list[list[bytes]], least: int) -> tuple[pa.Array, pa.Array]:
    numbers: dict[bytes, int] = {}
    counts = np.array([len(words) for words in texts])
    starts = np.cumsum(counts) - counts
    letters = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    found: list[list[dict]] = [[] for _ in texts]
    repeated = np.zeros(len(letters) + 1, np.int64)
    for begin, end in zip(*repetitive_stretches(letters, np.repeat(np.arange(len(texts)), counts), least)):
        owner = int(np.searchsorted(starts, begin, "right")) - 1
        for start, length, period in runs_of(letters[begin:end], least).tolist():
            repeated[begin + start + period] += 1
            repeated[begin + start + length] -= 1
            found[owner].append({"start": int(begin - starts[owner]) + start, "length": length, "period": period})
    dropped = np.cumsum(repeated) > 0
    collapsed = []
    for words, start, runs in zip(texts, starts.tolist(), found):
        if runs:
            words = [w for w, drop in zip(words, dropped[start : start + len(words)].tolist()) if not drop]
        collapsed.append(b" ".join(words))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())


def run_summary(found: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest run, and hashes of all runs and of the collapsed text."""
    # The greatest length, then the smallest start, then the smallest period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def periodic_words_at(spark: SparkSession, root: str) -> DataFrame:
    """Periodic runs of words in every document of a folder."""
    return run_summary(periodic_words(read_table(spark, root, "documents")))
