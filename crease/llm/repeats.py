"""Removal of passages that repeat across documents, by merged suffix orders.

A passage of ``length`` bytes belongs to the bucket that its smallest hashed
piece (its anchor) names, so equal passages meet. An anchor is about half as
long as a passage: the more text there is, the more shorter pieces are found
in several documents by chance. Texts are cut into
snippets of neighbouring passages with one anchor; only those whose anchor is
found in several documents go on. A bucket's snippets are indexed in shards of
bounded size, each by its Burrows-Wheeler transform. Merging two transforms
refines their interleave, several bytes at a time. The intervals of suffixes
that still agree after ``length`` bytes are the repeated passages.

Texts are shuffled once, into parts of some megabytes. Each part is read three
times: to list its anchors, to cut out the snippets, and to remove what repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.shingles import mixed
from crease.sources.tables import read_table

PIECE = 16
PART_BYTES, SHARD_BYTES = 8_000_000, 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_PLACE = 0xFFFFFFFF


def snippets(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash of the bytes, first and last passage start of each snippet of a text of ``length`` bytes or more."""
    eights = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    pieces = mixed(eights[:-8] * _FACTOR + (eights[8:] ^ (eights[8:] >> _HALF)) * np.uint64(0xD6E8FEB86659FD93))
    more = max(0, min(8, length // 2 - PIECE))  # an anchor is two pieces that overlap
    low = mixed(pieces[:-more] * _FACTOR + pieces[more:]) if more else pieces
    width, reach = length - PIECE - more + 1, 1  # the smallest of ``width`` neighbours, from those of half as many
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    cuts = -(-np.diff(first, append=len(low)) // width)
    if cuts.max() > 1:  # text that repeats itself: cut to the length that others have at most
        first = np.repeat(first, cuts) + width * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    last = np.append(first[1:], len(low)) - 1
    end = last + length - PIECE
    content = (end - first).astype(np.uint64)
    for at in range(0, length + width - 1, PIECE):
        content = content * _FACTOR + pieces[np.minimum(first + at, end)]
    return mixed(low[first]), content, first, last


def _sorted_by(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under 2**31 in ascending order, and the place that each had."""
    packed = (keys << 32) | np.arange(len(keys))
    packed.sort()  # far cheaper than an argsort
    return packed >> 32, packed & _PLACE


class SuffixOrder:
    """The positions of a circular text in the order of their next symbols.

    A symbol stands for ``width`` bytes, so the next one of a position is
    ``width`` further on. ``links`` has the symbol before each place of the
    order together with that place, sorted: the order of the texts that begin
    one symbol earlier.
    """

    def __init__(self, positions: np.ndarray, links: np.ndarray):
        self.positions, self.links = positions, links

    @classmethod
    def of(cls, symbols: np.ndarray, width: int, depth: int, offset: int) -> SuffixOrder:
        found, order = _sorted_by(symbols)
        ranked = np.cumsum(np.diff(found, prepend=found[0]) != 0)
        reach = width
        while reach < depth and ranked[-1] < len(order) - 1:
            rank = np.empty_like(ranked)
            rank[order] = ranked
            earlier = (order - reach) % len(order)  # in the order of what follows after ``reach`` bytes
            found, place = _sorted_by(rank[earlier])
            order, rest = earlier[place], ranked[place]
            ranked = np.cumsum((np.diff(found, prepend=found[0]) != 0) | (np.diff(rest, prepend=rest[0]) != 0))
            reach *= 2
        symbol, place = _sorted_by(symbols[order - width])
        return cls(order + offset, (symbol << 32) | place)

    def merge(self, other: SuffixOrder, passes: int) -> tuple[SuffixOrder, np.ndarray]:
        """Both orders as one, and where an interval of suffixes that agree in ``passes`` symbols begins.

        Sorting the interleave by the symbols before, again and again, sorts
        it by one symbol more each time. Each side is in that order already,
        so a pass only merges two sorted runs. No suffix is compared with another.
        """
        n = len(self.links)
        of_other = np.repeat([False, True], [n, len(other.links)])
        begins = np.zeros(len(of_other), bool)
        begins[0] = True
        key = np.empty(len(of_other), np.int64)
        sides = ((self, key[:n], 0), (other, key[n:], 1))
        for _ in range(passes):
            interval = np.cumsum(begins, dtype=np.uint32) << np.uint32(1)
            for order, run, side in sides:
                order.link_to(interval[of_other == side] | np.uint32(side), run)
            key.sort(kind="stable")  # linear for two sorted runs
            of_other = (key & 1).astype(bool)
            key >>= 1
            begins[1:] = key[1:] != key[:-1]
        positions = np.empty(len(of_other), np.int64)
        for order, run, side in sides:
            positions[of_other == side] = order.positions
            order.link_to(np.flatnonzero(of_other == side), run)
        key.sort(kind="stable")
        return SuffixOrder(positions, key), begins

    def link_to(self, places: np.ndarray, out: np.ndarray) -> None:
        """Write ``links`` into ``out`` with other numbers, in the same order, for the places."""
        np.bitwise_and(self.links, _PLACE, out=out)
        found = places[out]
        np.bitwise_and(self.links, ~_PLACE, out=out)
        out |= found


def _symbols(texts: list[bytes], width: int) -> np.ndarray:
    """A number for the ``width`` bytes from each place of the joined texts on, equal where they are."""
    letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
    letters[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    grams = letters
    for k in range(1, width):
        grams = grams * _FACTOR + np.roll(letters, -k)
    order = np.argsort(grams)
    symbols = np.empty(len(grams), np.int64)
    symbols[order] = np.cumsum(np.diff(grams[order], prepend=grams[order[0]]) != 0)
    return symbols


def first_holders(texts: list[bytes], docs: np.ndarray, length: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of ``docs`` that has the passage at each byte of the joined texts, and where each text starts there.

    A byte separates the texts. Where no whole passage starts, the largest integer stands.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    width = max(k for k in range(1, max(1, min(16, length // 2)) + 1) if length % k == 0)
    symbols = _symbols(texts, width)
    shards, at = [], 0
    for shard in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(starts // shard_bytes)) + 1):
        end = int(starts[shard[-1]] + sizes[shard[-1]])
        shards.append(SuffixOrder.of(symbols[at:end], width, length, at))
        at = end
    del symbols
    if len(shards) == 1:  # an empty partner, so that the intervals come from the same refinement
        shards.append(SuffixOrder(np.zeros(0, np.int64), np.zeros(0, np.int64)))
    while len(shards) > 1:
        pairs = [a.merge(b, length // width) for a, b in zip(shards[::2], shards[1::2])]
        begins = pairs[0][1]
        shards = [order for order, _ in pairs] + shards[len(pairs) * 2 :]
    order = shards[0].positions
    none = np.iinfo(np.int64).max
    holder = np.repeat(docs, sizes)
    holder[np.arange(len(holder)) + length >= np.repeat(starts + sizes, sizes)] = none
    whole = holder != none
    edges = np.flatnonzero(begins)
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(holder[order], edges), np.diff(edges, append=len(order)))
    return np.where(whole, least, none), starts


def _spread(counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of ``counts`` places from ``starts``: the number of the stretch, and each place."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _lists(owner: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Columns in the order of ``owner`` as one list for each owner."""
    edges = np.flatnonzero(np.diff(owner, prepend=-1))
    offsets = pa.array(np.append(edges, len(owner)), pa.int32())
    return owner[edges], {name: pa.ListArray.from_arrays(offsets, pa.array(c) if isinstance(c, np.ndarray) else c) for name, c in columns.items()}


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table.column(name)).to_numpy()


class _Part:
    """The snippets of some documents, and the bucket and mark that stand for the anchor of each."""

    def __init__(self, table: pa.Table, length: int, buckets: int):
        self.ids, self.texts = table.column("id").to_pylist(), table.column("text").to_pylist()
        rows = [k for k, (i, t) in enumerate(zip(self.ids, self.texts)) if i is not None and len(t) >= length]
        found = [snippets(self.texts[k], length) for k in rows]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 2
        anchor, content, self.first, self.last = columns
        sizes = [len(f[0]) for f in found]
        self.row = np.repeat(np.array(rows, np.int64), sizes)
        self.doc = np.repeat(np.array([self.ids[k] for k in rows], np.int64), sizes)
        self.content = content.view(np.int64)
        bucket = (anchor & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
        self.mark = ((bucket << _HALF) | (anchor >> _HALF)).view(np.int64)


def _shared_marks(table: pa.Table) -> pa.Table:
    """Of one bucket's marks, those that several parts have."""
    blocks = [np.frombuffer(b, "<u4") for b in table.column("marks").to_pylist()]
    marks = np.sort(np.concatenate(blocks))
    shared = np.unique(marks[1:][marks[1:] == marks[:-1]])
    found = [b[np.isin(b, shared, assume_unique=True)].tobytes() for b in blocks]
    return pa.table({"part": table.column("part"), "bucket": table.column("bucket"), "marks": pa.array(found, pa.binary())})


def _search(length: int):
    """For each part's snippets, stretches of passage starts and the first document that has them."""

    def search(table: pa.Table) -> pa.Table:
        part = table.column("part").to_numpy()[pc.list_parent_indices(table.column("text")).to_numpy()]
        index: dict[bytes, int] = {}  # equal snippets are indexed as one
        same = np.array([index.setdefault(t, len(index)) for t in pc.list_flatten(table.column("text")).to_pylist()])
        texts = list(index)
        docs = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(docs, same, _flat(table, "low"))
        mark = np.empty(len(texts), np.int64)
        mark[same] = _flat(table, "mark")
        _, of_mark, n = np.unique(mark, return_inverse=True, return_counts=True)
        # A snippet that is alone with its anchor shares no passage with others.
        alone = n[of_mark] == 1
        n_starts = np.array([len(t) for t in texts]) - length + 1
        owner, begin, end, holder = np.flatnonzero(alone), np.zeros(alone.sum(), np.int64), n_starts[alone], docs[alone]
        if not alone.all():
            others = np.flatnonzero(~alone)
            least, starts = first_holders([texts[k] for k in others.tolist()], docs[others], length)
            row, at = _spread(n_starts[others], starts)
            edge = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(least[at], prepend=-1) != 0))
            size = np.diff(edge, append=len(row))
            offset = at[edge] - starts[row[edge]]
            owner, begin = np.append(owner, others[row[edge]]), np.append(begin, offset)
            end, holder = np.append(end, offset + size), np.append(holder, least[at[edge]])
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(texts))
        row, at = _spread(counts[same], (np.cumsum(counts) - counts)[same])
        at = order[at]
        useful = np.flatnonzero(holder[at] < (_flat(table, "low") + _flat(table, "span"))[row])
        useful = useful[np.argsort(part[row[useful]], kind="stable")]
        row, at = row[useful], at[useful]
        parts, lists = _lists(part[row], {"content": _flat(table, "content")[row], "begin": begin[at], "end": end[at], "doc": holder[at]})
        return pa.table({"part": pa.array(parts, pa.int64()), **lists})

    return search


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Each text without the bytes of passages that a document with a smaller id has too.

    A passage is any ``length`` (16 or more) consecutive bytes of a whole text
    in UTF-8; texts are judged as they come, not as they are left. Returns one
    row per input row: the id, ``n_bytes`` before, ``n_removed``, ``n_spans``
    (runs removed) and ``kept`` (binary: the cut may fall inside a character).
    A null text is empty. Ids are whole numbers; a row without one is left as
    it is, and rows that repeat an id do not count as each other's
    predecessors. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    n = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    parts = texts.select(F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(n)).alias("part"), "id", "text")

    def list_marks(table: pa.Table) -> pa.Table:
        marks = np.unique(_Part(table, length, n).mark)
        bucket = marks >> 32
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        blocks = [b.astype("<u4").tobytes() for b in np.split(marks & 0xFFFFFFFF, edges[1:])] if len(marks) else []
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()] * len(blocks), pa.int64()),
            "bucket": pa.array(bucket[edges], pa.int64()),
            "marks": pa.array(blocks, pa.binary()),
        })

    def cut_out(table: pa.Table, shared: pa.Table) -> pa.Table:
        part = _Part(table, length, n)
        marks = [np.frombuffer(m, "<u4").astype(np.int64) | (b << 32) for b, m in zip(shared.column("bucket").to_pylist(), shared.column("marks").to_pylist())]
        order = np.argsort(part.mark)
        edges = np.flatnonzero(np.diff(part.mark[order], prepend=-1))
        repeated = np.isin(part.mark[order[edges]], np.concatenate([np.zeros(0, np.int64), *marks]), assume_unique=True)
        if len(edges):
            doc = part.doc[order]
            repeated |= np.minimum.reduceat(doc, edges) < np.maximum.reduceat(doc, edges)
        chosen = order[np.repeat(repeated, np.diff(edges, append=len(order)))]
        chosen = chosen[np.lexsort((part.content[chosen], part.mark[chosen]))]
        mark, content, doc = part.mark[chosen], part.content[chosen], part.doc[chosen]
        edges = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (content[1:] != content[:-1]))[: len(chosen)])
        one = chosen[edges]
        text = [part.texts[r][a : b + length] for r, a, b in zip(part.row[one].tolist(), part.first[one].tolist(), part.last[one].tolist())]
        low, high = (f.reduceat(doc, edges) if len(edges) else doc for f in (np.minimum, np.maximum))
        buckets, lists = _lists(mark[edges] >> 32, {"mark": (mark[edges] & _PLACE).astype(np.uint32).view(np.int32), "content": content[edges], "low": low, "span": high - low, "text": pa.array(text, pa.binary())})
        return pa.table({"part": pa.array([table.column("part")[0].as_py()] * len(buckets) if len(buckets) else [], pa.int64()), "bucket": pa.array(buckets, pa.int64()), **lists})

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: pa.array([], t) for c, t in kinds.items()})
        kept = table.column("text").to_pylist()
        sizes = np.array([len(t) for t in kept])
        n_removed, n_spans = np.zeros(len(kept), np.int64), np.zeros(len(kept), np.int64)
        if found.num_rows:
            part = _Part(table, length, n)
            content, begin, end, doc = (_flat(found, c) for c in ("content", "begin", "end", "doc"))
            order = np.lexsort((begin, content))
            content, begin, end, doc = content[order], begin[order], end[order], doc[order]
            low = np.searchsorted(content, part.content)
            place, at = _spread(np.searchsorted(content, part.content, "right") - low, low)
            earlier = doc[at] < part.doc[place]
            place, at = place[earlier], at[earlier]
            row, start, stop = part.row[place], part.first[place] + begin[at], part.first[place] + end[at] - 1 + length
            # Both ends ascend within a text, so a run ends where the next stretch does not touch it.
            edge = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > stop[:-1]))[: len(row)])
            row, start, stop = row[edge], start[edge], stop[np.append(edge[1:], len(row))[: len(edge)] - 1]
            np.add.at(n_removed, row, stop - start)
            np.add.at(n_spans, row, 1)
            for runs in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1) if len(row) else []:
                text = kept[row[runs[0]]]
                edges = [0, *np.column_stack((start[runs], stop[runs])).ravel().tolist(), len(text)]
                kept[row[runs[0]]] = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])])
        columns = (table.column("id"), sizes, n_removed, n_spans, pa.array(kept, pa.binary()))
        return pa.table(dict(zip(kinds, columns)))

    kinds = {id_col: pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    by_part = parts.groupBy("part")
    shared = by_part.applyInArrow(list_marks, "part long, bucket long, marks binary").groupBy("bucket").applyInArrow(_shared_marks, "part long, bucket long, marks binary")
    cut = by_part.cogroup(shared.groupBy("part")).applyInArrow(
        cut_out, "part long, bucket long, mark array<int>, content array<long>, low array<long>, span array<long>, text array<binary>"
    )
    found = cut.groupBy("bucket").applyInArrow(_search(length), "part long, content array<long>, begin array<long>, end array<long>, doc array<long>")
    return by_part.cogroup(found.groupBy("part")).applyInArrow(remove, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeated_passages_at(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document because an earlier one has the same 50, and a hash of what is left."""
    found = drop_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
