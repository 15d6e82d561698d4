"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are counted by source, language and topic. Raking then finds a weight
for each combination, such that the weighted tokens meet a target for each
source, each language and each topic at once. Documents are sampled with
probabilities in proportion to their weights.
"""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.batches import small_slices
from crease.llm.embedding_duplicates import spherical_kmeans, unit
from crease.llm.samples import chosen
from crease.llm.shingles import word_hashes
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder, scratch_copy

DIMENSIONS = ("source", "lang", "topic")
SIZE = 4096  # places of a profile
UNIT = 1 << 24  # profiles are summed in fractions of this


def word_profile(text: bytes | None) -> tuple[np.ndarray, int]:
    """A text's words as a unit vector of hashed log counts, and their number."""
    h = word_hashes(text)
    row = np.log1p(np.bincount((h & np.uint64(SIZE - 1)).astype(np.int64), minlength=SIZE))
    return row / max(1.0, float(np.sqrt(row @ row))), len(h)


class Topics:
    """Centres of topics. Profiles are compared less the mean of their language, so that topics do not just repeat it."""

    def __init__(self, centres: np.ndarray, means: dict[str | None, np.ndarray]):
        self.centres = centres
        self.usual = {lang: centres @ mean for lang, mean in means.items()}

    def nearest(self, lang: str | None, profile: np.ndarray) -> int:
        return int((self.centres @ profile - self.usual[lang]).argmax())


def _profiles(texts: DataFrame) -> DataFrame:
    """(id, lang, at, share) of (id, lang, text): the places of each text's profile that are not 0, and what they hold."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            at, share = [], []
            for text in batch.column("text"):
                row, n = word_profile(text.as_py())
                filled = np.flatnonzero(row)
                at.append(filled.astype(np.uint16).tobytes() if n else None)
                share.append(row[filled].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), pa.array(at, pa.binary()), pa.array(share, pa.binary())], names=["id", "lang", "at", "share"]
            )

    return texts.mapInArrow(profile, "id long, lang string, at binary, share binary").where("at IS NOT NULL")


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str | None, np.ndarray, np.ndarray]]:
    """Language, places and values of each profile."""
    for batch in small_slices(batches, "share"):
        for lang, at, share in zip(*(batch.column(c).to_pylist() for c in ("lang", "at", "share"))):
            yield lang, np.frombuffer(at, np.uint16), np.frombuffer(share, np.float32).astype(float)


def _whole(profile: tuple[str | None, np.ndarray, np.ndarray]) -> np.ndarray:
    row = np.zeros(SIZE)
    row[profile[1]] = profile[2]
    return row


def language_means(profiles: DataFrame) -> dict[str | None, np.ndarray]:
    """The mean of all profiles of each language."""

    def rows_of(sums: dict[str | None, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])], names=["lang", "at", "total"]
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for lang, at, share in _unpacked(batches):
            if lang not in sums:
                if len(sums) >= 500:
                    yield from rows_of(sums)
                    sums = {}
                sums[lang] = np.zeros(SIZE + 1, np.int64)
            # Whole numbers, whose sum is the same in any order. The last place counts the texts.
            sums[lang][at] += np.rint(share * UNIT).astype(np.int64)
            sums[lang][SIZE] += 1
        yield from rows_of(sums)

    places = profiles.mapInArrow(add, "lang string, at int, total long").groupBy("lang", "at").agg(F.sum("total").alias("total"))
    means = {}
    by_lang = places.groupBy("lang").agg(F.collect_list(F.struct("at", "total")).alias("places"))
    for r in by_lang.select("lang", "places.at", "places.total").collect():
        row = np.zeros(SIZE + 1)
        row[r["at"]] = r["total"]
        means[r["lang"]] = row[:SIZE] / (UNIT * row[SIZE])
    return means


def _moved(profiles: DataFrame, topics: Topics, means: dict[str | None, np.ndarray]) -> np.ndarray:
    """The centres of all profiles that are nearest to each of the present ones."""
    centres, usual = topics.centres, topics.usual

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.size, np.int64)
        texts: Counter[tuple[int, str | None]] = Counter()
        for batch in small_slices(batches, "share", 500_000):
            at = np.frombuffer(b"".join(batch.column("at").to_pylist()), np.uint16)
            share = np.frombuffer(b"".join(batch.column("share").to_pylist()), np.float32).astype(float)
            sizes = pc.binary_length(batch.column("at")).to_numpy() // 2
            langs = batch.column("lang").to_pylist()
            close = np.stack([np.add.reduceat(centre[at] * share, np.cumsum(sizes) - sizes) for centre in centres], axis=1)
            nearest = (close - np.array([usual[lang] for lang in langs])).argmax(axis=1)
            sums += np.bincount(np.repeat(nearest, sizes) * SIZE + at, np.rint(share * UNIT), len(sums)).astype(np.int64)
            texts.update(zip(nearest.tolist(), langs))
        sums = sums.reshape(centres.shape)
        topic, at = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*topic.tolist(), *(t for t, _ in texts)], pa.int32()),
                pa.array([None] * len(at) + [lang for _, lang in texts], pa.string()),
                pa.array([*at.tolist(), *[SIZE] * len(texts)], pa.int32()),
                pa.array([*sums[topic, at].tolist(), *texts.values()], pa.int64()),
            ],
            names=["topic", "lang", "at", "total"],
        )

    found = profiles.mapInArrow(add, "topic int, lang string, at int, total long").groupBy("topic", "lang", "at").agg(F.sum("total").alias("total"))
    by_topic = found.groupBy("topic").agg(F.collect_list(F.struct("lang", "at", "total")).alias("places"))
    moved = topics.centres.copy()
    for r in by_topic.select("topic", "places.lang", "places.at", "places.total").collect():
        at, total = np.array(r["at"]), np.array(r["total"], float)
        row = np.zeros(SIZE)
        row[at[at < SIZE]] = total[at < SIZE] / UNIT
        for k in np.flatnonzero(at == SIZE):
            row -= total[k] * means[r["lang"][k]]
        # Texts that only have what is usual in their language do not move a centre.
        if np.abs(row).max() > 1e-6 * total[at == SIZE].sum():
            moved[r["topic"]] = unit(row[None])[0]
    return moved


def find_topics(docs: DataFrame, k: int = 8, rows: int = 2000, rounds: int = 10) -> Topics:
    """``k`` topics of all texts of (doc_id, lang, text), by k-means on their profiles.

    The centres start from those of at most ``rows`` texts. Each of up to
    ``rounds`` passes then moves them to the middle of all texts nearest to
    them, until they stay where they are.
    """
    texts = docs.where(F.octet_length("text") > 0).select(F.col("doc_id").alias("id"), "lang", "text")
    with scratch_copy(_profiles(texts), []) as profiles:
        means = language_means(profiles)
        first = sorted(chosen(profiles, rows).limit(rows).collect(), key=lambda r: (str(r.id), r.at, r.share, str(r.lang)))
        if not first:
            return Topics(np.zeros((1, SIZE)), means)
        start = pa.RecordBatch.from_pylist([r.asDict() for r in first], pa.schema({"lang": pa.string(), "at": pa.binary(), "share": pa.binary()}))
        topics = Topics(spherical_kmeans(unit(np.array([_whole(p) - means[p[0]] for p in _unpacked([start])])), k), means)
        for _ in range(rounds):
            before, topics = topics, Topics(_moved(profiles, topics, means), means)
            if np.abs(topics.centres - before.centres).max() < 1e-4:
                break
    return topics


def measured(docs: DataFrame, topics: Topics) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens) of (doc_id, source, lang, text): each document's nearest topic and number of words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic, sizes = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                row, n = word_profile(text.as_py())
                topic.append(f"topic{topics.nearest(lang, row)}" if n else None)
                sizes.append(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(topic, pa.string()), pa.array(sizes, pa.int64())],
                names=["doc_id", "source", "lang", "topic", "n_tokens"],
            )

    return docs.mapInArrow(measure, "doc_id long, source string, lang string, topic string, n_tokens long")


def largest_size(held: np.ndarray, power: float, whole: float) -> float:
    """The size at which values that together hold a share of ``whole`` or less are kept whole, as is just the next larger one."""
    held = np.sort(held)
    first = min(np.searchsorted(np.cumsum(held), whole * held.sum(), "right"), len(held) - 1)
    return float(np.minimum(held, held[first] ** (1 - power) * held**power).sum())


def targets_of(held: np.ndarray, power: float, size: float) -> np.ndarray:
    """Targets that add up to ``size``: in proportion to ``held`` to the ``power``, but none above what there is."""
    rising = np.sort(held)
    parts = rising**power
    # The factor if the smallest 0, 1, 2 ... values are kept whole; the right one is the first to suit the next value.
    factors = (size - np.cumsum(rising) + rising) / np.cumsum(parts[::-1])[::-1]
    fits = np.flatnonzero(factors * parts <= rising * (1 + 1e-12))
    return np.minimum(held, factors[fits[0]] * held**power) if len(fits) else held


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], most: float = np.inf, rounds: int = 1000) -> np.ndarray:
    """Weights, up to ``most``, of the cells of a table such that its weighted margins are ``targets``.

    ``codes`` has each cell's place in each margin. Margins that no weights
    meet, because cells are empty or at their limit, are met as nearly as the
    last of ``rounds`` leaves them; see ``missed``.
    """
    weights = np.ones(len(tokens))
    for _ in range(rounds):
        before = weights
        for code, target in zip(codes, targets):
            have = np.bincount(code, tokens * weights, len(target))
            weights = np.minimum(weights * (target / np.maximum(have, 1e-300))[code], most)
        if np.allclose(weights, before, rtol=1e-9):
            break
    return weights


def missed(tokens: np.ndarray, weights: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray]) -> float:
    """By how much the weighted margins miss their targets, as a share of these."""
    return max(float(np.abs(np.bincount(c, tokens * weights, len(t)) - t).sum() / t.sum()) for c, t in zip(codes, targets))


def mix(docs: DataFrame, power: float = 0.5, whole: float = 0.02, seed: int = 17) -> DataFrame:
    """Choose documents such that large sources, languages and topics give up part of their lead.

    Every value has a target of its own: its number of tokens to the
    ``power``, times a factor for all values, but no more than it has. The
    sample is so large that the smallest values, with up to a share of
    ``whole`` of the tokens together, are kept whole, and the next larger one
    just so. It is smaller where the targets
    of sources, languages and topics cannot be met together otherwise. What is
    still missed then is reported by a warning.

    Takes the columns doc_id, text, source and lang. Returns one row per input
    row: ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``,
    ``probability`` and ``sampled``. The choice depends on the id alone, so
    rows that repeat an id share it. Null is a value like others. Documents
    without words weigh nothing and are not sampled. The weights of all
    combinations of source, language and topic are worked out in one place.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "mixing")
    narrow = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("binary").alias("text")
    )
    measured(narrow, find_topics(narrow)).write.parquet(folder)
    found = spark.read.parquet(folder)

    cells = found.where("n_tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n")).collect()
    cells.sort(key=lambda c: [(c[d] is not None, c[d] or "") for d in DIMENSIONS])
    weights = np.zeros(0)
    if cells:
        tokens = np.array([c.n for c in cells], float)
        places = [{v: k for k, v in enumerate(dict.fromkeys(c[d] for c in cells))} for d in DIMENSIONS]
        codes = [np.array([place[c[d]] for c in cells]) for d, place in zip(DIMENSIONS, places)]
        held = [np.bincount(code, tokens) for code in codes]
        size = min(largest_size(h, power, whole) for h in held)
        for _ in range(40):
            targets = [targets_of(h, power, size) for h in held]
            weights = rake(tokens, codes, targets, most=1)
            gap = missed(tokens, weights, codes, targets)
            if gap < 0.01:
                break
            size *= 0.95
        else:
            warnings.warn(f"the mixture misses its targets by {gap:.1%} of the tokens", stacklevel=2)
    rows = [(*(c[d] for d in DIMENSIONS), float(w)) for c, w in zip(cells, weights)]
    rates = spark.createDataFrame(rows, ", ".join(f"_{d} string" for d in DIMENSIONS) + ", weight double")
    rated = found.join(rates, reduce(and_, (F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS)), "left")
    probability = F.when(F.col("n_tokens") > 0, F.col("weight")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return rated.select("doc_id", *DIMENSIONS, "n_tokens", probability.alias("probability"), (draw < probability).alias("sampled"))


def mix_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight in a mixture that evens out sources, languages and topics, and whether it is sampled."""
    return mix(read_table(spark, root, "documents"))
