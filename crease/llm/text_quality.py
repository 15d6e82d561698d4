"""A quality classifier over hashed word n-grams.

Words and neighbouring word pairs are hashed into a table of weights. A
logistic regression learns these with follow-the-regularised-leader updates,
which leave most weights at zero, and scores a text by a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.samples import fold, training_texts
from crease.sources.tables import read_table

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


class WordHashes(dict):
    """Hashes of words, remembered up to a number of words."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh32_intdigest(word)
        return value


class QualityModel:
    """Probability that a text has label 1."""

    def __init__(self, bits: int = 20):
        self.mask = (1 << bits) - 1
        self.weights = np.zeros(1 << bits, np.float32)
        self.bias = 0.0

    def features(self, text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
        """Table positions of the words and word pairs of a whole text, and their values, of length 1 together.

        Punctuation counts as words. All pairs of equal words are one feature.
        """
        found = _TOKEN.findall((text or "").encode())
        h = np.fromiter(map(hashes.__getitem__, found), np.int64, len(found))
        pairs = np.where(h[:-1] == h[1:], 1, h[:-1] * 0x9E3779B1 + h[1:])
        at, counts = np.unique(np.concatenate((h, pairs ^ (pairs >> 29))) & self.mask, return_counts=True)
        values = np.log1p(counts)
        return at, values / max(1.0, float(np.sqrt(values @ values)))

    def fit(self, samples: list[tuple[str, int]], epochs: int = 5, rate: float = 5.0, l1: float = 0.01, l2: float = 0.0) -> None:
        """Follow the regularised leader, one text after another."""
        z, n = np.zeros(len(self.weights)), np.zeros(len(self.weights))
        bias_z = bias_n = 0.0
        hashes = WordHashes()
        rows = [(self.features(text, hashes), y) for text, y in samples]
        order = np.random.default_rng(5)
        for _ in range(epochs):
            for k in order.permutation(len(rows)):
                (at, value), y = rows[k]
                zs, root = z[at], np.sqrt(n[at])
                w = np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((1 + root) / rate + l2), 0)
                self.bias = -bias_z / ((1 + np.sqrt(bias_n)) / rate)
                error = 1 / (1 + np.exp(-(w @ value + self.bias))) - y
                g = error * value
                z[at] += g - (np.sqrt(n[at] + g * g) - root) / rate * w
                n[at] += g * g
                bias_z += error - (np.sqrt(bias_n + error * error) - np.sqrt(bias_n)) / rate * self.bias
                bias_n += error * error
        self.weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0).astype(np.float32)
        self.bias = float(-bias_z / ((1 + np.sqrt(bias_n)) / rate))

    def score(self, text: str | None, hashes: WordHashes) -> float:
        at, value = self.features(text, hashes)
        total = float(self.weights[at] @ value) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def train(labelled: DataFrame, rows: int = 8000, chars: int = 20_000) -> QualityModel:
    """A model fitted on at most ``rows`` rows of (id, text, label). Without any, every score is 0.5."""
    model = QualityModel()
    model.fit([(text, int(label)) for text, label in training_texts(labelled, rows, chars)])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text has label 1.

    A null or empty text has no words; its score is the one that the model
    gives for none. A column ``score`` is replaced.
    """
    kept = docs.drop("score")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            scores = pa.array([model.score(t.as_py(), hashes) for t in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(rate, kept.select("*", F.lit(0.0).alias("score")).schema)


def score_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside fold 0 of 5; 0.3 and more count as good."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where((fold("doc_id", 5) != 0) & F.col("quality").isNotNull())
    labelled = docs.join(labels, "doc_id").select(F.col("doc_id").alias("id"), "text", F.col("quality").alias("label"))
    scored = score_quality(docs, train(labelled))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
