"""Language identification with a bidirectional recurrent network over bytes.

A small gated recurrent network reads the UTF-8 bytes of a text in both
directions and gives every position a probability for each language. A
document's probabilities are the means over all its positions. The network is
trained here, by backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.batches import small_slices
from crease.llm.samples import fold, training_texts
from crease.sources.tables import read_table

UNKNOWN = "und"
SPAN = 64  # bytes that the network reads in one go


class ByteGRU:
    """One direction: gates from the byte (a table) and from the state (a matrix). Arrays are features by batch."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.size = hidden
        self.table = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        self.state = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)

    def forward(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the bytes; ``data`` is positions by batch. ``trace`` gets what training needs."""
        k = self.size
        h = np.zeros((k, data.shape[1]), np.float32)
        states = np.empty((len(data), k, data.shape[1]), np.float32)
        for t, column in enumerate(data):
            given = np.take(self.table, column, axis=1)
            held = self.state @ h
            gates = given[: 2 * k]
            gates += held[: 2 * k]
            np.tanh(gates, out=gates)  # the logistic function of twice the sum
            gates *= 0.5
            gates += 0.5
            reset, keep = gates[:k], gates[k:]
            new = np.multiply(reset, held[2 * k :], out=states[t])
            new += given[2 * k :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((h, reset, keep, new.copy(), held[2 * k :]))
            h = h - new
            h *= keep
            new += h
            h = new
        return states

    def backward(self, data: np.ndarray, trace: list, upstream: np.ndarray) -> list[np.ndarray]:
        """Gradients of the table and the matrix, given those of the states."""
        k = self.size
        by_step, matrix = np.empty((len(data), 3 * k, data.shape[1]), np.float32), np.zeros_like(self.state)
        carry = np.zeros_like(upstream[0])
        for t in range(len(data) - 1, -1, -1):
            before, reset, keep, new, held = trace[t]
            total = upstream[t] + carry
            d_new = total * (1 - keep) * (1 - new * new)
            d_gates = np.concatenate((d_new * held * 2 * reset * (1 - reset), total * (before - new) * 2 * keep * (1 - keep)))
            d_held = np.concatenate((d_gates, d_new * reset))
            by_step[t, : 2 * k], by_step[t, 2 * k :] = d_gates, d_new
            matrix += d_held @ before.T
            carry = total * keep + self.state.T @ d_held
        flat = data.ravel()
        table = np.stack([np.bincount(flat, by_step[:, i].ravel(), 256) for i in range(3 * k)])
        return [table.astype(np.float32), matrix]


class LanguageModel:
    """Language probabilities for each byte of a text and, by their mean, for the text."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = ByteGRU(rng, hidden), ByteGRU(rng, hidden)
        self.out = rng.normal(0, 0.3, (len(languages), 2 * hidden + 1)).astype(np.float32)

    def positions(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (positions by languages by batch) and the states that they come from."""
        a, b = traces or (None, None)
        states = np.concatenate((self.ahead.forward(data, a), self.back.forward(data[::-1], b)[::-1]), axis=1)
        scores = np.matmul(self.out[:, :-1], states)
        scores += self.out[:, -1:]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, states

    def fit(self, samples: list[tuple[bytes, str]], steps: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 11) -> None:
        """Adam on random spans, as many from each language."""
        rng = np.random.default_rng(seed)
        texts = [[t for t, lang in samples if lang == x and t] for x in self.languages]
        weights = [self.ahead.table, self.ahead.state, self.back.table, self.back.state, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            target = rng.integers(0, len(self.languages), batch)
            data = np.zeros((batch, SPAN), np.uint8)
            for row, lang in zip(data, target):
                text = texts[lang][rng.integers(len(texts[lang]))]
                at = rng.integers(max(1, len(text) - SPAN + 1))
                part = np.frombuffer(text[at : at + SPAN], np.uint8)
                row[: len(part)] = part
            data = np.ascontiguousarray(data.T)
            traces: tuple[list, list] = ([], [])
            given, states = self.positions(data, traces)
            given[:, target, np.arange(batch)] -= 1
            given *= (data > 0)[:, None] / data.size
            d_states = np.matmul(self.out[:, :-1].T, given)
            k = self.ahead.size
            d_out = np.concatenate((np.einsum("tlb,thb->lh", given, states, optimize=True), given.sum((0, 2))[:, None]), axis=1)
            grads = [
                *self.ahead.backward(data, traces[0], d_states[:, :k]),
                *self.back.backward(data[::-1], traces[1], d_states[::-1, k:]),
                d_out,
            ]
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def pooled(self, texts: list[bytes], batch: int = 1024) -> np.ndarray:
        """Mean probabilities over all bytes of each text (texts by languages). Texts may not be empty."""
        total = np.zeros((len(texts), len(self.languages)))
        rows, owners, waiting = [], [], 0

        def flush() -> None:
            nonlocal waiting
            data, owner = np.concatenate(rows), np.concatenate(owners)
            for at in range(0, len(data), batch):
                part = np.ascontiguousarray(data[at : at + batch].T)
                given, _ = self.positions(part)
                given *= (part > 0)[:, None]
                np.add.at(total, owner[at : at + batch], given.sum(axis=0).T)
            rows.clear(), owners.clear()
            waiting = 0

        for k, text in enumerate(texts):
            spans = np.zeros(-(-len(text) // SPAN) * SPAN, np.uint8)
            spans[: len(text)] = np.frombuffer(text, np.uint8)
            rows.append(spans.reshape(-1, SPAN))
            owners.append(np.full(len(rows[-1]), k))
            waiting += len(rows[-1])
            if waiting >= 16 * batch or k == len(texts) - 1:
                flush()
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(labelled: DataFrame, rows: int = 3000, chars: int = 4000) -> LanguageModel | None:
    """A model of all languages in (id, text, label), fitted on about ``rows`` rows; None without any.

    Texts without a letter teach nothing and are left out.
    """
    lettered = labelled.where(F.col("text").rlike(r"\p{L}"))
    samples = [(text.encode(), label) for text, label in training_texts(lettered, rows, chars, even=True)]
    if not samples:
        return None
    model = LanguageModel(sorted({label for _, label in samples}))
    model.fit(samples)
    return model


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the language's mean probability over the whole text).

    A text that is null, empty or has no letter is ``und`` with score 0, as
    is every text if there is no model. Columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            at = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if at:
                pooled = model.pooled([texts[i].encode() for i in at])
                for i, best, row in zip(at, pooled.argmax(axis=1), pooled):
                    names[i], scores[i] = model.languages[best], float(min(1, row[best]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(label, schema)


def trained_on(docs: DataFrame) -> LanguageModel | None:
    """A model learned from three quarters of the documents with a language: those outside fold 2 of 4."""
    known = docs.where(fold("doc_id", 4) != 2)
    return train(known.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))


def identify_at(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from training."""
    docs = read_table(spark, root, "documents")
    found = identify(docs.select("doc_id", "text"), trained_on(docs))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
