"""Spelling variants: frequent words and the rarer ones that are one edit away.

The vocabulary is taken as a finite-state acceptor. Composed with a transducer
that makes one edit, and with the acceptor again, it accepts just the pairs of
words that differ by one letter. The composition is enumerated apart for each
initial state: two such words share their first letters or their last ones, so
each word is listed under both, and pairs are sought from the state after them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.blocks import in_block_pairs
from crease.session import checkpoint_root
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 20_000
_BITS = 256
_ALL = (1 << _BITS) - 1


class Acceptor:
    """The minimal acceptor of distinct words in ascending order. States that accept the same endings are one.

    ``marks`` holds a bit for each ending that a state accepts. States without
    a common bit have no common ending.
    """

    def __init__(self, words: list[str]):
        known: dict[tuple, int] = {}
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.marks: list[int] = []
        path: list[list] = [[False, {}]]  # states of the last word, which may still get edges
        last = ""

        def close(upto: int) -> None:
            while len(path) > upto + 1:
                final, edges = path.pop()
                key = (final, *edges.items())
                state = known.get(key)
                if state is None:
                    state = known[key] = self._add(final, edges)
                path[-1][1][last[len(path) - 1]] = state

        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            close(shared)
            path.extend([False, {}] for _ in word[shared:])
            path[-1][0] = True
            last = word
        close(0)
        self.start = self._add(*path[0])

    def _add(self, final: bool, edges: dict[str, int]) -> int:
        marks = int(final)
        for letter, state in edges.items():
            turn = ord(letter) * 97 % _BITS
            marks |= (self.marks[state] << turn | self.marks[state] >> (_BITS - turn)) & _ALL
        self.edges.append(edges), self.final.append(final), self.marks.append(marks)
        return len(self.edges) - 1

    def after(self, letters: str) -> int | None:
        """The state that is reached by ``letters``."""
        state: int | None = self.start
        for letter in letters:
            state = self.edges[state].get(letter) if state is not None else None
        return state


def one_edit_apart(first: Acceptor, second: Acceptor, prefix: str) -> list[tuple[str, str]]:
    """Pairs of a word of ``first`` and one of ``second`` that begin with ``prefix`` and differ by one letter after it.

    With one acceptor given twice, each pair is found in one order only.
    """
    a, b = first.after(prefix), second.after(prefix)
    if a is None or b is None:
        return []
    same = first is second
    found, letters = [], list(prefix)
    # States of both acceptors, the number of letters read and the last of them; for edited pairs, where and how.
    waiting = [(a, b, len(prefix), "", None)]
    while waiting:
        a, b, depth, letter, edit = waiting.pop()
        if letter:
            del letters[depth - 1 :]
            letters.append(letter)
        edges, others = first.edges[a], second.edges[b]
        if edit:
            if first.final[a] and second.final[b]:
                at, one, other = edit
                head, tail = "".join(letters[:at]), "".join(letters[at:depth])
                found.append((head + one + tail, head + other + tail))
            # Of equal letters in a row, the last one is taken as left out.
            left_out = edit[1] or edit[2] if depth == edit[0] and not (edit[1] and edit[2]) else None
            for c, state in edges.items():
                other = others.get(c)
                if other is not None and c != left_out and first.marks[state] & second.marks[other]:
                    waiting.append((state, other, depth + 1, c, edit))
            continue
        for c, state in edges.items():
            if c in others:
                waiting.append((state, others[c], depth + 1, c, None))
        # Edits are pushed last, and so are done before a later letter takes this place.
        for c, state in edges.items():
            marks = first.marks[state]
            if marks & second.marks[b]:
                waiting.append((state, b, depth, "", (depth, c, "")))
            for d, other in others.items():
                if (c < d if same else c != d) and marks & second.marks[other]:
                    waiting.append((state, other, depth, "", (depth, c, d)))
        if not same:
            for d, other in others.items():
                if first.marks[a] & second.marks[other]:
                    waiting.append((a, other, depth, "", (depth, "", d)))
    return found


def vocabulary(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z in lower case, and how often each occurs."""
    # Shorter runs cannot match, as a run is taken from its first letter to its last.
    words = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lower = counted.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return lower.where(F.col("n") >= min_count)


def _pairs(table: pa.Table) -> pa.Table:
    """The near words of two blocks, or of one with itself, each pair in both orders."""
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    listed = sorted(zip(*(table.column(c).to_pylist() for c in ("letters", "prefix", "block"))))
    first = second = Acceptor([word for word, _, block in listed if block == low])
    if low != high:
        second = Acceptor([word for word, _, block in listed if block == high])
    found = [pair for prefix in sorted({p for _, p, _ in listed}) for pair in one_edit_apart(first, second, prefix)]
    found += [(other, one) for one, other in found]
    step = -1 if table.column("reversed")[0].as_py() else 1
    columns = [pa.array([pair[k][::step] for pair in found], pa.string()) for k in range(2)]
    return pa.table(dict(zip(("word", "near"), columns)))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, near): each two words of the column ``word`` that differ by one letter, in both orders.

    Words are distinct and have at least ``min_length`` (2 or more) letters.
    """
    # One edit leaves either the first letters as they are or the last ones.
    head = min_length // 2
    ahead = words.select(F.lit(False).alias("reversed"), F.col("word").alias("letters"), F.left("word", F.lit(head)).alias("prefix"))
    back = words.select(F.lit(True), F.reverse("word"), F.left(F.reverse("word"), F.lit(min_length - head)))
    listed = ahead.union(back)
    # Small groups of one prefix share a task; one that is too large for a task is split.
    bins = 1 + 4 * words.count() // BLOCK_WORDS
    blocks = in_block_pairs(listed.withColumn("bin", F.pmod(F.xxhash64("prefix"), F.lit(bins))), ["reversed", "bin"], "letters", F.lit(1), BLOCK_WORDS)
    return blocks.groupBy("reversed", "bin", "low", "high").applyInArrow(_pairs, "word string, near string").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """The words of all texts, each with the usual form that it is likely a variant of.

    Words are runs of Latin letters (A-Z in lower case) of at least
    ``min_length`` letters that occur ``min_count`` times or more. A word's
    ``form`` is the most frequent word that differs by one inserted, deleted or
    replaced letter (of equal ones the first in code-point order), if that is
    at least ``factor`` times as frequent. Returns ``word``, ``form``, ``root``
    (where forms of forms end; the word itself if it has none), ``n``,
    ``n_near`` (how many words are one edit away) and ``form_n``.

    Null and empty texts have no words. Repeated rows count each time. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = new_folder(spark, "vocabulary")
    vocabulary(docs, text_col, min_length, min_count).write.parquet(folder)
    words = spark.read.parquet(folder)

    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("form"))).alias("best")
    counts = words.select(F.col("word").alias("near"), "n")
    near = near_words(words, min_length).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = F.when(-F.col("best.less") >= factor * F.col("n"), F.col("best"))
    found = (
        words.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), usual.alias("best"))
        .select("word", "best.form", "n", "n_near", (-F.col("best.less")).alias("form_n"))
        .checkpoint()
    )
    # Each form is more frequent than its variant by the factor, so chains are short. Every round doubles the way.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_at(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents of a folder."""
    return spelling_variants(read_table(spark, root, "documents"))
