"""Personal data in texts: strict patterns, and a classifier that needs no labelled texts.

Matches of the strict patterns are always reported. Looser patterns bring in
further candidates. Several labelers vote on every candidate: the checks
of the strict patterns, lists of known beginnings and endings, the words around it, and
its variety of characters. Expectation-maximisation estimates from all votes
how reliable each labeler is, and so how likely each candidate is personal
data. A logistic regression learns these likelihoods, and judges the candidates.

The search uses Spark's own functions only. What is learned comes from counts
of equal votes and features, of which there are a few thousand at most.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.session import checkpoint_root
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = "[A-Za-z0-9._%+-]"
#: What a text is searched for. A match can only begin where no earlier one would have, so that long runs are read once.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Emails written to deceive harvesters, IPv6 addresses, telephone and card numbers that other numbers follow (so that the
#: strict pattern reads all as one), national telephone numbers, and keys or passwords.
LOOSE = "(?<![A-Za-z0-9_])(?:" + "|".join((
    rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]++)++",
    r"(?<!:)(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])(?=(?:[ ().-]*+[0-9]){5})",
    r"(?<!-)(?<=[0-9] )[0-9]{16}(?![0-9-])|(?<!-)[0-9]{16}(?= [0-9]{4})",
    r"(?<![+(.-])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z]|[ .-][0-9])",
    r"(?=[A-Za-z0-9_]{16})(?<![@.%+-])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]++(?![@%+-]|\.[A-Za-z0-9._%+@-])",
)) + ")"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

#: Known beginnings and endings of values: public top-level domains, card issuers, and the marks of common access keys.
KNOWN = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|br|mx|us|ca|au|in|jp)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
    "secret": r"^(?:AKIA|ASIA|AIza|ghp_|gho_|sk_|pk_|xox|eyJ)",
}
#: Words in English, German, French and Spanish that announce a value of a kind.
CUES = {
    "email": "e-?mail|mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|host|server|client|adresse|dirección",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "tel|phone|call|fax|mobile|cell|telefon|téléphone|teléfono",
    "secret": "password|passwd|pwd|secret|token|key|passwort|clave|contraseña",
}
#: Words that announce numbers and codes of another sort.
OTHER_CUES = "version|release|isbn|issn|doi|invoice|order|page|section|figure|commit|sha1|md5|checksum|build|serial"


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, kind, place, value, gap, before, after): matches of each pattern in the order of the text.

    ``gap`` is the number of characters since the pattern's last match, and
    ``before`` and ``after`` are what surrounds this one. A text without any
    match has one row, of nulls. ``row`` tells input rows apart.
    """
    patterns = {**STRICT, "loose": LOOSE}
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def matches(kind: str, pattern: str) -> Column:
        every = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return (F.when(F.col("text").contains("@"), every) if kind == "email" else every).alias(kind)

    def around(part: Column) -> Column:
        return F.struct(F.char_length(part).alias("gap"), F.right(part, F.lit(32)).alias("before"), F.left(part, F.lit(8)).alias("after"))

    found = texts.select("row", "id", "text", *(matches(*p) for p in patterns.items()))
    found = found.select("row", "id", *patterns, *(
        F.when(F.size(kind) > 0, F.transform(F.split("text", pattern, -1), around)).alias(f"{kind}_parts") for kind, pattern in patterns.items()
    ))

    def listed(kind: str) -> Column:
        parts, n = F.col(f"{kind}_parts"), F.size(kind)
        both = F.arrays_zip(F.col(kind).alias("value"), F.slice(parts, F.lit(1), n).alias("left"), F.slice(parts, F.lit(2), n).alias("right"))
        rows = F.transform(both, lambda m, k: F.struct(
            F.lit(kind).alias("kind"), k.alias("place"), m["value"].alias("value"),
            m["left"]["gap"].alias("gap"), m["left"]["before"].alias("before"), m["right"]["after"].alias("after"),
        ))
        return F.coalesce(rows, F.array())

    return found.select("row", "id", F.explode_outer(F.concat(*map(listed, patterns))).alias("m")).select("row", "id", "m.*")


def _of_kind(choices: dict[str, Column]) -> Column:
    """The column that belongs to a row's kind."""
    return F.coalesce(*(F.when(F.col("kind") == kind, column) for kind, column in choices.items()))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def judged(found: DataFrame) -> DataFrame:
    """Candidates with their final ``kind``, whether a strict pattern vouches for them (``base``), and votes and features."""
    value, digits = F.col("value"), F.regexp_replace("value", "[^0-9]", "")
    strict = F.col("kind") != "loose"
    sort = (
        F.when(value.rlike(r"[\[(]at"), "email").when(value.contains(":"), "ip").when(value.rlike("^[0-9]+$"), "card")
        .when(value.rlike("^[A-Za-z0-9_]+$"), "secret").otherwise("phone")
    )
    known = found.withColumns({"strict": strict, "kind": F.when(strict, F.col("kind")).otherwise(sort)})
    valid = _of_kind({
        "email": F.when(F.col("strict"), True),
        "ip": F.when(F.col("strict"), value.rlike(IP_PARTS)),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    })
    known = known.withColumn("valid", valid).withColumn("base", F.coalesce(F.col("strict") & F.col("valid"), F.lit(False)))

    def announced(words: str) -> Column:
        return F.col("before").rlike(rf"(?i)(?<![\p{{L}}0-9])(?:{words})[^\p{{L}}0-9]{{0,5}}$")

    variety = F.size(F.array_distinct(F.split(F.lower("value"), "")))
    return known.withColumns({
        "by_check": _vote(F.col("valid"), ~F.col("valid")),
        "by_list": _vote(_of_kind({k: value.rlike(p) for k, p in KNOWN.items()}), F.col("kind").isin("card", "ip")),
        "by_context": _vote(_of_kind({k: announced(w) for k, w in CUES.items()}), announced(OTHER_CUES)),
        "by_variety": _vote(variety >= 6, variety < 4),
        "size": F.least(F.lit(5), F.floor(F.log2(F.length("value")))).cast("int"),
        "border": (F.col("before").rlike(r"[\p{L}0-9/]$") | F.col("after").rlike(r"^[\p{L}0-9/]")).cast("int"),
    })


VOTES = ("by_check", "by_list", "by_context", "by_variety")
FEATURES = ("kind", *VOTES, "size", "border")


def likelihoods(kinds: list[str], votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each group of candidates with equal votes is personal data, by expectation-maximisation.

    Each labeler votes yes (1), no (-1) or not at all (0), with chances of its
    own for true and for false candidates. Votes are independent given the truth.
    """
    kind = np.unique(kinds, return_inverse=True)[1]
    true = 0.5 + votes.sum(axis=1) / (2.0 * votes.shape[1])
    while True:
        odds = np.zeros(len(true))
        for sign, weight in ((1, counts * true), (-1, counts * (1 - true))):
            odds += sign * np.log(np.bincount(kind, weight) + 1)[kind]
            for vote in votes.T:
                chance = (np.bincount(vote + 1, weight, 3) + 1) / (weight.sum() + 3)
                odds += sign * np.log(chance)[vote + 1]
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - true).max(initial=0) < 1e-6:
            return new
        true = new


def span_classifier(groups: list[tuple], likely: np.ndarray, counts: np.ndarray) -> dict[tuple[str, object], float]:
    """Weights of a logistic regression on (feature, value) pairs, fitted by Newton's method to the likelihoods."""
    names = sorted({(f, v) for g in groups for f, v in zip(FEATURES, g)}, key=str)
    place = {name: k for k, name in enumerate(names)}
    x = np.zeros((len(groups), len(names)))
    for row, g in zip(x, groups):
        row[[place[f, v] for f, v in zip(FEATURES, g)]] = 1
    weights = np.zeros(len(names))
    for _ in range(25):
        given = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (likely - given)) - weights
        bend = (x.T * (counts * given * (1 - given))) @ x + np.eye(len(names))
        weights += np.clip(np.linalg.solve(bend, slope), -4, 4)
    return dict(zip(names, weights.tolist()))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Emails, IP addresses, card and telephone numbers, and secrets such as keys and passwords in whole texts.

    Returns one row per input row: the id and ``spans``, an array of (start,
    end, kind, base) by start and then by kind, in the order of ``KINDS``.
    Places are counted in characters from 0, the end is exclusive. ``base``
    tells matches of the strict patterns, which are leftmost and do not overlap
    within a kind; the others were added by the classifier.

    A null or empty text has no spans. Repeated rows and null ids are judged
    like others. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Saved, since searching the texts is nearly all of the work.
    folder = new_folder(spark, "personal-data")
    candidates(docs, id_col, text_col).write.parquet(folder)
    found = judged(spark.read.parquet(folder))

    summary = found.where("value IS NOT NULL").groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n")).collect()
    groups = sorted((tuple(r)[:-1], r.n) for r in summary)
    kept = F.col("base")
    if groups:
        counts = np.array([float(n) for _, n in groups])
        keys = [g for g, _ in groups]
        votes = np.array([g[1 : 1 + len(VOTES)] for g in keys])
        weights = span_classifier(keys, likelihoods([g[0] for g in keys], votes, counts), counts)
        score = reduce(Column.__add__, (F.when(F.col(f) == v, w).otherwise(0.0) for (f, v), w in weights.items()))
        kept = kept | (~F.col("strict") & F.col("value").isNotNull() & (score > 0))  # a strict pattern's own check is final

    size = F.char_length("value")
    upto = F.sum(F.col("gap") + size).over(Window.partitionBy("row", "pattern").orderBy("place"))
    order = _of_kind({kind: F.lit(k) for k, kind in enumerate(KINDS)})
    span = F.struct((upto - size).alias("start"), order.alias("order"), upto.alias("end"), "kind", "base")
    # One shuffle serves the places within a text and the list of its spans.
    placed = found.withColumn("pattern", F.when(F.col("strict"), F.col("kind")).otherwise("loose")).repartition("row")
    spans = placed.select("row", "id", F.when(kept, span).alias("span")).groupBy("row").agg(F.first("id").alias(id_col), F.array_sort(F.collect_list("span")).alias("spans"))
    return spans.select(id_col, F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), s.base.alias("base"))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_at(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: the number of sure matches of each kind, their hash, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    sure = F.filter("spans", lambda s: s.base)

    def number(kind: str) -> Column:
        return F.size(F.filter("sure", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("sure", sure).select(
        "doc_id", *map(number, STRICT), F.sha2(span_text(F.col("sure")).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
