"""Prepare a text corpus for training: from raw documents to token files.

Each stage takes the session, the documents that the stage before has kept,
and the folder with the other tables. All but the last return documents with
the columns they came with, whatever the names of further ones.

Nulls are values like others: a document without text is in no known language
and goes, and a missing source or language is one of its own in the mixture.
Of equal documents the smallest id stays; rows that repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.decontaminate import find_benchmark_passages, is_contaminated
from crease.llm.language import UNKNOWN, identify, trained_on
from crease.llm.mixing import mix
from crease.llm.near_duplicates import near_duplicates
from crease.llm.token_files import default_tokenizer, token_files_of
from crease.sources.tables import read_table
from crease.sources.workspace import new_folder

#: Below this mean probability, no language stands out from the rest.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in a language that the labelled ones have; missing languages are filled in."""
    # Columns that have the names of the results get others meanwhile.
    names = {c: f"given_{c}" if c in ("lang_pred", "score") else c for c in docs.columns}
    found = identify(docs.withColumnsRenamed(names), trained_on(docs))
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*(F.col(n).alias(c) for c, n in names.items()))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    found = find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.where(is_contaminated()).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample in which large sources, languages and topics have given up part of their lead."""
    return docs.join(mix(docs).where("sampled").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's token ids lie in the files written for training."""
    return token_files_of(docs, default_tokenizer())


STAGES = [
    ("known languages", keep_known_languages),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark passages", drop_contaminated),
    ("mixture", sample_mixture),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the ``documents`` in a folder; what each returns is saved before the next begins."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
