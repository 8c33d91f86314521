"""Prepares a text corpus for training: from raw documents to packed sequences.

STAGES lists the steps in order.  Each takes (spark, docs, corpus_dir) and
returns the documents that go on, with all their columns; the last one returns
the packed sequences.  Store the result of a stage before you call the next one, as
`run` does: a stage begins by deleting the intermediate tables of the one before.

Documents may have any other columns.  NULL and empty texts are of no known
language and go in the first stage, if there are labelled documents; later stages take them as
equal texts.  Repeated rows are copies, of which one stays.  An empty table
stays empty.  Texts of any length are read whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, language_id, near_dedup, packing, templates
from emporium.llm.scratch import ROW, Scratch, keep_rows, listed

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Intermediate tables of the stage that ran last.
_last: list[Scratch] = []


def _stage(work: Stage) -> Stage:
    @wraps(work)
    def begin(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
        while _last:
            _last.pop().clear()
        with listed(_last):
            return work(spark, docs, corpus_dir)

    return begin


@_stage
def known_language(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without
    letters, or without any n-gram of a known language, go.  Where no document
    is labelled there is nothing to tell by, and all stay."""
    filters = language_id.train(spark, docs)
    if not filters.languages:
        return docs
    rows = Scratch(spark, "known-language").number(docs)
    found = language_id.identify(spark, rows, filters, keep=(ROW,))
    return keep_rows(rows, found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0)))


@_stage
def distinct_texts(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    rows = Scratch(spark, "distinct-texts").number(docs)
    return keep_rows(rows, exact_dedup.find_copies(spark, rows).where("kept"))


@_stage
def distinct_contents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = Scratch(spark, "distinct-contents").number(docs)
    return keep_rows(rows, near_dedup.find_near_copies(spark, rows).where("kept"))


@_stage
def without_benchmark(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{corpus_dir.rstrip('/')}/benchmark.parquet")
    rows = Scratch(spark, "without-benchmark").number(docs)
    found = templates.find_passages(spark, rows, benchmark, doc_key=ROW)
    return rows.join(found.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


@_stage
def packed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents' token ids, in training sequences."""
    return packing.pack(docs, packing.rank_file())


STAGES = [("language", known_language), ("exact duplicates", distinct_texts), ("near duplicates", distinct_contents),
          ("benchmark passages", without_benchmark), ("packing", packed)]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All stages over the table documents of `corpus_dir`; each stage reads
    the rows that the one before has stored."""
    docs = spark.read.parquet(f"{corpus_dir.rstrip('/')}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, corpus_dir), f"stage-{number}")
    return docs
