"""Corpus jobs: one function per operator.

`corpus_dir` holds the tables documents and benchmark as Parquet; conversations
and toxicity grades come as DataFrames.  Each job applies its operator to a whole table and returns its
decisions, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm import (
    chat_trees, cover_dedup, exact_dedup, hidden_markov, language_id, near_dedup, packing,
    periodic_runs, spelling, suffix_dedup, templates, toxicity, vantage_trees)
from emporium.llm.scratch import ROW, Scratch


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def _part(parts: int, held_out: int = 2) -> Column:
    """Whether a document is held out from training, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out, F.lit(False))


def text_likelihood(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How likely each document is under a hidden Markov model of the corpus,
    learnt from six sevenths of it."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", _part(7).alias("held_out"), "text")
    docs = Scratch(spark, "likelihood").number(docs)
    scores = hidden_markov.score_texts(spark, docs, "NOT held_out")
    return docs.drop("text").join(scores, ROW).drop(ROW)


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The class of near duplicates of each document, and which one stays."""
    return near_dedup.find_near_copies(spark, _table(spark, corpus_dir, "documents")).drop(ROW)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that
    an earlier document has."""
    kept = cover_dedup.remove_repeats(spark, _table(spark, corpus_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes or more that
    an earlier document has."""
    kept = suffix_dedup.remove_repeats(spark, _table(spark, corpus_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items, with the items."""
    return templates.find_passages(spark, _table(spark, corpus_dir, "documents"),
                                   _table(spark, corpus_dir, "benchmark"))


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = _table(spark, corpus_dir, "documents").withColumn("held_out", _part(4))
    filters = language_id.train(spark, docs.where("NOT held_out"))
    return language_id.identify(spark, docs, filters, keep=("doc_id", "held_out"))


def toxicity_grades(spark: SparkSession, corpus_dir: str, grades: DataFrame) -> DataFrame:
    """The severity of each document's toxicity, as learnt from `grades`
    (doc_id, grade), where grades count up from 0, not toxic."""
    docs = _table(spark, corpus_dir, "documents")
    return toxicity.grade(spark, docs, toxicity.train(spark, docs, grades))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Which document stays of each group of texts equal but for white space."""
    found = exact_dedup.find_copies(spark, _table(spark, corpus_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def chat_format(spark: SparkSession, said: DataFrame) -> DataFrame:
    """Formats each conversation of `said` (conv_id, turn, role, text) as a
    reply tree, and returns digests of the turns and of the learned text as read
    back from the formatted string."""
    # Each turn answers the one before; rows of the same turn go by role and text.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    node = lambda n: F.struct(F.col("conv_id"), n.alias("place"))
    messages = said.withColumn("place", place).select(
        node(F.col("place")).alias("id"), F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"))
    chats = chat_trees.format_trees(spark, messages)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.learned), lambda s: s.text), "")
    turns = chat_trees.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = chat_trees.unescape(learned)
    return chats.select(
        F.col("root.conv_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Which part of which training sequence holds each piece of a document."""
    pieces = packing.pack(_table(spark, corpus_dir, "documents"), packing.rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product.

    Branches of a tree are skipped a little earlier than an exact search would.
    """
    vectors = _table(spark, corpus_dir, "embeddings")
    return vantage_trees.nearest(spark, vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, relax=1.5)


def periodic_words(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The runs of words in each of `docs` (doc_id, text) that repeat with a
    period: their number, the longest, and digests of all runs and of the text
    without what they repeat."""
    found = periodic_runs.find_runs(spark, docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start, r.period)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.less")).alias("length"),
        "longest.period", F.floor(-F.col("longest.less") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """The usual spelling of each `word` that is said often enough."""
    return spelling.group_variants(spark, words)
