"""Groups spelling variants: words that differ by one letter, from PartEnum signatures.

A word is seen as the multisets of letters of its two halves, that is as binary
vectors in which one edit changes at most two places.  Partition: the edit lies
in one half and leaves the other as it is.  Enumerate: the letters of the edited
half fall into GROUPS groups, and the edit changes at most two of them.  So two
words with an edit between them share a signature made of one whole half and all
but some groups of the other.  Equal signatures are joined, and the pairs that
meet are checked letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import mix
from emporium.llm.scratch import Scratch
from emporium.llm.tasks import map_batches

#: Latin letters, with and without accents.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
GROUPS = 4
#: What a word is to the other one of a pair: as long, one letter longer or shorter.
SAME, LONGER, SHORTER = 0, 1, 2


def read_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each word of the texts, with all columns but `text`, and A-Z
    in lower case.  NULL and empty texts have no words."""
    capitals, small = ("".join(map(chr, range(ord(a), ord(a) + 26))) for a in "Aa")
    found = F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0)))
    rest = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*rest, found.alias("word")).withColumn("word", F.translate("word", capitals, small))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["word"].to_pylist()
        size = np.array([len(text) for text in texts])
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        begin = np.cumsum(size) - size
        sums = np.zeros((GROUPS, len(letters) + 1), np.uint64)
        for group in range(GROUPS):
            np.cumsum(np.where(letters % GROUPS == group, mix(letters), 0), out=sums[group, 1:], dtype=np.uint64)
        made: list[tuple[int, np.ndarray]] = []
        for role, changed in ((SAME, 2), (LONGER, 1), (SHORTER, 1)):
            longer = size + (role == SHORTER)
            for half in (0, 1):
                # The longer word of a pair says where both are cut.
                kept = longer // 2 if half == 0 else longer - longer // 2
                cut = begin + (kept if half == 0 else size - kept)
                parts = sums[:, cut] - sums[:, begin], sums[:, begin + size] - sums[:, cut]
                whole, edited = parts if half == 0 else parts[::-1]
                whole = whole.sum(axis=0, dtype=np.uint64)
                for left_out in combinations(range(GROUPS), changed):
                    rest = np.delete(edited, left_out, axis=0).sum(axis=0, dtype=np.uint64)
                    kind = len(made) if role != SHORTER else len(made) - 2 * GROUPS
                    made.append((role, mix(mix(whole, kind) + rest) ^ mix(longer.astype(np.uint64), kind)))
        at = pa.array(np.repeat(np.arange(len(texts)), len(made)))
        yield pa.record_batch({
            "signature": np.stack([x for _, x in made], axis=1).ravel().view(np.int64),
            "role": np.tile(np.array([role for role, _ in made], np.int8), len(texts)),
            "word": batch["word"].take(at), "n": batch["n"].take(at)})


def near_words(words: DataFrame) -> DataFrame:
    """The pairs of words (`word`, `near`, and how often `near` occurs,
    `near_n`) that differ by one inserted, deleted or replaced letter, both ways
    round.  `words` has distinct words of two letters or more, and `n`."""
    made = words.transform(map_batches, _signatures, "signature long, role byte, word string, n long")
    left = made.where(F.col("role") != SHORTER)
    right = made.where(F.col("role") != LONGER).select(
        "signature", F.col("role").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    alike = (F.col("role") == LONGER) == (F.col("other") == SHORTER)
    once = (F.col("role") == LONGER) | (F.col("word") < F.col("near"))
    # A word has many signatures, so a table of words that looks small enough to be
    # broadcast makes far more rows than one process can hold.
    pairs = (left.join(right.hint("merge"), "signature").where(alike & once & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    ways = F.array(F.struct("word", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def group_variants(spark: SparkSession, words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The usual form of each word, as far as it seems to be a variant of one.

    `words` has a row for each `word` said; NULL is none.  Words with fewer than `letters` code
    points, or said fewer than `least` times, are left out.  Two words are near
    if one inserted, deleted or replaced code point turns one into the other.
    Returns for each other word `word`, its `form`: the near word said most
    often (of several, the first by code points) if that is at least `times` as
    often, else NULL; `root`, where forms of forms end, or the word itself;
    `n` and `form_n`, how often word and form are said, and `n_near`, the number
    of near words.  Other columns are ignored.
    """
    if letters < 2 or times < 2:
        raise ValueError("words need two letters or more, and a form must be said more often than its variants")
    scratch = Scratch(spark, "spelling")
    said = scratch.store(words.where(F.char_length("word") >= letters).groupBy("word")
                         .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "words")
    near = near_words(said).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    often = -F.col("most.less") >= F.col("n") * times
    forms = scratch.store(said.join(near.hint("merge"), "word", "left").select(
        "word", F.when(often, F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(often, -F.col("most.less")).alias("form_n")), "forms")
    # Each step doubles how many forms a root is away.
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    for step in count():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = scratch.store(roots.join(further.hint("merge"), "root").select("word", F.col("further").alias("root"),
                                                                 (F.col("further") != F.col("root")).alias("moved")),
                              f"roots-{step}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots.hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
