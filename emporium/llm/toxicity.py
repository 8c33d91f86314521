"""Toxicity grades by cumulative-link ordinal regression.

Severity has ordered grades 0, 1, 2, ...  One weight for each word, shared by
all grades, gives a text its toxicity z; ordered thresholds t_1 < t_2 < ...
give the chance of at least grade k as sigmoid(z - t_k).  The expected severity
is the sum of these chances.

The model is fitted on a bounded sample of labelled rows; all rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import LOWER, NOT_LETTERS, RangeHashes, flatten, pieces, words
from emporium.llm.tasks import map_batches

#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Words with a weight: those that say most about the grade.
VOCABULARY = 2_000
#: Bytes at the start of a word that make its stem.
STEM_BYTES = 5
#: Labelled texts that a word must be in to get a weight.
MIN_TEXTS = 8
PENALTY = 1.0
STEPS = 400


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the distinct lower-case words of each text,
    and of their stems, so that a word tells of others with another ending."""
    data, offsets = flatten(column)
    begins, ends, first = words(data, offsets, NOT_LETTERS)
    begins, ends = np.tile(begins, 2), np.concatenate([ends, np.minimum(begins + STEM_BYTES, ends)])
    hashes = RangeHashes(LOWER[data]).of(begins, ends)
    texts = np.tile(np.repeat(np.arange(len(column)), np.diff(first)), 2)
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[new], hashes[new]


@dataclass
class SeverityModel:
    """`weights` of the words whose sorted hashes are `vocabulary`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text numbers and places in the vocabulary of the known words."""
        texts, hashes = _distinct_words(column)
        places = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[places] == hashes if len(self.vocabulary) else np.zeros(len(hashes), bool)
        return texts[known], places[known]

    def chances(self, texts: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
        """For each of `n` texts, the chance of at least grade 1, 2, ..."""
        z = np.bincount(texts, self.weights[places], n)
        return 1 / (1 + np.exp(np.clip(self.thresholds - z[:, None], -50, 50)))

    def fit(self, texts: np.ndarray, places: np.ndarray, grades: np.ndarray) -> None:
        """Maximum likelihood with a quadratic penalty, by accelerated steps
        that are scaled by each word's number of texts."""
        at_least = grades[:, None] >= np.arange(1, len(self.thresholds) + 1)
        self.thresholds = np.log((1 - at_least.mean(0) + 1e-4) / (at_least.mean(0) + 1e-4))
        step_w = 1 / (np.bincount(places, minlength=len(self.weights)) + PENALTY)
        rows = np.arange(len(grades))
        speed_w, speed_t = np.zeros_like(self.weights), np.zeros_like(self.thresholds)
        for _ in range(STEPS):
            p = np.column_stack([np.ones(len(grades)), self.chances(texts, places, len(grades)),
                                 np.zeros(len(grades))])
            # Chance of the grade itself, and its slope in each of its two thresholds.
            upper, lower = p[rows, grades], p[rows, grades + 1]
            own = np.maximum(upper - lower, 1e-9)
            up, down = upper * (1 - upper) / own, lower * (1 - lower) / own
            slope_w = np.bincount(places, (up - down)[texts], len(self.weights)) - PENALTY * self.weights
            slope_t = np.bincount(grades, -up, len(self.thresholds) + 2)[1:-1] + np.bincount(
                grades + 1, down, len(self.thresholds) + 2)[1:-1]
            speed_w = 0.9 * speed_w + step_w * slope_w * 0.3
            speed_t = 0.9 * speed_t + slope_t / len(grades)
            self.weights = self.weights + speed_w
            self.thresholds = np.maximum.accumulate(self.thresholds + speed_t)


def train(spark: SparkSession, docs: DataFrame, grades: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """A model from the texts of `docs` and the integer `grade` of `grades`,
    joined on `doc_id`.

    Rows with a NULL grade or id are left out.  Of several grades of an id the
    highest counts, and of several texts the last in order.  Above `sample_rows`
    graded ids, those with the smallest hash are taken.
    """
    sample = (grades.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
              .groupBy("doc_id").agg(F.max("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    labelled = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("grade").alias("grade")).drop("doc_id"))
    top = labelled.agg(F.coalesce(F.max("grade"), F.lit(0)), F.count("*"),
                       F.coalesce(F.avg(F.sign("grade")), F.lit(0.0))).first()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts, hashes = _distinct_words(piece["text"])
            toxic = piece["grade"].to_numpy() > 0
            found, place = np.unique(hashes, return_inverse=True)
            yield pa.record_batch({"word": found.view(np.int64), "n": np.bincount(place, minlength=len(found)),
                                   "toxic": np.bincount(place, toxic[texts], len(found)).astype(np.int64)})

    counted = labelled.transform(map_batches, spread, "word long, n long, toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= MIN_TEXTS)
    surprise = F.abs(F.col("toxic") - F.col("n") * top[2]) / F.sqrt(F.col("n"))
    chosen = counted.orderBy(surprise.desc(), "word").limit(VOCABULARY).select("word").toPandas()["word"]
    model = SeverityModel(np.sort(chosen.to_numpy(np.int64).view(np.uint64)), np.zeros(len(chosen)),
                          np.zeros(max(1, top[0])))
    if not top[1]:
        model.thresholds += 50  # nothing is known, so nothing is toxic
        return model

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts, at = model.find(piece["text"])
            parts = np.split(at.astype(np.int32), np.searchsorted(texts, np.arange(1, len(piece))))
            yield pa.record_batch({"grade": piece["grade"], "places": pa.array(parts, pa.list_(pa.int32()))})

    rows = labelled.transform(map_batches, places, "grade int, places array<int>").toArrow()
    sizes = np.array([len(x) for x in rows["places"]], int)
    model.fit(np.repeat(np.arange(len(sizes)), sizes), rows["places"].combine_chunks().flatten().to_numpy(),
              rows["grade"].to_numpy())
    return model


def grade(spark: SparkSession, docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `toxic` (grade 1 or more is likelier
    than not), `grade` (the highest that is) and `severity` (the expected
    grade).  NULL counts as the empty text."""
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            chances = shared.value.chances(*shared.value.find(piece["text"]), len(piece))
            grades = (chances >= 0.5).sum(1)
            yield pa.record_batch({"doc_id": piece["doc_id"], "toxic": grades > 0, "grade": grades.astype(np.int32),
                                   "severity": chances.sum(1)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(
        map_batches, score, f"doc_id {kind}, toxic boolean, grade int, severity double")
