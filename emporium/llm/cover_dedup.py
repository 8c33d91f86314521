"""Removes passages of words that an earlier document has, by difference cover.

The places of a text are numbered modulo a period, and short windows are hashed
only at the places of a difference cover.  Its differences give every number
below the period, so wherever two documents share a long passage, some place of
the passage is a cover place in both, and both hash the same short window
there.  Only around such shared anchors are all long windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import WHITE_SPACE, RangeHashes, flatten, pieces, words
from emporium.llm.repeats import covered, order_of, repeated, shared_places
from emporium.llm.scratch import ROW, Scratch
from emporium.llm.tasks import map_batches

#: Words that make a repeated passage.
WINDOW = 50
#: A perfect difference cover: each number from 1 to 30 is one difference.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: A passage of WINDOW words holds this many from any of its first PERIOD places.
ANCHOR = WINDOW - PERIOD + 1


class _Words:
    """Word hashes of a column of texts, and where each text's words begin."""

    def __init__(self, column: pa.Array):
        data, offsets = flatten(column)
        begins, ends, self.first = words(data, offsets, WHITE_SPACE)
        self.hashes = RangeHashes(data).of(begins, ends)
        self.counts = np.diff(self.first)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        text = _Words(piece["text"])
        at = np.arange(len(text.hashes))
        place = at - np.repeat(text.first[:-1], text.counts)
        left = np.repeat(text.first[1:], text.counts) - at
        long = np.repeat(text.counts, text.counts) >= WINDOW
        chosen = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= ANCHOR) & long)
        of = np.repeat(np.arange(len(piece)), text.counts)[chosen]
        yield pa.record_batch({
            "anchor": RangeHashes(text.hashes).of(chosen, chosen + ANCHOR).view(np.int64),
            "doc": piece["doc"].take(pa.array(of)), "row": piece["row"].take(pa.array(of)),
            "place": place[chosen].astype(np.int32)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All long windows that hold a shared anchor near enough to their start."""
    for piece in pieces(batches, "text"):
        text = _Words(piece["text"])
        sizes = np.diff(piece["places"].offsets.to_numpy())
        of = np.repeat(np.arange(len(piece)), sizes)
        anchor = piece["places"].flatten().to_numpy() + text.first[of]
        near = covered(len(text.hashes), np.maximum(anchor - PERIOD + 1, text.first[of]), anchor + 1)
        at = np.flatnonzero(near & (np.repeat(text.first[1:], text.counts) - np.arange(len(near)) >= WINDOW))
        of = np.repeat(np.arange(len(piece)), text.counts)[at]
        yield pa.record_batch({
            "h1": RangeHashes(text.hashes).of(at, at + WINDOW).view(np.int64),
            "h2": (RangeHashes(text.hashes, 1).of(at, at + WINDOW) >> np.uint64(32)).astype(np.uint32).view(np.int32),
            "doc": piece["doc"].take(pa.array(of)), "row": piece["row"].take(pa.array(of)),
            "place": (at - text.first[of]).astype(np.int32)})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        totals, removed, kept = [], [], []
        for text, places in zip(piece["text"].to_pylist(), piece["places"]):
            own = (text or "").encode().split()
            if places.is_valid:
                begins = places.values.to_numpy()
                gone = covered(len(own), begins, begins + WINDOW)
                totals.append(len(own))
                own = [word for word, out in zip(own, gone.tolist()) if not out]
                removed.append(totals[-1] - len(own))
            else:
                totals.append(len(own))
                removed.append(0)
            kept.append(b" ".join(own))
        yield pa.record_batch({"doc_id": piece["doc_id"], "n_words": pa.array(totals, pa.int64()),
                               "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of `docs` without the words of passages that repeat.

    A word goes if it lies in a window of WINDOW words that also starts, word
    for word, in a document with a smaller `doc_id`.  Returns `doc_id`,
    `n_words`, `n_removed` and `kept`: the UTF-8 bytes of the other words with
    one space between them.  NULL texts have no words.  Rows with the same id,
    or with NULL ids, never remove each other's words.
    """
    scratch = Scratch(spark, "cover-dedup")
    docs = scratch.number(docs, "doc_id", "text")
    texts = docs.select(F.col(ROW).alias("row"), order_of("doc_id").alias("doc"), "text")
    places = shared_places(scratch, texts.transform(
        map_batches, _anchors, "anchor long, doc long, row long, place int"))
    windows = scratch.store(texts.join(places.hint("merge"), "row").transform(
        map_batches, _windows, "h1 long, h2 int, doc long, row long, place int"), "windows")
    scratch.drop("places")
    gone = scratch.store(repeated(scratch, windows, "windows").groupBy("row")
                         .agg(F.collect_list("place").alias("places")), "repeats")
    scratch.drop("windows", "windows-first")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col(ROW).alias("row"), "doc_id", "text").join(gone.hint("merge"), "row", "left").transform(
        map_batches, _without, f"doc_id {kind}, n_words long, n_removed long, kept binary")
