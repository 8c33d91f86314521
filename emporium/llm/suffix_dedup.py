"""Removes strings of bytes that an earlier document has, from sampled suffixes.

Sorting all suffixes of a corpus takes many times its size.  Instead a sample
of suffixes is compared, and what holds for the others is induced from it:

1. Each string of STRING bytes holds one anchor, its place with the smallest
   hash of CORE bytes.  The anchor depends on the string alone, so equal strings
   have equal anchors at equal distances.
2. Strings in a row that hold the same anchor form a run, which is compared as a
   whole.  If an earlier document has the run, it has all its strings.
3. Only where documents share an anchor but not the run, as at the ends of a
   repeated passage, are the strings of the run compared one by one.

Spark sorts and merges the hashes on disk, so a task's memory does not grow with
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import RangeHashes, flatten, pieces
from emporium.llm.repeats import covered, order_of, repeated, shared_places
from emporium.llm.scratch import ROW, Scratch
from emporium.llm.tasks import map_batches

#: Bytes that make a repeated string, and those that an anchor is chosen by.
STRING, CORE = 50, 24


class _Runs:
    """The runs of a column of texts: `begin` and `end` of the first bytes of
    their strings, the `text` they are in, and the hash of their `core`."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = flatten(column)
        self.hashes = RangeHashes(self.data)
        cores = self.hashes.windows(CORE)
        # The least hash of each string; the low bits tell its place, and the
        # first of equal cores is taken.
        bits = max(1, int(len(self.data)).bit_length())
        low = np.uint64((1 << bits) - 1)
        least, width, goal = cores & ~low | np.arange(len(cores), dtype=np.uint64), 1, STRING - CORE + 1
        while width < goal:
            step = min(width, goal - width)
            least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
            width += step
        anchor = (least & low).astype(np.int64)
        sizes = np.maximum(np.diff(self.offsets) - STRING + 1, 0)  # strings in each text
        of = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.offsets[of]
        new = np.ones(len(at), bool)
        new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (of[1:] != of[:-1])
        first = np.flatnonzero(new)
        self.text, self.begin = of[first], at[first]
        self.end = self.begin + np.diff(np.append(first, len(at)))
        self.core = cores[anchor[self.begin]]

    def place(self, chosen: np.ndarray) -> np.ndarray:
        return (self.begin - self.offsets[self.text])[chosen].astype(np.int32)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        runs = _Runs(piece["text"])
        text = pa.array(runs.text)
        yield pa.record_batch({"anchor": runs.core.view(np.int64), "doc": piece["doc"].take(text),
                               "row": piece["row"].take(text), "place": runs.place(slice(None))})


def _hashed(runs: _Runs, begins: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    second = (RangeHashes(runs.data, 1).of(begins, ends) >> np.uint64(32)).astype(np.uint32)
    return {"h1": runs.hashes.of(begins, ends).view(np.int64), "h2": second.view(np.int32)}


def _chosen(piece: pa.RecordBatch) -> tuple[_Runs, np.ndarray]:
    """The runs that begin at `places`."""
    runs = _Runs(piece["text"])
    of = np.repeat(np.arange(len(piece)), np.diff(piece["places"].offsets.to_numpy()))
    wanted = piece["places"].flatten().to_numpy() + runs.offsets[of]
    return runs, np.flatnonzero(np.isin(runs.begin, wanted))


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        runs, chosen = _chosen(piece)
        text = pa.array(runs.text[chosen])
        yield pa.record_batch({
            "anchor": runs.core[chosen].view(np.int64),
            **_hashed(runs, runs.begin[chosen], runs.end[chosen] + STRING - 1), "doc": piece["doc"].take(text),
            "row": piece["row"].take(text), "place": runs.place(chosen),
            "n": (runs.end - runs.begin)[chosen].astype(np.int32)})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        runs, chosen = _chosen(piece)
        sizes = (runs.end - runs.begin)[chosen]
        at = np.arange(sizes.sum()) + np.repeat(runs.begin[chosen] - np.cumsum(sizes) + sizes, sizes)
        of = np.repeat(runs.text[chosen], sizes)
        yield pa.record_batch({
            **_hashed(runs, at, at + STRING), "doc": piece["doc"].take(pa.array(of)),
            "row": piece["row"].take(pa.array(of)), "place": (at - runs.offsets[of]).astype(np.int32),
            "n": np.ones(len(at), np.int32)})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        data, offsets = flatten(piece["text"])
        places = piece["places"]
        of = np.repeat(np.arange(len(piece)), np.diff(places.offsets.to_numpy()))
        found = places.flatten()
        begins = found.field("place").to_numpy() + offsets[of]
        gone = covered(len(data), begins, begins + found.field("n").to_numpy() + STRING - 1)
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        cuts = offsets[:-1][np.diff(offsets) > 0]
        starts[cuts] = gone[cuts]
        left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
        kept = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(piece), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
        yield pa.record_batch({"doc_id": piece["doc_id"], "n_bytes": np.diff(offsets), "n_removed": sums(gone),
                               "n_spans": sums(starts), "kept": kept.cast(pa.binary())})


def _repeats(scratch: Scratch, hashed: DataFrame, name: str) -> DataFrame:
    """`row`, `place` and `n` of what an earlier document has, found for one half
    of all hashes after the other, so that the disk holds half the shuffle."""
    halves = []
    for half in (0, 1):
        part = f"{name}-{half}"
        found = repeated(scratch, hashed.where(F.col("h1").bitwiseAND(1) == half), part)
        halves.append(scratch.store(found.select("row", "place", "n"), part))
        scratch.drop(f"{part}-first")
    return halves[0].unionByName(halves[1])


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of `docs` without the bytes of strings that repeat.

    A byte goes if it lies in a string of STRING bytes that also starts in a
    document with a smaller `doc_id`.  Returns `doc_id`, `n_bytes`,
    `n_removed`, `n_spans` (stretches removed) and `kept`, the other bytes.
    NULL counts as the empty text.  Rows with the same id, or with NULL ids,
    never remove each other's bytes.
    """
    scratch = Scratch(spark, "suffix-dedup")
    docs = scratch.number(docs, "doc_id", "text")
    texts = docs.select(F.col(ROW).alias("row"), order_of("doc_id").alias("doc"), "text")
    places = shared_places(scratch, texts.transform(
        map_batches, _anchors, "anchor long, doc long, row long, place int"))
    runs = scratch.store(texts.join(places.hint("merge"), "row").transform(
        map_batches, _whole_runs, "anchor long, h1 long, h2 int, doc long, row long, place int, n int"), "runs")
    scratch.drop("places")
    whole = _repeats(scratch, runs, "whole")
    # Runs without an earlier equal, where other documents have another run
    # around the same anchor.
    # Stored first, so that Spark can split the join of a frequent anchor.
    several = scratch.store(runs.groupBy("anchor").agg(F.min("h1").alias("low"), F.max("h1").alias("high"))
                            .where("low < high").select("anchor"), "several")
    open_ = (runs.join(several.hint("merge"), "anchor", "left_semi").select("row", "place")
             .join(whole.select("row", "place"), ["row", "place"], "left_anti")
             .groupBy("row").agg(F.array_sort(F.collect_list("place")).alias("places")))
    open_ = scratch.store(open_, "open")
    scratch.drop("runs", "several")
    strings = scratch.store(texts.join(open_.hint("merge"), "row").transform(
        map_batches, _strings, "h1 long, h2 int, doc long, row long, place int, n int"), "strings")
    scratch.drop("open")
    single = _repeats(scratch, strings, "single")
    scratch.drop("strings")
    gone = scratch.store(whole.unionByName(single).groupBy("row")
                         .agg(F.collect_list(F.struct("place", "n")).alias("places")), "repeats")
    scratch.drop("whole-0", "whole-1", "single-0", "single-1")
    kind = docs.schema["doc_id"].dataType.simpleString()
    none = F.array().cast("array<struct<place int, n int>>")
    return (docs.select(F.col(ROW).alias("row"), "doc_id", "text").join(gone.hint("merge"), "row", "left")
            .withColumn("places", F.coalesce("places", none)).transform(
                map_batches, _without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
