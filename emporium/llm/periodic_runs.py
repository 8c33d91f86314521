"""Stretches of words that repeat with a fixed period, from tiles.

A run with period p holds a stretch of equal places: word i is word i + p.  For
each octave of periods, a text is cut at boundaries so close that every such
stretch holds a whole block between two of them.  A tile is a row of such
blocks with the words around it, and is solved by itself: hashes of blocks tell
which periods hold at which boundary, and from there the match is followed to
both sides, as a Z-function does, for all periods at once.  What reaches over
the edge of a tile is a fragment.  Fragments meet by document and period and are
stitched together.

Words are compared by hashes of 1, 2, 4, ... words.  Only fragments are shuffled, and
the texts that have some.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.flat import WHITE_SPACE, RangeHashes, flatten, mix, pieces, words
from emporium.llm.repeats import covered
from emporium.llm.scratch import ROW, Scratch
from emporium.llm.tasks import map_batches

#: The fewest words of a run; it also repeats its period at least twice.
SHORTEST = 12
#: Blocks in a tile, and how many pairs of a block and a period are compared together.
TILE, TOGETHER = 64, 1 << 21

FRAGMENT = "struct<period int, begin int, end int>"
RUN = "struct<start long, length long, period long>"


def _places(period):
    """The fewest equal places in a run."""
    return np.maximum(SHORTEST - period, period)


def _fragments(hashes: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Fragments in texts that begin at the words `first`: `text`, `period`, and
    the equal places from `begin` to `end` of each."""
    counts = np.diff(first)
    found = []
    spans = [hashes]  # spans[j][i]: the 2**j words from i on
    low = 1
    while len(own := np.flatnonzero(counts >= max(SHORTEST, 2 * low))):
        periods = np.arange(low, 2 * low)
        block, size = 0, 1
        while 4 * size - 1 <= _places(periods).min():
            block, size = block + 1, 2 * size
        while len(spans) <= block:
            last, step = spans[-1], 1 << len(spans) - 1
            longer = np.zeros_like(last)
            longer[:len(last) - step] = mix(last[:len(last) - step] * np.uint64(3) ^ mix(last[step:]))
            spans.append(longer)
        blocks = (counts[own] - low) // size
        text = np.repeat(own, blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        at, stop = first[text] + number * size, first[text + 1]
        hits = []
        rows = max(1, TOGETHER // low)
        for start in range(0, len(at), rows):
            other = at[start:start + rows, None] + periods
            inside = other + size <= stop[start:start + rows, None]
            equal = spans[block][np.where(inside, other, 0)] == spans[block][at[start:start + rows], None]
            row, period = np.nonzero(equal & inside)
            hits.append(np.stack([row + start, period + low]))
        row, period = np.concatenate(hits, axis=1)
        tile = number[row] // TILE
        order = np.lexsort((row, period, tile, text[row]))
        row, period, tile = row[order], period[order], tile[order]
        # Blocks in a row that repeat with the same period are one fragment.
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1] + 1) | (period[1:] != period[:-1]) | (tile[1:] != tile[:-1])
        new[1:] |= text[row[1:]] != text[row[:-1]]
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(row))[:len(head)] - 1
        period, text, tile = period[head], text[row[head]], tile[head]
        begin, end = at[row[head]], at[row[tail]] + size
        for j in reversed(range(block)):
            step = 1 << j
            back = begin - step
            ok = back >= first[text]
            back = np.where(ok, back, 0)
            begin = begin - step * (ok & (spans[j][back] == spans[j][back + period]))
            ok = end + period + step <= first[text + 1]
            on = np.where(ok, end, 0)
            end = end + step * (ok & (spans[j][on] == spans[j][np.where(ok, on + period, 0)]))
        # A fragment inside its tile is a whole stretch, so a short one is none.
        edge = first[text] + tile * TILE * size
        crosses = (begin <= edge - size + 1) | (end >= edge + TILE * size + size - 1)
        keep = crosses | (end - begin >= _places(period))
        found.append(np.stack([text, period, begin - first[text], end - first[text]])[:, keep])
        low *= 2
    text, period, begin, end = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
    return {"text": text, "period": period, "begin": begin, "end": end}


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Pieces of the table with the fragments of each text."""
    for piece in pieces(batches, "text"):
        data, offsets = flatten(piece["text"])
        begins, ends, first = words(data, offsets, WHITE_SPACE)
        found = _fragments(RangeHashes(data).of(begins, ends), first)
        order = np.argsort(found["text"], kind="stable")
        bounds = np.searchsorted(found["text"][order], np.arange(len(piece) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays(
            [pa.array(found[x][order].astype(np.int32)) for x in ("period", "begin", "end")], ["period", "begin", "end"])
        yield piece, pa.ListArray.from_arrays(pa.array(bounds), values)


def _with_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, fragments in _solved(batches):
        some = pa.array(np.diff(fragments.offsets.to_numpy()) > 0)
        yield pa.record_batch({"doc_id": piece["doc_id"], "text": piece["text"], "fragments": fragments}).filter(some)


def _collapsed(piece: pa.RecordBatch, runs: pa.ListArray) -> pa.RecordBatch:
    """Texts without the words that repeat what a run began with."""
    counts, kept = [], []
    sizes = np.diff(runs.offsets.to_numpy())
    for text, own, some in zip(piece["text"].to_pylist(), runs, sizes.tolist()):
        said = (text or "").encode().split()
        counts.append(len(said))
        if some:
            start, length, period = (own.values.field(x).to_numpy() for x in ("start", "length", "period"))
            gone = covered(len(said), start + period, start + length)
            said = [word for word, out in zip(said, gone.tolist()) if not out]
        kept.append(b" ".join(said))
    return pa.record_batch({"doc_id": piece["doc_id"], "n_words": pa.array(counts, pa.int64()), "runs": runs,
                            "kept": pa.array(kept, pa.binary())})


def _without_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
    for piece, fragments in _solved(batches):
        rest = piece.filter(pa.array(np.diff(fragments.offsets.to_numpy()) == 0))
        yield _collapsed(rest, pa.array([[]] * len(rest), kind))


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        yield _collapsed(piece, piece["runs"])


def stitch(fragments: DataFrame) -> DataFrame:
    """The runs of each text, from `row`, `period`, `begin` and `end` of its
    fragments: `row` and the sorted `runs`."""
    before = Window.partitionBy("row", "period").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row", "period").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = fragments.withColumn("apart", F.coalesce(F.col("begin") > F.max("end").over(before), F.lit(True)))
    whole = (apart.withColumn("stretch", F.count_if("apart").over(upto)).groupBy("row", "period", "stretch")
             .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
             .where(F.col("end") - F.col("begin") >= F.greatest(F.lit(SHORTEST) - F.col("period"), F.col("period"))))
    # A multiple of a period gives the same run once more.
    runs = (whole.groupBy("row", F.col("begin").cast("long").alias("start"),
                          (F.col("end") + F.col("period")).cast("long").alias("stop"))
            .agg(F.min("period").cast("long").alias("period")))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    by_start = F.array_sort(F.collect_list(F.struct("start", "period", run.alias("run"))))
    return runs.groupBy("row").agg(F.transform(by_start, lambda x: x.run).alias("runs"))


def find_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The runs of each row of `docs` (`doc_id`, `text`), and what is left
    without them.

    A run is a stretch of words in which words one period apart are equal, as
    long as can be, at least SHORTEST words and two periods; the period is its
    smallest.  Words are parted by ASCII white space.  Returns `doc_id`,
    `n_words`, `runs` (start, length and period, by start and period) and
    `kept`: the UTF-8 bytes of the text's words with one space between them,
    without the words that a run has after its first period.  NULL and empty texts have no words, equal rows
    have equal results, and other columns are ignored.  A text is read whole by
    one task, which takes some 30 times the memory of the longest.
    """
    scratch = Scratch(spark, "periodic-runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    result = f"doc_id {kind}, n_words long, runs array<{RUN}>, kept binary"
    some = scratch.store(
        texts.transform(map_batches, _with_fragments, f"doc_id {kind}, text string, fragments array<{FRAGMENT}>")
        .withColumn(ROW, F.monotonically_increasing_id()), "fragments")
    runs = stitch(some.select(F.col(ROW).alias("row"), F.inline("fragments")))
    some = some.select(F.col(ROW).alias("row"), "doc_id", "text").join(runs, "row", "left").withColumn(
        "runs", F.coalesce("runs", F.array().cast(f"array<{RUN}>")))
    return (texts.transform(map_batches, _without_fragments, result)
            .unionByName(some.transform(map_batches, _with_runs, result)))
