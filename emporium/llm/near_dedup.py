"""Near duplicates by ProbMinHash of weighted word shingles.

Each shingle of a text starts a Poisson process whose rate is the shingle's
count.  An arrival falls on a random register; a register keeps the shingle that
came first.  Two texts agree in a register with the probability Jaccard
similarity of their shingles.  The processes of a text stop once no arrival can
come before those that its registers hold.

Links are checked on the sets of shingles, where a passage that a text repeats
counts once.  So a text that repeats a shingle also gets the registers that it
has when each of its shingles counts once; for other texts these are the same.

Registers in bands give candidates.  In each bucket of a band all texts are
first compared with one centre, so a bucket of n texts gives n - 1 pairs, which
link most copies.

Texts can be near each other and not the centre, as in a large group of copies
that were each changed elsewhere, or among texts that share a template.  So in
buckets whose texts are not all linked by then, each text is compared with all
texts of other classes.  Large buckets are cut into parts, and each two parts are
compared by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.flat import WHITE_SPACE, RangeHashes, flatten, mix, pieces, words
from emporium.llm.scratch import ROW, Scratch
from emporium.llm.tasks import map_batches, map_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 20, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Bands that share a choice of centres.
BANDS_PER_CENTRE = 5
#: Texts, and shingles of texts, that a part of a bucket has on average at most.
PART_TEXTS, PART_SHINGLES = 2000, 1 << 20


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of the distinct shingles of each text, in
    this order, and a hash of each text's words.  A text of fewer words than a
    shingle has one shingle of all its words; one without words has none."""
    data, offsets = flatten(column)
    begins, ends, first = words(data, offsets, WHITE_SPACE)
    runs = RangeHashes(RangeHashes(data).of(begins, ends))
    at = np.arange(len(begins))
    text = np.repeat(np.arange(len(column)), np.diff(first))
    last = first[1:][text]
    whole = (at == first[:-1][text]) | (at + SHINGLE_WORDS <= last)
    at, text, last = at[whole], text[whole], last[whole]
    hashes = runs.of(at, np.minimum(at + SHINGLE_WORDS, last))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[:len(text)])
    return text[new], hashes[new], np.diff(np.append(new, len(text))), runs.of(first[:-1], first[1:])


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The shingle, as 32 bits of its hash, in each register of `n` texts."""
    earliest = np.full(n * REGISTERS, ~np.uint64(0))
    time, arrival = np.zeros(len(text)), 0
    while len(text):
        draw = mix(hashes, arrival)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / weights
        register = ((draw & np.uint64(2047)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        # Positive floats sort as their bits do.
        clock = time.astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(earliest, text * REGISTERS + register, clock << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF))
        latest = earliest.reshape(n, REGISTERS).max(1) >> np.uint64(32)
        going = clock <= latest[text]
        text, hashes, weights, time = text[going], hashes[going], weights[going], time[going]
        arrival += 1
    return (earliest & np.uint64(0xFFFFFFFF)).reshape(n, REGISTERS)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        text, hashes, counts, whole = shingles(piece["text"])
        n = len(piece)
        some = np.bincount(text, minlength=n) > 0
        repeats = np.bincount(text[counts > 1], minlength=n) > 0
        once = repeats[text]
        registers = np.stack([signatures(text, hashes, counts, n),
                              signatures(text[once], hashes[once], np.ones(once.sum(), np.int64), n)], axis=1)
        registers = registers.reshape(n, 2, BANDS, BAND_REGISTERS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, 2, BANDS))
        for k in range(BAND_REGISTERS):
            keys = mix(keys ^ registers[..., k])
        # A text is in each bucket once.
        double = np.zeros(keys.shape, bool)
        double[:, 1] = keys[:, 1] == keys[:, 0]
        given = np.stack([some, repeats], axis=1)
        sizes = np.concatenate([[0], np.cumsum(given.sum(1) * BANDS)]).astype(np.int32)
        bands = pa.array(keys[given].ravel().view(np.int64), mask=double[given].ravel())
        yield pa.record_batch({
            ROW: piece[ROW], "words": whole.view(np.int64),
            "bands": pa.ListArray.from_arrays(pa.array(sizes), bands)})


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets of shingles are similar enough."""
    for piece in pieces(batches, "text_a"):
        sides = [shingles(piece[c])[:2] for c in ("text_a", "text_b")]
        pair, hashes = (np.concatenate(x) for x in zip(*sides))
        order = np.lexsort((hashes, pair))
        pair, hashes = pair[order], hashes[order]
        common = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(piece))
        total = np.bincount(pair, minlength=len(piece)) - common
        yield pa.record_batch({"a": piece["a"], "b": piece["b"]}).filter(pa.array(common >= SIMILARITY * total))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        text, hashes = shingles(piece["text"])[:2]
        sizes = np.bincount(text, minlength=len(piece))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.record_batch({"row": piece[ROW], "size": sizes.astype(np.int64),
                               "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))})


def _links_between(texts: pa.Table) -> pa.Table:
    """Links between the classes of texts in two parts of a bucket, or in one:
    as many as it takes to join the classes that have similar texts."""
    row, label, part = (texts[c].to_numpy() for c in ("row", "label", "part"))
    two_parts = texts["low"][0] != texts["high"][0]
    sets = texts["shingles"].combine_chunks()
    size = np.diff(sets.offsets.to_numpy())
    begin = np.cumsum(size) - size
    found, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    _, label, members = np.unique(label, return_inverse=True, return_counts=True)
    own, left, links = np.zeros(len(found), bool), np.ones(len(row), bool), []
    # The largest class comes last, when no other text is left to compare it with.
    for text in np.argsort(members[label], kind="stable"):
        left[text] = False
        other = left & (label != label[text])
        if two_parts:
            other &= part != part[text]
        if not other.any():
            continue
        mine = shingle[begin[text]:begin[text] + size[text]]
        own[mine] = True
        common = np.add.reduceat(own[shingle], begin, dtype=np.int64)
        own[mine] = False
        near = np.flatnonzero(other & (common >= SIMILARITY * (size + size[text] - common)))
        if len(near):
            classes, at = np.unique(label[near], return_index=True)
            links += [(row[text], row[b]) for b in near[at]]
            label[np.isin(label, classes)] = label[text]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _stars(keys: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with the centre of each of its buckets.
    `keys`: `bucket`, `turn` (which random order the centres come first in) and `row`."""
    centres = keys.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("row", "turn"), "row"))["row"].alias("b"),
                                         F.count("*").alias("n")).where("n > 1")
    pairs = keys.join(centres, "bucket").where("row <> b")
    return pairs.select(F.least("row", "b").alias("a"), F.greatest("row", "b").alias("b")).distinct()


def find_near_copies(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per row of `docs`, with its class of near duplicates.

    Texts with the same words in the same order are one text; texts that share
    at least SIMILARITY of their shingles are linked, and links carry on.
    Returns ROW, `doc_id`, `class_id` (the smallest id of the class; NULL ids
    come last), `class_size` and `kept`, true for one row of each class.  Texts
    that are NULL or have no words form one class.
    """
    scratch = Scratch(spark, "near-dedup")
    docs = scratch.number(docs, doc_id, "text")
    texts = docs.select(ROW, "text")
    profiles = scratch.store(
        texts.transform(map_batches, _profiles, f"{ROW} long, words long, bands array<long>"), "profiles")
    first = scratch.store(profiles.groupBy("words").agg(F.min_by("bands", ROW).alias("bands"), F.min(ROW).alias("row")), "texts")
    worded = scratch.store(profiles.select(ROW, "words"), "words")
    scratch.drop("profiles")

    keys = scratch.store(first.select("row", F.posexplode("bands").alias("band", "bucket")).where("bucket IS NOT NULL")
                         .withColumn("turn", F.expr(f"band % {BANDS} div {BANDS_PER_CENTRE}")), "keys")
    pairs = scratch.store(_stars(keys), "pairs")
    # The list of texts to read grows with the corpus, so it is never broadcast.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias(ROW)).distinct()
    read = scratch.store(texts.join(wanted.hint("merge"), ROW, "left_semi"), "pair-texts")
    side = lambda c: read.select(F.col(ROW).alias(c), F.col("text").alias(f"text_{c}"))
    links = scratch.store(pairs.join(side("a"), "a").join(side("b"), "b")
                          .transform(map_batches, _similar, "a long, b long"), "similar")
    scratch.drop("pairs", "pair-texts")
    labels = components(links, scratch, "first")

    # Buckets that still hold several classes; of those with the same texts, one.
    label = F.coalesce("label", "row").alias("label")
    classed = keys.join(labels.withColumnRenamed("node", "row"), "row", "left").select("row", "bucket", label)
    mixed = (classed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"),
                                           F.bit_xor(F.xxhash64("row")).alias("rows")).where("low < high AND n > 2")
             .groupBy("rows", "n").agg(F.min("bucket").alias("bucket")).select("bucket"))
    mixed = scratch.store(classed.join(mixed, "bucket"), "mixed")
    wanted = mixed.select(F.col("row").alias(ROW)).distinct()
    sets = scratch.store(texts.join(wanted.hint("merge"), ROW, "left_semi")
                         .transform(map_batches, _sets, "row long, size long, shingles array<long>"), "sets")
    parts = mixed.join(sets.select("row", "size"), "row").groupBy("bucket").agg(
        F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("size") / PART_SHINGLES)).alias("parts"))
    # Each text meets its own part and all others.
    meeting = (mixed.join(parts, "bucket").withColumn("part", F.expr("pmod(xxhash64(row), parts)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "row", "label")
             .join(sets.select("row", "shingles").hint("merge"), "row"))
    between = scratch.store(map_groups(meeting, ["bucket", "low", "high"], _links_between, "a long, b long"), "between")
    scratch.drop("mixed", "sets")
    labels = components(links.unionByName(between), scratch, "second").withColumnRenamed("node", "row")

    classes = first.select("words", "row").join(labels, "row", "left").select("words", label)
    rows = (docs.select(ROW, F.col(doc_id).alias("doc_id")).join(worded, ROW)
            .join(classes, "words").select(ROW, "doc_id", "label"))
    rows = scratch.store(rows, "rows")
    best = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(ROW))).alias("best")
    groups = scratch.store(rows.groupBy("label").agg(best, F.count("*").alias("class_size")), "classes")
    return rows.join(groups, "label").select(ROW, "doc_id", F.col("best.doc_id").alias("class_id"), "class_size",
                                             (F.col(ROW) == F.col(f"best.{ROW}")).alias("kept"))
