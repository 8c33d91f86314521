"""Benchmark passages in documents, also with other numbers, names or units.

Words are reduced to a template: a number, a unit after a number, and a name
each become a placeholder.  Any word with one capital at its start counts as a name:
a sentence can begin with one.  Windows of the template of each
benchmark item are looked up by hash in the templates of all documents.  Where
one is found, windows in a row form a passage, and the values that fill its slots
must agree: each value of the item stands for one value in the passage and the
other way round, as it does when a question was given new parameters.  Each
passage is checked on its own, so a document may hold a question several times
with other parameters.

Windows of the words themselves, in lower case, are looked up as well.  Where
one is found the item is copied word for word, whatever its template is.

The benchmark is sent to the tasks in blocks of bounded size, so it may be of
any size; each block takes one pass over the documents, which never move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.flat import LOWER, NOT_LETTERS, RangeHashes, flatten, mix, pieces, words
from emporium.llm.tasks import map_batches

#: Words in a window; shorter items are looked up as a whole, and their templates
#: only from SHORTEST words on.
WINDOW, SHORTEST = 13, 8
#: Words of the benchmark that are sent to the tasks at once.
BLOCK_WORDS = 1_000_000
#: Units that can follow a number.
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons "
         "lb pound pounds ounce ounces ml l liter liters litre litres gallon gallons s second seconds minute minutes h "
         "hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree "
         "degrees").split()
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64), 7)[0] for k in range(3))

_DIGIT = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
_BETWEEN = NOT_LETTERS & ~_DIGIT
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))


def _capitals(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a capital stands at each of the places: A-Z, or one with an accent
    (U+00C0 to U+00DE), which UTF-8 writes as 0xC3 and a second byte."""
    after = data[np.minimum(at + 1, len(data) - 1)] if len(data) else data[at]
    return _UPPER[data[at]] | ((data[at] == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97))


def _hash_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RangeHashes(LOWER[data]).of(begins, ends)


def _units() -> np.ndarray:
    data, offsets = flatten(pa.array(UNITS))
    return np.sort(_hash_words(data, offsets[:-1], offsets[1:]))


class Templates:
    """The templates of a column of texts: for each word its `value`, and its
    `sign`, which is a placeholder where the word is a slot."""

    def __init__(self, column: pa.Array):
        data, offsets = flatten(column)
        # A point or comma between digits belongs to the number.
        digit = np.zeros(len(data) + 2, bool)
        digit[1:-1] = _DIGIT[data]
        data = np.where(digit[:-2] & digit[2:] & np.isin(data, [ord("."), ord(",")]), ord("0"), data).astype(np.uint8)
        begins, ends, self.first = words(data, offsets, _BETWEEN)
        self.value = _hash_words(data, begins, ends)
        number = _DIGIT[data[begins]]
        after_number = np.zeros(len(begins), bool)
        after_number[1:] = number[:-1]
        unit = after_number & np.isin(self.value, _units())
        # A capital, then a small letter.
        second = begins + 1 + (data[begins] == 0xC3)
        name = _capitals(data, begins) & (second < ends) & ~_capitals(data, np.minimum(second, ends - 1))
        self.slot = number | unit | name
        self.sign = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, self.value)))

    def windows(self, sizes: Iterable[tuple[int, bool]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, first words and hashes of the windows: of all as they
        are worded, or of the templates that are not mostly slots."""
        hashes = {True: RangeHashes(self.value, 4), False: RangeHashes(self.sign, 3)}
        ends = np.repeat(self.first[1:], np.diff(self.first))
        slots = np.concatenate([[0], np.cumsum(self.slot)])
        for size, worded in sizes:
            at = np.arange(max(0, len(self.sign) - size + 1))
            at = at[at + size <= ends[:len(at)]]
            if not worded:
                at = at[2 * (slots[at + size] - slots[at]) < size]
            yield at, hashes[worded].of(at, at + size)


class Block:
    """Windows of some benchmark items, sorted by hash, for each window size and
    for words (True) and templates (False)."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids, self.templates = ids, Templates(texts)
        lengths = np.diff(self.templates.first)
        self.item = np.repeat(np.arange(len(ids)), lengths)
        self.sizes = {}
        sizes = [(int(size), worded) for size in np.unique(np.clip(lengths, 0, WINDOW)) if size
                 for worded in (True, False) if worded or size >= SHORTEST]
        for (size, worded), (at, hashes) in zip(sizes, self.templates.windows(sizes)):
            whole = np.clip(lengths, 0, WINDOW)[self.item[at]] == size
            order = np.argsort(hashes[whole], kind="stable")
            self.sizes[size, worded] = at[whole][order], hashes[whole][order]

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int, bool]]:
        """Text number, item number, windows found, and whether slots differ in
        the longest passage."""
        texts = Templates(column)
        text = np.repeat(np.arange(len(column)), np.diff(texts.first))
        found = []
        for ((size, worded), (places, hashes)), (at, own) in zip(self.sizes.items(), texts.windows(self.sizes)):
            low = np.searchsorted(hashes, own)
            hit = hashes[np.minimum(low, len(hashes) - 1)] == own if len(hashes) else np.zeros(len(own), bool)
            at, low, own = at[hit], low[hit], own[hit]
            times = np.searchsorted(hashes, own, "right") - low
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            there = places[np.repeat(low, times) + nth]
            at = np.repeat(at, times)
            found.append(np.stack([text[at], self.item[there], at - there, at, np.full(len(at), size),
                                   np.full(len(at), not worded)]))
        windows = np.concatenate(found, axis=1) if found else np.zeros((6, 0), int)
        windows = windows[:, np.lexsort(windows[::-1])]
        # Of a window found both ways the one as worded, which comes first, stays.
        windows = windows[:, np.concatenate([[True], (np.diff(windows[:4]) != 0).any(0)])[:windows.shape[1]]]
        # A passage goes on while windows touch at the same distance to the item.
        cuts = np.flatnonzero((np.diff(windows[:3]) != 0).any(0) | (np.diff(windows[3]) > windows[4, 1:])) + 1
        passages: dict[tuple[int, int], list[tuple[int, bool]]] = {}
        for passage in np.split(windows, cuts, axis=1) if windows.size else ():
            slots = self._slots(texts, passage) if passage[5].any() else set()
            n, same = passage.shape[1], all(a == b for a, b in slots)
            if not len({a for a, _ in slots}) == len({b for _, b in slots}) == len(slots):
                n, same = int((passage[5] == 0).sum()), True  # what is copied word for word
            if n:
                passages.setdefault((int(passage[0, 0]), int(passage[1, 0])), []).append((n, same))
        for (number, item), sizes in passages.items():
            yield number, item, sum(n for n, _ in sizes), not max(sizes)[1]

    def _slots(self, texts: Templates, passage: np.ndarray) -> set[tuple[int, int]]:
        """The values that fill the same slots of the item and of the passage."""
        _, _, distance, at, size, _ = passage
        places = np.unique(at[:, None] + np.arange(size[0]))
        places = places[texts.slot[places]]
        return set(zip(self.templates.value[places - distance[0]].tolist(), texts.value[places].tolist()))


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, doc_key: str = "doc_id",
                  item_key: str = "item_id") -> DataFrame:
    """Pairs of a row of `docs` and a row of `benchmark` that it holds a passage of.

    Returns `doc_key` and `item_key` as they are, `windows` (windows
    in common) and `changed` (true where slots of the longest passage hold other
    values).  Texts
    without words match nothing, nor do NULL texts; an empty
    benchmark gives no pairs.
    """
    items = benchmark.select(F.col(item_key).alias("item"), "text")
    n_words = items.agg(F.coalesce(F.sum(F.size(F.split("text", r"\s+"))), F.lit(0))).first()[0]
    blocks = max(1, -(-n_words // BLOCK_WORDS))
    doc_type, item_type = docs.schema[doc_key].dataType, items.schema["item"].dataType
    fields = f"doc {doc_type.simpleString()}, item {item_type.simpleString()}, windows long, changed boolean"

    def look_up(number: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow().combine_chunks()
        whole = [pa.concat_arrays(rows[c].chunks) if rows[c].num_chunks else pa.array([], rows[c].type)
                 for c in ("item", "text")]
        block = spark.sparkContext.broadcast(Block(*whole))

        def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                if found := list(block.value.find(piece["text"])):
                    text, item, windows, changed = zip(*found)
                    yield pa.record_batch({"doc": piece["doc"].take(pa.array(text)),
                                           "item": block.value.ids.take(pa.array(item)),
                                           "windows": pa.array(windows, pa.int64()), "changed": pa.array(changed)})

        return docs.select(F.col(doc_key).alias("doc"), "text").transform(map_batches, tasks, fields)

    found = reduce(DataFrame.unionByName, map(look_up, range(blocks)))
    return found.select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), "windows", "changed")
