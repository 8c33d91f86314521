"""Packing documents into training sequences of equal length and cost.

Attention over a piece of n tokens costs a linear and a quadratic part.  Each
task packs the documents it reads in groups: whole sequences are cut off long
documents, and what is left goes, longest first, to the sequence with the
lowest cost that still has room; what fits nowhere is cut to fill the room
there is.  All sequences of a group are full but the last, which is cut into
parts whose lengths are powers of two, so no sequence needs padding.

Nothing is shuffled.  A task holds one group at a time; the numbers of its
sequences follow from its partition and group, so a task that runs again gives
the same ones.
"""

from __future__ import annotations

import json
import os
import re
from base64 import b64decode
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tiktoken import Encoding

from emporium.llm.flat import pieces
from emporium.llm.tasks import map_batches

#: The id that ends each document.
END = 1
#: Bytes of text in a group of documents that are packed together.
GROUP_BYTES = 4 << 20
#: Length of a piece at which the quadratic part of its cost equals the linear.
EVEN_LENGTH = 1024
#: Words a task remembers the ids of.
KNOWN_WORDS = 1_000_000

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


#: How the byte-level tokenizer splits text before it merges bytes.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


#: A space that the tokenizer joins with the white space before it: more white
#: space follows, or nothing.
JOINED_SPACE = re.compile(r"\s (?:\s|\Z)").search


class WordIds(dict):
    """Token ids of ' ' + word, as bytes of 32-bit numbers.

    The tokenizer joins a space with what stands before it only inside longer
    white space, so other texts can be encoded word by word and most words only
    once.  The tokens that the tokenizer has added to its vocabulary are listed in
    the .json file beside `rank_file`, if there is one; where a text names one, it
    gets that token's id, and the parts between are encoded on their own.
    """

    def __init__(self, rank_file: str):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        full = os.path.splitext(rank_file)[0] + ".json"
        self._added = {}
        if os.path.exists(full):
            with open(full, encoding="utf-8") as file:
                self._added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in json.load(file)["added_tokens"]}
        names = sorted(self._added, key=len, reverse=True)
        self._parts = re.compile(f"({'|'.join(map(re.escape, names))})").split if names else lambda text: [text]
        self._encode = Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = np.array(self._encode(" " + word), "<u4").tobytes()
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(self._added[part] if k % 2 else self._plain(part) for k, part in enumerate(self._parts(text)))

    def _plain(self, text: str) -> bytes:
        if JOINED_SPACE(text):
            return np.array(self._encode(text), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self._encode(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


def cost(length: int) -> float:
    return length + length * length / EVEN_LENGTH


def balance(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) holding each document of
    `lengths` whole or cut; all are `size` long but the last ones, whose
    lengths are falling powers of two."""
    full, rest = [], []
    for k, n in enumerate(lengths):
        full += [[(k, at, size)] for at in range(0, n - size + 1, size)]
        if n % size:
            rest.append((n % size, k, n - n % size))
    rest.sort(key=lambda r: (-r[0], r[1]))
    total = sum(r[0] for r in rest)
    spare = total % size
    ready = [(0.0, i, size) for i in range(total // size)]  # cheapest first
    if spare:
        ready.append((0.0, len(ready), spare))
    made: list[list[tuple[int, int, int]]] = [[] for _ in ready]
    waiting: list[tuple[int, int, float]] = []  # too little room so far; most room first
    for n, k, at in rest:
        while waiting and -waiting[0][0] >= n:
            room, i, spent = heappop(waiting)
            heappush(ready, (spent, i, -room))
        while ready and ready[0][2] < n:
            spent, i, room = heappop(ready)
            heappush(waiting, (-room, i, spent))
        while n:
            if ready:
                spent, i, room = heappop(ready)
            else:
                room, i, spent = heappop(waiting)
                room = -room
            part = min(n, room)
            made[i].append((k, at, part))
            n, at = n - part, at + part
            if room > part:
                heappush(waiting, (part - room, i, spent + cost(part)))
    last = _powers_of_two(made.pop(), spare) if spare else []
    return full + made + last


def _powers_of_two(sequence: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """`sequence` cut into sequences with the powers of two that add to `total`."""
    out, left = [], list(sequence)
    for bit in reversed(range(total.bit_length())):
        room, part = total & (1 << bit), []
        while room:
            k, at, n = left.pop(0)
            if n > room:
                left.insert(0, (k, at + room, n - room))
                n = room
            part.append((k, at, n))
            room -= n
        if part:
            out.append(part)
    return out


def pack(docs: DataFrame, rank_file: str, size: int = 2048, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pieces of the tokenized rows of `docs`, each with its place in a sequence.

    One row per piece: `doc_id`, `start` (ids of the document before it),
    `length`, `doc_tokens` (with the end id), `sequence_id`, `offset` (in the
    sequence) and `ids` (little-endian 32-bit numbers).  Each id, the end id
    included, lies in exactly one piece.  NULL counts as the empty text, which
    is its end id alone.  Rows are told apart by place, so NULL and repeated
    ids do no harm.  `rank_file` lists the tokens of a byte-level
    tokenizer by rank; every executor must be able to read it and the .json file
    beside it.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(rank_file)
        number = TaskContext.get().partitionId() << 40
        for group in pieces(batches, "text", GROUP_BYTES):
            ids = [known.of(t or "") + np.uint32(END).tobytes() for t in group["text"].to_pylist()]
            names, rows = group["doc_id"].to_pylist(), []
            for sequence in balance([len(x) // 4 for x in ids], size):
                offset = 0
                for k, at, n in sequence:
                    rows.append((names[k], at, n, len(ids[k]) // 4, number, offset, ids[k][4 * at:4 * (at + n)]))
                    offset += n
                number += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text").transform(
        map_batches, tasks,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def rank_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in `folder`, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
