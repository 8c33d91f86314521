"""Whole batches of text as flat arrays.

Tasks that read text in Python handle a batch of documents as one array of
UTF-8 bytes, so the work per byte is a few array operations, with no loop over
documents or words.  Memory is bounded by PIECE_BYTES or the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15

#: The bytes of [\x20\x09-\x0D].
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but letters; bytes of other characters count as letters.
NOT_LETTERS = ~((np.arange(256) >= 0x80) | np.isin(np.arange(256) | 0x20, range(ord("a"), ord("z") + 1)))
#: Maps A-Z to a-z and leaves other bytes as they are.
LOWER = np.where(np.isin(np.arange(256), range(ord("A"), ord("Z") + 1)), np.arange(256) | 0x20,
                 np.arange(256)).astype(np.uint8)


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most `size` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(pc.fill_null(batch[text], "")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            limit = size + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins, with the end last.
    NULL counts as empty."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and the number of the first word of each text,
    with the number of words last.  `between`: the bytes that part words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts + 1]
    stops[cuts - 1] = inside[cuts]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(stops) + 1, np.searchsorted(begins, offsets)


@cache
def _powers(log2_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    powers = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        steps = np.full(1 << log2_size, factor, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(powers)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spreads 64-bit numbers over all 64-bit numbers, one to one."""
    x = x + np.uint64(_FACTOR * (2 * seed + 1) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHashes:
    """64-bit hashes of any ranges of a sequence, from one pass over it.

    Equal ranges have equal hashes wherever they lie.  `values` are bytes or
    64-bit hashes; another seed gives independent hashes.
    """

    def __init__(self, values: np.ndarray, seed: int = 0):
        size = max(PIECE_BYTES, len(values) + 1)
        self._seed, (power, self._back) = seed, _powers(int(size - 1).bit_length())
        if values.dtype == np.uint8:
            values = mix(np.arange(256, dtype=np.uint64), seed + 1)[values]
        else:
            values = mix(values, seed + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[begins]) * self._back[begins] + (ends - begins).astype(np.uint64),
                   self._seed)

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all ranges of `size` values, in order."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._back[:n] + np.uint64(size), self._seed)
