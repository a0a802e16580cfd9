"""Word boundaries and 64-bit word hashes of whole Arrow text columns, in numpy.

The operators of this package read text inside ``mapInArrow`` tasks.  They work
on the UTF-8 bytes of a batch at once instead of on Python strings: a byte
table marks the separators, and prefix sums give the hash of any byte span.
Batches are walked in chunks of a few megabytes, so memory stays bounded
whatever the batch holds; only a single document larger than that makes its
chunk larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1_500_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# Bytes that end a word: blanks alone, or all ASCII but letters and digits.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NON_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, both modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Chunk:
    """Neighbouring documents of a batch: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.starts)

    def words(self, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of every word, and each document's first word (one more at the end)."""
        gap = separators[self.data]
        begins, closes = ~gap, ~gap
        begins[1:] &= gap[:-1]
        closes[:-1] &= gap[1:]
        filled = self.ends > self.starts
        at = self.starts[filled]
        begins[at] = ~gap[at]
        at = self.ends[filled] - 1
        closes[at] = ~gap[at]
        word_starts = np.flatnonzero(begins)
        bounds = np.append(np.searchsorted(word_starts, self.starts), len(word_starts))
        return word_starts, np.flatnonzero(closes) + 1, bounds

    def hasher(self, lower: bool = True):
        """A function that hashes the byte spans ``[starts, ends)``, ASCII letters in lower case."""
        power, inverse = _powers_up_to(len(self.data) + 1)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * power[:len(self.data)], out=sums[1:])

        def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix((sums[ends] - sums[starts]) * inverse[starts])

        return hashes


def chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole documents; NULL reads as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        low = offsets[first]
        yield Chunk(first, data[low:offsets[last]], offsets[first:last] - low, offsets[first + 1:last + 1] - low)
        first = last


def doc_index(bounds: np.ndarray) -> np.ndarray:
    """The document of every word, from each document's first word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
