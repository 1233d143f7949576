"""Vectorised word splitting and hashing for columns of UTF-8 text.

A word is a run of bytes that a 256-entry table marks as word bytes. All tables
used here treat the bytes of non-ASCII characters alike, so splitting bytes is
splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Every byte but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _random_table(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)


_BYTE = _random_table(256, 1)
_PLACE = _random_table(4096, 2)


@dataclass
class Words:
    """The words of consecutive texts, as byte bounds in ``data``.

    Text i has the words ``first[i]:first[i+1]`` and the bytes ``bounds[i]:bounds[i+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        begins = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
        chars = self.data[place + np.repeat(self.starts, lengths)]
        # beyond 4,096 bytes places repeat, so the round number joins in
        value = _BYTE[chars] * (_PLACE[place & 4095] + (place >> 12).astype(np.uint64) * _MIX)
        return mix(np.add.reduceat(value, begins) + lengths.astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def windows(h: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive values."""
    n = max(0, len(h) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * _MIX + h[j : j + n]
    return mix(out)


def split_texts(texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK,
                most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(from, to, words)`` for slices of about ``most_bytes`` of a string column.

    A longer text makes a slice of its own. Nulls have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
        part = data[offsets[i] : offsets[j]]
        bounds = offsets[i : j + 1] - offsets[i]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = word_bytes[part]
        is_start = inside[1:] & ~inside[:-1]
        is_end = inside[:-1] & ~inside[1:]
        cuts = bounds[1:-1]  # a text's end also ends its last word
        both = cuts[inside[cuts] & inside[cuts + 1]] if len(part) else cuts[:0]
        is_start[both] = True
        is_end[both] = True
        starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end)
        yield i, j, Words(part, starts, ends, np.searchsorted(starts, bounds), bounds)
        i = j
