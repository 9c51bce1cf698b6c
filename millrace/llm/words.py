"""Words of whole Arrow batches of text as numpy arrays.

A word is a run of bytes other than space and the five control characters
``\\t \\n \\v \\f \\r``, with ``A-Z`` lower-cased.  All functions work on the raw UTF-8
bytes of many texts at once, so a task makes no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256)
    codes[65:91] += 32
    return mix((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(_PRIME))


_BYTE_VALUES = _byte_values()


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    def __init__(self) -> None:
        self.base = 0xD1342543DE82EF95
        self.size = 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            size = max(n, 1 << 16)
            inverse = pow(self.base, -1, 1 << 64)
            for name, factor in (("up", self.base), ("down", inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
            self.size = size
        return self.up, self.down


_POWERS = _Powers()


class Words(NamedTuple):
    """Word hashes in text order; words of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together; a longer text is a range of its own.

    They bound the memory of the arrays made per byte, whatever the batch size.
    """
    at = 0
    while at < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = max(end, at + 1)
        yield at, end
        at = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash (64 bits) the words of texts laid end to end."""
    n = len(data)
    offsets = offsets - offsets[0]
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), empty, empty)
    white = _WHITE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[True], white[:-1]]) | edge[:-1]
    after = np.concatenate([white[1:], [True]]) | edge[1:]
    starts = np.flatnonzero(~white & before)
    ends = np.flatnonzero(~white & after) + 1
    up, down = _POWERS.upto(n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[:n])])
    return Words(mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and where each text's begin.

    A text with fewer words has one shingle of all its words; without words, none.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    if len(h) == 0:
        return h, np.zeros(len(first), np.int64)
    at = np.arange(len(h))
    end = np.repeat(first[1:], counts)
    out = np.zeros(len(h), np.uint64)
    padded = np.concatenate([h, np.zeros(k, np.uint64)])
    for j in range(k):
        out = (out + np.where(at + j < end, padded[j:j + len(h)], np.uint64(0))) * np.uint64(_PRIME)
    keep = (at + k <= end) | ((at == np.repeat(first[:-1], counts)) & (np.repeat(counts, counts) < k))
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(sizes)])
