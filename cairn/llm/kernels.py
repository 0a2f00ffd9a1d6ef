"""NumPy kernels over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column laid end to end, and the offset of each text; null is empty."""
    array = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = array.buffers()
    off = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[off[0] : off[-1]], off - off[0]


def runs(off: np.ndarray, limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold ``limit`` bytes at most; a longer text stands alone."""
    i, n = 0, len(off) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(off, off[i] + limit, "right")) - 1)
        yield i, j
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any substrings of an array in constant time each, by prefix sums modulo 2**64."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            self._up, self._down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def load(self, values: np.ndarray) -> None:
        """Take the array whose substrings follow."""
        self._powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * self._up[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``values[start:end]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` values from each position that has so many."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length : length + n] - self._sums[:n]) * self._down[:n])


_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def words(buf: np.ndarray, off: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between blanks, and where each text's words begin (and end)."""
    blank = _BLANK[buf]
    first = ~blank
    first[1:] &= blank[:-1]
    inner = off[:-1][off[:-1] < off[1:]]
    first[inner] = ~blank[inner]
    last = ~blank
    last[:-1] &= blank[1:]
    last[off[1:][off[:-1] < off[1:]] - 1] = ~blank[off[1:][off[:-1] < off[1:]] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    rolling.load(buf)
    return rolling.of(starts, ends), np.searchsorted(starts, off)


def shingles(buf: np.ndarray, off: np.ndarray, size: int, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, repeats included, and where each text's runs begin.

    A text of fewer words is one run; a text without words has none.
    """
    word, at = words(buf, off, rolling)
    if not len(word):
        return word, at
    end = np.repeat(at[1:], np.diff(at))
    i = np.arange(len(word))
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    total = word.copy()
    for t in range(1, size):
        total = total * np.uint64(_BASE) + np.where(i + t < end, padded[t : t + len(word)], np.uint64(t))
    begin = (i + size <= end) | (i == np.repeat(at[:-1], np.diff(at)))
    return mix(total[begin]), np.concatenate([[0], np.cumsum(begin)])[at]


def distinct(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and where each text's begin."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(at)))


def spanning_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each id to the smallest that ``linked`` reaches: as connected as all links, but few."""
    label_l, label_r, top = left, right, np.iinfo(np.int64).max
    while True:
        new_r = np.minimum(label_r, np.where(linked, label_l[:, None], top).min(axis=0, initial=top))
        new_l = np.minimum(label_l, np.where(linked, new_r[None, :], top).min(axis=1, initial=top))
        if (new_l == label_l).all() and (new_r == label_r).all():
            a, b = np.concatenate([left, right]), np.concatenate([label_l, label_r])
            return a[a != b], b[a != b]
        label_l, label_r = new_l, new_r
