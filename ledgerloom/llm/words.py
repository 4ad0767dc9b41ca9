"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Separators are always ASCII, so the UTF-8 bytes of an Arrow string column can be
cut without decoding them. A word's hash is a polynomial of its bytes, read off
one running sum over all texts; a shingle's hash is a polynomial of its words'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
_SLICE_BYTES = 1 << 20


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def blank_separated() -> np.ndarray:
    """Byte table for words between ASCII white space, with A-Z lower-cased; 0 separates."""
    table = _lowered()
    table[0] = 255  # a NUL is a letter here; no UTF-8 text has the byte 255
    table[[32, *range(9, 14)]] = 0
    return table


def as_written() -> np.ndarray:
    """Byte table for words between ASCII white space, with upper and lower case apart; 0 separates."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # as in blank_separated
    table[[32, *range(9, 14)]] = 0
    return table


def alphanumeric() -> np.ndarray:
    """Byte table for words of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    table = _lowered()
    for low, high in ((0, 47), (58, 64), (91, 96), (123, 127)):
        table[low : high + 1] = 0
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes of the numbers; each bit depends on all bits of its number."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the two bases, kept as far as any slice has needed them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * _SLICE_BYTES)
            for name, base in (("up", _ODD), ("down", _ODD_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


class Words:
    """The words of consecutive texts: ``hashes``, byte positions ``starts`` and ``ends``
    within ``data``, and ``first``, where text i has words first[i] to first[i + 1]."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> None:
        self.data, self.bounds = data, bounds
        letters = table[data]
        inside = letters != 0
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.empty(len(data), bool)
        after = np.empty(len(data), bool)
        before[:1], after[-1:] = False, False
        before[1:], after[:-1] = inside[:-1], inside[1:]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        up, down = _powers.upto(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters * up[: len(data)], out=total[1:])
        raw = (total[self.ends] - total[self.starts]) * down[self.starts]
        self.hashes = mixed(raw + (self.ends - self.starts).astype(np.uint64) * _STEP)
        self.first = np.searchsorted(self.starts, bounds)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words that lie in one text, in order, and each run's first word."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        last = max(0, len(text) - size + 1)
        at = np.flatnonzero(text[:last] == text[size - 1 :]) if last else np.empty(0, np.int64)
        if not len(at):
            return np.empty(0, np.uint64), at
        # block[i] stands for width words from i on, value[i] for the last done words of a run
        block, width, value, done = self.hashes, 1, np.zeros(len(self.hashes) + 1, np.uint64), 0
        while True:
            if size & width:
                n = min(len(block), len(value) - width)
                value = block[:n] * np.uint64(pow(int(_STEP), done, 1 << 64)) + value[width : width + n]
                done += width
            if done == size:
                return mixed(value[at] + np.uint64(size)), at
            block = block[:-width] * np.uint64(pow(int(_STEP), width, 1 << 64)) + block[width:]
            width *= 2

    def shingles(self, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of ``size`` words in order, and where each text's begin.

        A text of fewer words, but not none, has one shingle: all its words.
        """
        n = np.diff(self.first)
        own = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(own)])
        out = np.empty(first[-1], np.uint64)
        out[np.repeat(n >= size, own)] = self.runs(size)[0]
        for length in np.unique(n[(n > 0) & (n < size)]):
            hashes, at = self.runs(int(length))
            out[first[:-1][n == length]] = hashes[np.isin(at, self.first[:-1][n == length])]
        return out, first


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its texts; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def words_of(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, Words]]:
    """The words of a string column, slice by slice, each with the row number of its first text."""
    data, bounds = texts_of(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _SLICE_BYTES, "right")) - 1)
        yield row, Words(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], table)
        row = end
