"""Character sequences of many texts at once, as hashed features in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEP = np.uint32(0x9E3779B1)
#: Texts are worked through in slices of about this many characters; a longer one is a slice of its own.
_SLICE = 1 << 19


def codes_of(texts: list[str], margin: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: the first one's number, all code points, and where each text starts.

    ``margin`` zeros stand after each text, so that no sequence runs on into the next.
    """
    row, gap = 0, "\0" * margin
    while row < len(texts):
        end, size = row + 1, len(texts[row])
        while end < len(texts) and size + len(texts[end]) <= _SLICE:
            size += len(texts[end])
            end += 1
        own = texts[row:end]
        starts = np.concatenate([[0], np.cumsum([len(t) + margin for t in own])])
        yield row, np.frombuffer((gap.join(own) + gap).encode("utf-32-le", "surrogatepass"), np.uint32), starts
        row = end


def hashed(codes: np.ndarray, steps: tuple[int, ...], bits: int) -> np.ndarray:
    """For each place, the hash of its character and those ``steps`` further on; the last places are left out."""
    n = max(0, len(codes) - steps[-1])
    value = np.full(n, len(steps), np.uint32)
    for step in steps:
        value = (value ^ codes[step : step + n]) * _STEP
        value ^= value >> np.uint32(15)
    return value >> np.uint32(32 - bits)
