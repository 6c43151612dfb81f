"""Words of many texts at once, as arrays.

A word is a run of bytes other than blank and U+0009 to U+000D.  Words and runs
of words are told apart by 64-bit polynomial hashes, which prefix sums give for
every position of a batch of texts in a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x.astype(_U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[:1] = 1
    return np.cumprod(out, dtype=_U)


class Rolling:
    """Hashes of any ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, _U)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE = mix(np.arange(1, 257))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


def text_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array, and where each text begins (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words in text order: the text of each, its byte range and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray  # number of words before each text, and of all

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        at = np.arange(max(0, len(self.text) - n + 1))
        at = at[self.text[at] == self.text[at + n - 1]]
        return at, Rolling(self.code)(at, at + n)


def words_of(texts, lower: bool = False) -> Words:
    """Words of an Arrow string array (null: none); ``lower`` takes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    code = Rolling((_LOWER if lower else _BYTE)[data])(start, end)
    first = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), start, end, code, first)
