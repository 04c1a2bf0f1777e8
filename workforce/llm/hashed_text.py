"""Hashes of the words of many texts at once, taken straight from Arrow's text buffers.

A polynomial over the bytes, summed up along the whole buffer, gives the hash of any word as the difference
of two sums, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd, so that it has an inverse modulo 2^64.
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)
#: Texts are hashed together up to so many bytes; a longer text is hashed alone.
_BLOCK = 1 << 18

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every bit over all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a base modulo 2^64, kept as far as they were needed."""

    def __init__(self, base: int):
        self._step = np.uint64(base)
        self._known = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self._known) < n:
            next_ = self._known[-1:] * self._step
            self._known = np.concatenate([self._known, self._known * next_])
        return self._known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values = (data.astype(np.uint64) + np.uint64(1)) * _UP.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _DOWN.upto(len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of ``data[start:end]`` for many spans of one byte array, ordered and apart from each other.

    Long arrays are hashed in pieces that end between spans.
    """
    found, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, side="right")))
        a, b = int(starts[first]), int(ends[last - 1])
        found[first:last] = _hashes(data[a:b], starts[first:last] - a, ends[first:last] - a)
        first = last
    return found


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first text, bytes, offsets of the texts in these); a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(classes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of one class above 0; a run never reaches over the end of a text."""
    if not len(classes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.ones(len(classes) + 1, bool)
    edge[1:-1] = classes[1:] != classes[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    inside = classes[at[:-1]] > 0
    return at[:-1][inside], at[1:][inside]
