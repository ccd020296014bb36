"""Words and their hashes for whole batches of texts at once.

A word is a maximal run of bytes other than the blank and the five ASCII
controls from tab to carriage return.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes that separate words: blank, and tab to carriage return.
SEPARATORS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over all bits; one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    folded = codes.copy()
    folded[65:91] = codes[97:123]
    powers = np.multiply.accumulate(np.full(_BLOCK + 1, _BASE))
    inverse = np.multiply.accumulate(np.full(_BLOCK + 1, _INVERSE))
    return codes, folded, powers, inverse


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins (with the end last)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word runs from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = inside[first]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0]
    ends[last] = inside[last - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans ascend and don't overlap.

    ``fold_case`` treats A-Z as a-z.
    """
    codes, folded, powers, inverse = _tables()
    table = folded if fold_case else codes
    out = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        size = int(ends[stop - 1] - base)
        if size > _BLOCK:  # one span longer than a block: hash its blocks, then their hashes
            cuts = np.arange(base, ends[at] + _BLOCK, _BLOCK)
            cuts[-1] = ends[at]
            parts = span_hashes(data, cuts[:-1], cuts[1:], fold_case)
            value = np.uint64(len(parts))
            for part in parts:
                value = mix(np.array([value ^ part]))[0]
            out[at] = value
        else:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(table[data[base:base + size]] * powers[:size], out=sums[1:])
            begin = starts[at:stop] - base
            out[at:stop] = (sums[ends[at:stop] - base] - sums[begin]) * inverse[begin]
        at = stop
    return mix(out)


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` tokens, by its first token's place."""
    count = len(tokens) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    part, width, done = tokens, 1, 0  # hashes of runs whose width doubles
    while width <= size:
        power = np.uint64(pow(int(_BASE), width, 1 << 64))
        if size & width:
            out = out * power + part[done:done + count]
            done += width
        part = part[:-width] * power + part[width:]
        width *= 2
    return mix(out)
