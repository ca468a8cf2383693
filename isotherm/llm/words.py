"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a longest run of characters that are neither space nor one of the
five ASCII control characters from tab to carriage return. Texts of an Arrow
column are handled in slices of bounded size, so memory follows the slice and
the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _geometric(factor: int, n: int) -> np.ndarray:
    """factor**0 .. factor**(n-1) modulo 2**64, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        step = np.uint64(pow(factor, len(out), 1 << 64))
        out = np.concatenate([out, out * step])
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row limits) for slices of about SLICE_BYTES.

    A null text counts as empty; one text is never cut.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(limits, limits[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[limits[first] : limits[last]], limits[first : last + 1] - limits[first]
        first = last


def word_limits(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word of the texts that ``limits`` cuts out."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inside = ~space
    starts = inside.copy()
    starts[1:] &= space[:-1]
    edges = limits[:-1][limits[:-1] < len(data)]
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= space[1:]
    edges = limits[1:][limits[1:] > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def word_hashes(
    data: np.ndarray, limits: np.ndarray, fold: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word and each text's first word. ``fold`` lower-cases
    A-Z before."""
    global _powers, _inverses
    if len(_powers) < len(data):
        _powers = _geometric(_BASE, len(data))
        _inverses = _geometric(pow(_BASE, -1, 1 << 64), len(data))
    starts, ends = word_limits(data, limits)
    lower = np.arange(256)
    if fold:
        lower[65:91] += 32
    sums = _BYTE_VALUES[lower][data] * _powers[: len(data)]
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[np.maximum(starts - 1, 0)], np.uint64(0))
    hashes = mix((sums[ends] - before) * _inverses[starts])
    return hashes, np.searchsorted(starts, limits)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its ``width``-word shingles).

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    weights = _geometric(0xD6E8FEB86659FD93, width + 1)[1:]
    for row, data, limits in text_slices(texts):
        if not len(data):
            yield from ((row + k, np.zeros(0, np.uint64)) for k in range(len(limits) - 1))
            continue
        words, firsts = word_hashes(data, limits)
        n = max(len(words) - width + 1, 0)
        shingles = np.zeros(n, np.uint64)
        for k in range(width):
            shingles += words[k : k + n] * weights[k]
        shingles = mix(shingles)
        for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            if b - a >= width:
                yield row + k, np.unique(shingles[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * weights[: b - a]).sum(dtype=np.uint64)
                yield row + k, mix(np.array([short + np.uint64(b - a)], np.uint64))
            else:
                yield row + k, np.zeros(0, np.uint64)
