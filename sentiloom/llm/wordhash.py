"""Vectorised word and shingle hashes over batches of UTF-8 texts.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All texts of a batch are hashed together,
so the numpy overhead is paid once per batch and not once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_rng = np.random.default_rng(20_240_803)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
BATCH_BYTES = 1 << 20
PART_BYTES = 1 << 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
IS_NO_TERM = np.ones(256, dtype=bool)
"""ASCII other than letters and digits."""
IS_NO_TERM[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 256)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


@cache
def _batch_powers(base: int) -> np.ndarray:
    return powers(base, BATCH_BYTES + 8)


def _first_powers(base: int, n: int) -> np.ndarray:
    """``powers``, kept for batches of the usual size."""
    return _batch_powers(base)[:n] if n <= BATCH_BYTES + 8 else powers(base, n)


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function from starts and ends to the hashes of these ranges; slices name neighbouring ranges."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _first_powers(_BASE, len(values)), out=sums[1:])
    unshift = _first_powers(_BASE_INVERSE, len(values) + 1)
    return lambda start, end: mix((sums[end] - sums[start]) * unshift[start])


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range of 64-bit values; equal ranges have equal hashes wherever they lie."""
    return range_hasher(values)(start, end)


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """``range_hasher`` for byte ranges of ``data``."""
    return range_hasher(_BYTE[data])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``data``."""
    return range_hashes(_BYTE[data], start, end)


def batches(sizes: list[int], limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts that hold about ``limit`` bytes, one text at least."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield slice(start, i)
            start, held = i, 0
        held += size + 1
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_parts(texts: pa.Array | pa.ChunkedArray, limit: int = PART_BYTES) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive texts of about ``limit`` bytes with their place in ``texts``.

    Only one part at a time is held as Python objects and hashes: a batch of rows may
    be tens of megabytes, and hashing takes some thirty times the size of the texts.
    """
    for part in batches(pc.binary_length(texts).to_pylist(), limit):
        yield part, texts[part].to_pylist()


@dataclass
class Words:
    """The words of a batch: byte range in ``data``, hash, and position of their text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray
    """For each text, the index of its first word, and at the end the number of words."""


def words(texts: list[bytes], lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of the bytes that are not ``breaks``, which must include the line feed."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    if lower:
        data = LOWER[data]
    edges = np.flatnonzero(np.diff(breaks[data])) + 1
    start, end = edges[::2], edges[1::2]
    hashes = span_hashes(data, start, end)
    offsets = np.cumsum([1] + [len(text) + 1 for text in texts])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, hashes, text, first)


def windows(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words within one text, and the index of its first word."""
    n = len(found.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.flatnonzero(found.text[:n] == found.text[length - 1 :])
    total = np.zeros(len(inside), dtype=np.uint64)
    for place in range(length):
        total += found.hash[inside + place] * _PLACE[place]
    return mix(total), inside


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, its sorted distinct hashes of ``length`` lower-cased words.

    A text with fewer words has one shingle, the whole sequence; a text without
    words has none.
    """
    found = words(texts, lower=True)
    hashes, inside = windows(found, length)
    bounds = np.searchsorted(found.text[inside], np.arange(len(texts) + 1))
    counts = np.diff(found.first)
    sets = []
    for i, n_words in enumerate(counts):
        if n_words >= length:
            own = hashes[bounds[i] : bounds[i + 1]]
            own.sort()
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif n_words:
            own = found.hash[found.first[i] : found.first[i + 1]]
            total = (own * _PLACE[:n_words]).sum(dtype=np.uint64) + np.uint64(n_words)
            sets.append(mix(np.array([total], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
