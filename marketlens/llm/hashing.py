"""Hash the words of many texts at once, on the bytes that Arrow holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEED = np.random.Generator(np.random.PCG64(20240706))
#: A random number per byte; capital ASCII letters share that of their small ones.
_BYTES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def text_chunks(texts: pa.Array, chunk: int = 4_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of ``texts``, whole texts of a few megabytes at a time; a null is empty.

    Yields the number of the first text, the bytes, and where each text starts in them
    (one more offset than there are texts).
    """
    column = texts.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in the texts that start at ``offsets``, and each text's place among them."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    back = _powers(pow(_BASE, -1, 2**64), len(data))
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return hashes, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, chunk: int = 4_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of ``texts``, a few megabytes of text at a time.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased; a
    null text has none. Yields the number of the first text, the hashes, and
    the offsets of each text's words among them (one more than there are texts).
    """
    for first, data, offsets in text_chunks(texts, chunk):
        yield first, *hash_words(data, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of each ``size`` words in a row; all words as one if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k, factor in enumerate(_powers(_BASE, size)[:size]):
        runs += words[k:k + len(runs)] * factor
    return np.unique(mix(runs + np.uint64(size)))
