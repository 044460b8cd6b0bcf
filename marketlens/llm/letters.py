"""Runs of Latin letters in many texts at once, on the bytes that Arrow holds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlens.llm.hashing import text_chunks

#: First byte of U+00C0 to U+00FF, the letters that take two bytes in UTF-8.
TWO_BYTES = 0xC3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Runs(NamedTuple):
    """Letter runs of a few texts: bytes ``starts`` to ``ends`` of ``data``, where text ``i`` of the
    batch, counted from ``first``, begins at ``offsets[i - first]``."""
    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self) -> pa.Array:
        """The runs as strings, with A-Z lower-cased."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.starts] = 1
        inside[self.ends] -= 1
        letters = _LOWER[self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]]
        ends = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))


def letter_runs(texts: pa.Array, chunk: int = 4_000_000) -> Iterator[Runs]:
    """The longest runs of ``[A-Za-z\\u00C0-\\u00FF]`` in ``texts``, a few megabytes at a time; a null has none."""
    for first, data, offsets in text_chunks(texts, chunk):
        letter = _LETTER[data]
        two = np.flatnonzero(data == TWO_BYTES)
        letter[two] = True
        letter[two + 1] = True
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before, after = np.concatenate([[False], letter]), np.concatenate([letter, [False]])
        yield Runs(first, data, offsets, np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge)))
