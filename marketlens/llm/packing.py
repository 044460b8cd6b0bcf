"""Pack tokenized documents into training sequences of equal length.

Documents are cut into full sequences and a remainder. The remainders of a
random group of documents are packed by first-fit decreasing: the longest
first, each into the first open sequence with room for it. A tournament tree
over the room left finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Token that closes every document.
SEPARATOR = 0

_BLANK_RUN = re.compile(r" (?:\s|$)")


class ByteTokenizer:
    """Byte-level BPE with a bounded memory of words it has met."""

    def __init__(self, path: str, memory: int = 400_000):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={END_OF_TEXT: len(ranks)})
        self._known: dict[str, bytes] = {}
        self._memory = memory

    def _encode(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``.

        A single blank before other characters always begins a new token, so
        text is encoded word by word there. Other blanks take the direct way.
        """
        if _BLANK_RUN.search(text):
            return np.frombuffer(self._encode(text), dtype="<u4")
        first, *words = text.split(" ")
        known = self._known
        if len(known) > self._memory:
            known.clear()
        parts = [self._encode(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._encode(" " + word)
            parts.append(ids)
        return np.frombuffer(b"".join(parts), dtype="<u4")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


class RoomTree:
    """Tournament tree over the room left in open sequences.

    Each inner node holds the larger room of its two children, so the first
    sequence with enough room is found by walking down from the root.
    """

    def __init__(self, leaves: int, room: int):
        self._size = 1 << max(0, leaves - 1).bit_length()
        self._room = [room] * (2 * self._size)

    def place(self, length: int) -> tuple[int, int]:
        """Put ``length`` into the first sequence with room; give its number and room before."""
        room, node = self._room, 1
        while node < self._size:
            node = 2 * node + (room[2 * node] < length)
        before = room[node]
        room[node] = before - length
        leaf = node - self._size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return leaf, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, none above ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree = RoomTree(len(lengths), capacity)
    for i in np.argsort(-lengths, kind="stable"):
        bins[i], room = tree.place(int(lengths[i]))
        offsets[i] = capacity - room
    return bins, offsets


PIECES = ("pack_group long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024,
         group_chars: int = 4_000_000, keep_ids: bool = False) -> DataFrame:
    """Assign every token of every document to a place in a sequence.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Each
    document is its token ids and a separator; a null text counts as empty, so only
    the separator is left. Returned is one row per piece: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there; with
    ``keep_ids`` also the ``ids``. Repeated rows are packed as often as they occur.

    ``group_chars`` sets how much text one random group holds on average. Groups are
    packed apart, and each leaves at most one sequence half empty, so larger ones
    save padding that is small already and cost memory in a task.
    """
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_groups = -(-chars // group_chars) or 1
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_groups))
    extra = ", ids array<int>" if keep_ids else ""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(tokenizer_path).encode
        for batch in batches:
            rows = []
            for number, doc_id, text in zip(batch["pack_group"], batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), np.uint32(SEPARATOR)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    row = (number, doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype(np.int32)) if keep_ids else row)
            names = ["pack_group", *_names(PACKED)[:5], *["ids"] * keep_ids]
            yield _whole_ids(pd.DataFrame(rows, columns=names))

    def fill(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        order = ["length", "doc_id", "start", "ids_crc32"]
        pieces = pieces.sort_values(order, ascending=[False, True, True, True]).reset_index(drop=True)
        bins, pieces["offset"] = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"] = bins + (int(key[0]) << 32)
        return _whole_ids(pieces)[[*_names(PACKED), *["ids"] * keep_ids]]

    pieces = docs.select(group.alias("pack_group"), F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, PIECES + extra)
    return pieces.groupBy("pack_group").applyInPandas(fill, PACKED + extra)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _whole_ids(rows: pd.DataFrame) -> pd.DataFrame:
    """Keep document ids exact where some are null and pandas would turn all to floats."""
    return rows.astype({"doc_id": "Int64"})


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, data_dir, "documents"), path)
