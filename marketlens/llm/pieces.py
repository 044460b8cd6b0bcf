"""Encode text into SentencePiece BPE ids, and decode it, many words at once.

Words that are new to a worker are joined into one text, whose suffix array
gives every place where each vocabulary piece occurs. Those places are edges
between character positions. Relaxing them from left to right finds the BPE
segmentation: of all pieces that end at a position, only one can follow the
pieces chosen before it without the merge rules joining the two differently.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import read_table

BLANK = "▁"
#: Separates words in the indexed text; no piece holds it.
BORDER = "￿"
#: Pieces hold blanks only at their start, so words can be encoded apart.
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` ordered by the ``depth`` (a power of two) codes that follow."""
    ranks = np.unique(codes, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while step < depth:
        ahead = np.zeros_like(ranks)
        ahead[:-step] = ranks[step:]
        ranks = np.unique(ranks * (ranks.max() + 1) + ahead, return_inverse=True)[1] + 1
        step *= 2
    return np.argsort(ranks, kind="stable")


class PieceEncoder:
    """A SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str, memory: int = 300_000, chunk: int = 300_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._bytes = {int(n[3:5], 16): i for i, n in enumerate(names) if model.is_byte(i)}
        self._raw = [b"" if model.is_control(i) else bytes([int(n[3:5], 16)]) if model.is_byte(i)
                     else n.encode() for i, n in enumerate(names)]
        self._ids = {n: i for i, n in enumerate(names) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self._scores = {n: model.get_score(i) for n, i in self._ids.items()}
        if any(BLANK in n.lstrip(BLANK) for n in self._ids):
            raise ValueError("a piece holds a blank after other characters")
        self._pieces = sorted(self._ids)
        self._lengths = np.array([len(p) for p in self._pieces])
        self._depth = 1 << int(self._lengths.max() - 1).bit_length()
        self._table = np.zeros((len(self._pieces), self._depth), np.uint32)
        for row, piece in zip(self._table, self._pieces):
            row[:len(piece)] = [ord(c) for c in piece]
        self._order = np.array([*(self._ids[p] for p in self._pieces), -1], np.int32)
        self._letters = np.unique([ord(p) for p in self._pieces if len(p) == 1])
        self._words: dict[str, bytes] = {}
        self._apart: dict[int, bool] = {}
        self._memory, self._chunk = memory, chunk

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges: always the pair of best score, the leftmost of equals."""
        parts, scores = list(text), self._scores
        while len(parts) > 1:
            ranked = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in scores]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the merges leave each pair of neighbours, coded as one number, as they are."""
        known, count = self._apart, len(self._pieces)
        if len(known) > self._memory:
            known.clear()
        answers = []
        for pair in pairs.tolist():
            apart = known.get(pair)
            if apart is None:
                left, right = divmod(pair, count)
                left, right = self._pieces[left], self._pieces[right]
                apart = known[pair] = self.merged(left + right) == [left, right]
            answers.append(apart)
        return np.array(answers, bool)

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces occur in ``codes``: start positions and piece numbers."""
        order = suffix_array(codes, self._depth)
        padded = np.concatenate([codes, np.zeros(self._depth, np.uint32)])
        reach = np.arange(self._depth)

        def bound(past: bool) -> np.ndarray:
            """Per piece, the first suffix not before it, or the first one past all that begin with it."""
            low, high = np.zeros(len(self._pieces), np.int64), np.full(len(self._pieces), len(order))
            inside = reach < self._lengths[:, None]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                suffix = padded[order[np.minimum(middle, len(order) - 1)][:, None] + reach]
                differ = (suffix != self._table) & inside
                first = differ.argmax(1)
                rows = np.arange(len(first))
                before = np.where(differ.any(1), suffix[rows, first] < self._table[rows, first], past)
                low = np.where(open_ & before, middle + 1, low)
                high = np.where(open_ & ~before, middle, high)
            return low

        low, high = bound(False), bound(True)
        counts = high - low
        piece = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[np.repeat(low, counts) + within], piece

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` and keep their ids."""
        text, count = BORDER.join(words) + BORDER, len(self._pieces)
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        strange = ~np.isin(codes, self._letters)
        strange[begins + sizes] = False
        strange = np.flatnonzero(strange)  # characters without a piece stand alone
        start, piece = self._edges(codes)
        start = np.concatenate([start, strange])
        piece = np.concatenate([piece, np.full(len(strange), count)])
        end = start + np.append(self._lengths, 1)[piece]
        within = start - np.repeat(begins, sizes + 1)[start]
        by_place = np.argsort(within.astype(np.uint16) if sizes.max() < 65536 else within, kind="stable")
        start, piece, end, within = (x[by_place] for x in (start, piece, end, within))
        cuts = np.flatnonzero(np.diff(within)) + 1

        # The piece that ends at each position, and where it starts; -1: not reached.
        last, origin = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        last[begins] = count
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)]):
            s, p, e = start[low:high], piece[low:high], end[low:high]
            open_ = (last[s] >= 0) & (last[e] < 0)
            s, p, e = s[open_], p[open_], e[open_]
            left = last[s]
            fits = (left == count) | (p == count)
            pairs, which = np.unique((left * count + p)[~fits], return_inverse=True)
            fits[~fits] = self._stay_apart(pairs)[which]
            last[e[fits]], origin[e[fits]] = p[fits], s[fits]

        # Walk back from the end of every word at once and mark where its pieces end.
        chosen, at = np.zeros(len(text) + 1, bool), begins + sizes
        starts = begins
        while len(at):
            chosen[at] = True
            at = origin[at]
            inside = at > starts
            at, starts = at[inside], starts[inside]
        ends = np.flatnonzero(chosen)
        ids = self._order[last[ends]]
        cuts = np.searchsorted(ends, np.append(begins, len(text) + 1), "right")
        odd = set(np.searchsorted(begins, ends[ids < 0], "left") - 1)
        raw = ids.tobytes()
        for i, (word, low, high) in enumerate(zip(words, cuts[:-1].tolist(), cuts[1:].tolist())):
            self._words[word] = raw[4 * low:4 * high]
            if i in odd:  # some characters have no piece and are spelled in bytes
                parts = [text[origin[e]:e] for e in ends[low:high]]
                self._words[word] = np.array([n for x in parts for n in self._numbers(x)], np.int32).tobytes()

    def _numbers(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._bytes[b] for b in piece.encode("utf-8", "replace")]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text; null stays null, and an empty text has none."""
        found, first, size = [], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text or "")
            if size > 4 * self._chunk or i == len(texts):
                found += self._encode(texts[first:i])
                first, size = i, 0
        return found

    def _encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        if len(self._words) > self._memory:
            self._words.clear()
        split = [None if t is None else _WORD.findall(BLANK + t.replace(" ", BLANK)) if t else []
                 for t in texts]
        new, size = {}, 0
        for words in split:
            for word in words or ():
                if word not in self._words and word not in new:
                    new[word] = None
                    size += len(word) + 1
                    if size > self._chunk:
                        self._learn(list(new))
                        new, size = {}, 0
        if new:
            self._learn(list(new))
        known = self._words
        return [None if words is None else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
                for words in split]

    def decode(self, ids) -> str | None:
        """The text of ``ids``; bytes that are not valid UTF-8 become replacement characters."""
        if ids is None:
            return None
        raw = b"".join(map(self._raw.__getitem__, np.asarray(ids).tolist()))
        text = raw.decode("utf-8", "replace").replace(BLANK, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add column ``into``: the ids of column ``text`` under the model in ``model_file``.

    A null text gives null and an empty one no ids. A column already named
    ``into`` is replaced; repeated rows and other columns stay. The model file
    must lie at the same path on every worker.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder(model_file)
        for batch in batches:
            yield pd.Series(model.encode(list(batch)), dtype=object)

    return docs.withColumn(into, F.pandas_udf(run, "array<int>")(F.col(text)))


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add column ``into``: the text that the ids in column ``ids`` stand for; null stays null."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder(model_file)
        for batch in batches:
            yield pd.Series([model.decode(i) for i in batch], dtype=object)

    return docs.withColumn(into, F.pandas_udf(run, "string")(F.col(ids)))


def encode_and_compare(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` of column ``text``, and ``round_trip``: whether decoding them gives the same text again.

    Both come from one step, so that a worker holds the model once, and leave it a megabyte of text
    at a time. Nulls, empty texts and column names are treated as by :func:`encode_pieces`; a null comes
    back as one.
    """
    kept = [c for c in docs.columns if c not in ("ids", "round_trip")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in batches:
            column = batch.column("_text")
            ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(batch):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + 1_000_000, "right")))
                texts = column.slice(first, last - first).to_pylist()
                ids = model.encode(texts)
                places = np.cumsum([0, *(0 if i is None else len(i) for i in ids)]).astype(np.int32)
                missing = pa.array([i is None for i in ids])
                flat = np.concatenate([np.zeros(0, np.int32), *(i for i in ids if i is not None)])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in kept),
                     pa.ListArray.from_arrays(pa.array(places), pa.array(flat), mask=missing),
                     pa.array([model.decode(i) == t for i, t in zip(ids, texts)])], names=[*kept, "ids", "round_trip"])
                first = last

    columns = [f"`{c}`" for c in kept]
    schema = docs.select(*columns).schema.add("ids", T.ArrayType(T.IntegerType())).add("round_trip", "boolean")
    return docs.select(*columns, F.col(text).alias("_text")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids, and whether decoding them gives its text again."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode_and_compare(read_table(spark, data_dir, "documents").select("doc_id", "text"), model_file)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
