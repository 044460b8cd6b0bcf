"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the words and word pairs of the training texts. The counts are kept
as sorted arrays of hashes and numbers, in files of bounded size in the shared
folder. Workers map these files into memory, so a model may be larger than any
worker's memory, and score texts without another shuffle.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import mix, word_hashes
from marketlens.llm.storage import stored
from marketlens.session import shared_dir
from marketlens.sources.tables import read_table

#: Stands for the end of a text among the word hashes.
END = np.uint64(0x5851F42D4C957F2D)


class Model(NamedTuple):
    """Where a model's files lie, and its totals."""
    folder: str
    words: tuple[int, ...]  # distinct words per file; their order gives each word its number
    pair_files: int
    tokens: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_weight: float  # share that the words' distribution leaves to unseen words

    @property
    def vocabulary(self) -> int:
        return sum(self.words)


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` in one step, so that a repeated task leaves one whole file."""
    files, path = _filesystem(folder)
    files.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    files.move(part, f"{path}/{name}")


@lru_cache(maxsize=4096)
def map_array(folder: str, name: str, kind: str) -> np.ndarray:
    """An array of the shared folder, mapped into memory.

    A folder that is not mounted is read through a temporary local copy, which
    vanishes with the worker.
    """
    files, path = _filesystem(folder)
    path = f"{path}/{name}"
    if not files.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.NamedTemporaryFile() as copy:
        with files.open_input_stream(path) as source:
            while part := source.read(1 << 24):
                copy.write(part)
        copy.flush()
        return np.memmap(copy.name, kind, "r")


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _joined(blobs: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


class _Tally:
    """Counts of one task, merged whenever they have doubled."""

    def __init__(self):
        self._parts, self._size, self._limit = [], 0, 4_000_000

    def add(self, keys: np.ndarray) -> None:
        self._parts.append(np.unique(keys, return_counts=True))
        self._size += len(self._parts[-1][0])
        if self._size > self._limit:
            merged = self.result()
            self._parts, self._size = [merged], len(merged[0])
            self._limit = max(self._limit, 2 * self._size)

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        if not self._parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return _summed(*map(np.concatenate, zip(*self._parts)))

    def dealt(self, files: int, part_of) -> pa.RecordBatch:
        """One row per file with the keys that belong there and their counts."""
        keys, counts = self.result()
        part = part_of(keys)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(files + 1))
        some = [p for p in range(files) if cuts[p] < cuts[p + 1]]
        inside = [order[cuts[p]:cuts[p + 1]] for p in some]
        return pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int64()), pa.array([keys[i].tobytes() for i in inside], pa.large_binary()).cast(pa.binary()),
             pa.array([counts[i].astype(np.int64).tobytes() for i in inside], pa.binary())],
            names=["part", "keys", "counts"])


TALLY = "part long, keys binary, counts binary"


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``word_hashes``, with an end after the words of each text."""
    for first, words, offsets in word_hashes(column):
        ends = offsets[1:]
        yield first, np.insert(words, ends, END), offsets + np.arange(len(offsets))


def _file_of_word(hashes: np.ndarray, files: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - files.bit_length() + 1)).astype(np.int64) if files > 1 else np.zeros(len(hashes), np.int64)


def _file_of_pair(pairs: np.ndarray, files: int) -> np.ndarray:
    return (mix(pairs) % np.uint64(files)).astype(np.int64)


class _Words(NamedTuple):
    """Distinct words of a chunk: numbers (-1 if unknown), counts and statistics."""
    number: np.ndarray
    stats: dict[str, np.ndarray]


def _look_up(folder: str, words: tuple[int, ...], hashes: np.ndarray, names: dict[str, str]) -> _Words:
    """Numbers and named statistics of sorted distinct ``hashes``; 0 where a word is unknown."""
    number = np.full(len(hashes), -1)
    stats = {name: np.zeros(len(hashes), np.int64) for name in names}
    cuts = np.searchsorted(_file_of_word(hashes, len(words)), np.arange(len(words) + 1))
    base = 0
    for part, size in enumerate(words):
        own = slice(cuts[part], cuts[part + 1])
        if size and cuts[part] < cuts[part + 1]:
            known = map_array(folder, f"words-{part}", "u8")
            at = np.minimum(np.searchsorted(known, hashes[own]), size - 1)
            there = known[at] == hashes[own]
            number[own] = np.where(there, at + base, -1)
            for name, kind in names.items():
                stats[name][own] = np.where(there, map_array(folder, f"{name}-{part}", kind)[at], 0)
        base += size
    return _Words(number, stats)


def _pairs(number: np.ndarray, offsets: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word before each token (``vocabulary`` at a text's start), and the pair's key."""
    before = np.empty_like(number)
    before[1:] = number[:-1]
    before[offsets[:-1]] = vocabulary
    return before, (before * (vocabulary + 1) + number).astype(np.uint64)


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many things occur once, twice, three and four times."""
    if not all(n[:4]):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(float(np.clip(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0, k + 1)) for k in range(3))


def learn(texts: DataFrame, file_chars: int = 32_000_000) -> Model:
    """Count the words and word pairs in column ``text`` and store the model.

    A null text counts as empty. Files hold the counts of about ``file_chars`` bytes of
    text each, so their number grows with the input and their size does not.
    """
    folder = shared_dir(texts.sparkSession, "language-model")
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = 1 << max(3, int(chars // file_chars).bit_length())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for _, tokens, _ in _tokens(batch.column("text")):
                tally.add(tokens)
        yield tally.dealt(files, lambda keys: _file_of_word(keys, files))

    def store_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _summed(_joined(rows["keys"], "u8"), _joined(rows["counts"], "i8"))
        save_array(folder, f"words-{key[0]}", words)
        save_array(folder, f"counts-{key[0]}", counts)
        return pd.DataFrame({"part": [key[0]], "words": [len(words)], "tokens": [counts.sum()]})

    texts = texts.select("text")
    sizes = {r["part"]: r for r in texts.mapInArrow(count_words, TALLY).groupBy("part").applyInPandas(
        store_words, "part long, words long, tokens long").collect()}
    words = tuple(sizes[p]["words"] if p in sizes else 0 for p in range(files))
    vocabulary = sum(words)
    first_number = np.cumsum([0, *words])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for _, tokens, offsets in _tokens(batch.column("text")):
                hashes, which = np.unique(tokens, return_inverse=True)
                number = _look_up(folder, words, hashes, {}).number[which]
                tally.add(_pairs(number, offsets, vocabulary)[1])
        yield tally.dealt(files, lambda keys: _file_of_pair(keys, files))

    def store_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = _summed(_joined(rows["keys"], "u8"), _joined(rows["counts"], "i8"))
        save_array(folder, f"pairs-{key[0]}", pairs)
        save_array(folder, f"pair_counts-{key[0]}", counts)
        before, word = np.divmod(pairs.astype(np.int64), vocabulary + 1)
        seen = [np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()]
        found = []
        # After a word: how many others follow once, twice, or more often. Before one: how many others stand.
        for name, number, chosen in (("once", before, counts == 1), ("twice", before, counts == 2),
                                     ("often", before, counts > 2), ("preceded", word, counts > 0)):
            ids, n = np.unique(number[chosen], return_counts=True)
            part = np.searchsorted(first_number, ids, "right") - 1
            for p in np.unique(part):
                own = part == p
                found.append((name, p, ids[own].tobytes(), n[own].tobytes(), None))
        found.append(("seen", -1, b"", b"", seen[0]))
        return pd.DataFrame(found, columns=["name", "part", "keys", "counts", "seen"])

    def store_statistics(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        name, part = key
        size = words[part] if part < files else 1
        totals = np.zeros(size, np.int64)
        np.add.at(totals, _joined(rows["keys"], "i8") - first_number[part], _joined(rows["counts"], "i8"))
        save_array(folder, f"{name}-{part}", totals)
        seen = np.bincount(np.minimum(totals, 5), minlength=6)[1:].tolist()
        return pd.DataFrame({"name": [name], "seen": [seen], "total": [totals.sum()]})

    statistics = stored(texts.mapInArrow(count_pairs, TALLY).groupBy("part").applyInPandas(
        store_pairs, "name string, part long, keys binary, counts binary, seen array<long>"), "pair-statistics")
    of_pairs = _added(r["seen"] for r in statistics.where("name = 'seen'").select("seen").collect())
    # Words without an own entry, like the end of a text before others, still need their file.
    every = texts.sparkSession.createDataFrame(
        [(name, p, b"", b"") for name in ("once", "twice", "often", "preceded") for p in range(files + 1)],
        "name string, part long, keys binary, counts binary")
    totals = statistics.where("name <> 'seen'").drop("seen").union(every).groupBy("name", "part").applyInPandas(
        store_statistics, "name string, seen array<long>, total long").where("name = 'preceded'").collect()
    of_words = _added(r["seen"] for r in totals)
    pairs = sum(r["total"] for r in totals)
    word_discounts = _discounts(of_words)
    left = sum(d * n for d, n in zip(word_discounts, [*of_words[:2], sum(of_words[2:])]))
    return Model(folder, words, files, sum(r["tokens"] for r in sizes.values()), pairs,
                 _discounts(of_pairs), word_discounts, left / pairs if pairs else 1.0)


def _added(lists) -> list[int]:
    return [int(n) for n in np.sum([[0] * 5, *([*x, 0][:5] for x in lists)], axis=0)]


STATISTICS = {"counts": "i8", "once": "i8", "twice": "i8", "often": "i8", "preceded": "i8"}


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)


def _score_tokens(model: Model, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count in training and probability of each token."""
    hashes, which = np.unique(tokens, return_inverse=True)
    found = _look_up(model.folder, model.words, hashes, STATISTICS)
    alone = model.word_weight / (model.vocabulary + 1)
    if model.pairs:
        alone = alone + _discounted(found.stats["preceded"], model.word_discounts) / model.pairs
    alone = np.broadcast_to(alone, hashes.shape)[which]

    number = found.number[which]
    before, keys = _pairs(number, offsets, model.vocabulary)
    pairs, which_pair = np.unique(keys, return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    part = _file_of_pair(pairs, model.pair_files)
    for p in np.unique(part):
        own, known = np.flatnonzero(part == p), map_array(model.folder, f"pairs-{p}", "u8")
        if len(known):
            at = np.minimum(np.searchsorted(known, pairs[own]), len(known) - 1)
            counts[own] = np.where(known[at] == pairs[own], map_array(model.folder, f"pair_counts-{p}", "i8")[at], 0)
    counts = np.where((number >= 0) & (before >= 0), counts[which_pair], 0)

    starts = offsets[:-1]

    def after(name: str) -> np.ndarray:
        values = np.empty(len(tokens), np.int64)
        values[1:] = found.stats[name][which][:-1]
        values[starts] = map_array(model.folder, f"{name}-{len(model.words)}", "i8")[0]
        return values

    followers = [after(name) for name in ("once", "twice", "often")]
    total = np.empty(len(tokens), np.int64)
    total[1:] = found.stats["counts"][which][:-1]
    total[starts] = _texts_learned(model)
    left = sum(d * n for d, n in zip(model.pair_discounts, followers))
    seen = total > 0
    total = np.maximum(total, 1)
    chance = np.where(seen, _discounted(counts, model.pair_discounts) / total + left / total * alone, alone)
    return found.stats["counts"][which], chance


@lru_cache(maxsize=64)
def _texts_learned(model: Model) -> int:
    return int(_look_up(model.folder, model.words, np.array([END]), {"counts": "i8"}).stats["counts"][0])


SCORES = "n_tokens long, n_known long, unigram_score double, score double"


def score(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """Log10 probability of each whole text in column ``text`` under ``model``.

    Returned are the columns named in ``keep``, ``n_tokens`` (words and the end of the text), ``n_known``
    (those that the training texts hold), ``unigram_score`` (every token by itself, half a
    count added to each) and ``score``. A text's perplexity is ``10 ** (-score / n_tokens)``. A null
    text counts as empty: it has one token, the end. Repeated rows are scored alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, tokens, offsets in _tokens(batch.column("text")):
                counts, chance = _score_tokens(model, tokens, offsets)
                alone = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
                starts = offsets[:-1]
                parts.append([np.diff(offsets), np.add.reduceat((counts > 0).astype(np.int64), starts),
                              np.add.reduceat(alone, starts), np.add.reduceat(np.log10(chance), starts)])
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *columns],
                                                 names=[*keep, "n_tokens", "n_known", "unigram_score", "score"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, "text").mapInArrow(run, kinds + SCORES)


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its id; a document without id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out(F.col("doc_id")))
    model = learn(docs.where("not held_out"))
    return score(docs, model, "doc_id", "held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score")
