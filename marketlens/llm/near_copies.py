"""Find near copies among documents with SetSketch registers.

A document's sketch holds, per register, the exponent of the smallest of its
shingles' exponentially distributed hash values. Sketches of parts merge by
taking the larger registers, and registers of similar documents tend to agree.
Bands of registers put candidates into common buckets, the likelihood of the
registers' order estimates how similar two candidates are, and full shingle
sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.hashing import mix, shingles, word_hashes
from marketlens.llm.storage import stored
from marketlens.sources.tables import read_table


class Settings(NamedTuple):
    """Similarity that links documents, and the shape of the sketches.

    With 40 bands of 8 registers, two documents at similarity 0.85 share no bucket
    once in two million cases, and at 0.8 once in 40,000.
    """
    percent: int = 85
    shingle: int = 5
    bands: int = 40
    rows: int = 8
    base: float = 1.2
    block: int = 1000


_SEED = np.random.Generator(np.random.PCG64(17))
_FACTORS = _SEED.integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _SEED.integers(1, 2**63, 1024, dtype=np.uint64)


def sketch(hashes: np.ndarray, registers: int, base: float) -> np.ndarray:
    """Registers of a set of hashes, one byte each."""
    low = np.full(registers, np.iinfo(np.uint64).max)
    for part in np.array_split(hashes, len(hashes) // 8192 + 1):
        own = part[None, :] * _FACTORS[:registers, None]
        own += _SHIFTS[:registers, None]
        np.minimum(low, own.min(1, initial=np.iinfo(np.uint64).max), out=low)
    smallest = -np.log1p(-(low.astype(np.float64) + 1) / 2.0**64.0001)
    return np.clip(np.floor(1 - np.log(smallest) / np.log(base)), 0, 255).astype(np.uint8)


def likely_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray,
                   percent: int, base: float) -> np.ndarray:
    """Which of ``others`` may be as similar to ``one`` as ``percent`` asks.

    Registers that are larger, smaller and equal have known probabilities for a
    given similarity and set sizes. A pair is ruled out if its most likely similarity is
    lower and exceeds the asked one's likelihood by a factor of e^12.
    """
    larger, smaller = (one > others).sum(1), (one < others).sum(1)
    equal = others.shape[1] - larger - smaller
    u = size / (size + sizes)

    def log_likelihood(j):
        def p(x):
            return -np.log1p(-np.clip(x, 1e-9, 1) * (base - 1) / base) / np.log(base)

        more, less = p(u - (1 - u) * j), p((1 - u) - u * j)
        return larger * np.log(more) + smaller * np.log(less) + equal * np.log(
            np.clip(1 - more - less, 1e-9, 1))

    asked = log_likelihood(percent / 100)
    best = asked
    for j in np.arange(0.05, percent / 100, 0.05):
        best = np.maximum(best, log_likelihood(j))
    return best - asked < 12


def _sets(batch: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    for _, words, offsets in word_hashes(batch.column("text")):
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield shingles(words[start:end], shingle)


def _fingerprints(docs: DataFrame, s: Settings) -> DataFrame:
    """Per row: shingle count, a digest of the shingle set, and its bands' buckets."""
    registers = s.bands * s.rows
    band = np.arange(s.bands, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for own in _sets(batch, s.shingle):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                if len(own):
                    rows = sketch(own, registers, s.base).reshape(s.bands, s.rows)
                    packed = ((rows + np.uint64(1)) * _FACTORS[:s.rows]).sum(1, dtype=np.uint64)
                    buckets.append(mix(mix(packed) + band).view(np.int64))
                else:
                    buckets.append(np.zeros(0, np.int64))
            flat = np.concatenate(buckets) if buckets else np.zeros(0, np.int64)
            ends = np.cumsum([0, *map(len, buckets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["doc_id", "n_shingles", "digest", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def _linked(rows: pd.DataFrame, s: Settings) -> list[tuple[int, int]]:
    """Links that connect the similar documents among ``rows``, confirmed on full sets."""
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    sizes = np.array([len(x) for x in sets])
    sketches = np.stack([sketch(x, s.bands * s.rows, s.base) for x in sets])
    ids, sides = rows["doc_id"].to_numpy(), rows["side"].to_numpy()
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(group[rest] != group[i]) & (100 * np.minimum(sizes[rest], sizes[i])
                                                 >= s.percent * np.maximum(sizes[rest], sizes[i]))]
        if sides.any():  # two blocks meet: pairs within one are compared elsewhere
            rest = rest[sides[rest] != sides[i]]
        if not len(rest):
            continue
        rest = rest[likely_similar(sketches[i], sketches[rest], sizes[i], sizes[rest], s.percent, s.base)]
        for j in rest:
            if group[i] != group[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= s.percent * (sizes[i] + sizes[j] - common):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _confirmed(docs: DataFrame, clusters: DataFrame, s: Settings) -> DataFrame:
    """Links between similar documents of one candidate cluster.

    Small clusters are compared several to a task. A cluster of more than a block is
    dealt into blocks, and each pair of blocks is compared in a task of its own.
    """
    sizes = stored(clusters.groupBy("component").agg(F.count("*").alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    n_units = max(1, total // (s.block // 2))
    blocks = F.ceil(F.col("size") / s.block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    members = clusters.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", own)
    members = members.select(
        F.col("node").alias("doc_id"), "component", "own", "blocks",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(n_units))).otherwise(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")))
    members = members.select("doc_id", "component", unit.alias("unit"), (
        (F.col("own") > F.col("other")).cast("int") - (F.col("own") < F.col("other")).cast("int")).alias("side"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([x.tobytes() for x in _sets(batch, s.shingle)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "component", "unit", "side")), sets],
                names=["doc_id", "component", "unit", "side", "shingles"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = [link for _, own in rows.groupby(["component"], sort=True)
                 for link in _linked(own.sort_values("doc_id"), s)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    return texts.select("doc_id", "component", "unit", "side", "text").mapInArrow(
        read, "doc_id long, component long, unit long, side int, shingles binary").groupBy(
        "unit").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group documents that are copies or near copies, directly or through others.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Returned
    are ``doc_id``, ``n_shingles`` (distinct runs of words; a shorter text is one run),
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept`` (whether this is it). A null or
    wordless text is alone. Rows with the same ``doc_id`` count as one document and
    get the same group; rows without one have no group and are kept.
    """
    prints = stored(_fingerprints(docs, settings), "fingerprints")
    classes = stored(prints.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.any_value("buckets").alias("buckets")), "classes")
    members = classes.select("first", F.explode("buckets").alias("bucket"))
    leaders = stored(members.groupBy("bucket").agg(
        F.min("first").alias("leader"), F.max("first").alias("last")).where("leader < last").drop("last"),
        "leaders")
    candidates = members.join(leaders, "bucket").select(F.col("first").alias("a"), F.col("leader").alias("b"))
    links = stored(_confirmed(docs, stored(components(candidates), "clusters"), settings), "confirmed")
    same = prints.where("n_shingles > 0").join(classes.select("digest", "first"), "digest").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = stored(components(links.union(same)), "groups")
    found = prints.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    group = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"),
                        F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies(read_table(spark, data_dir, "documents"))
