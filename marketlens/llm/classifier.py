"""Score how likely a document is good text, as labelled documents show it.

A regularised quadratic discriminant: good and poor documents each have a mean and a
covariance of a few statistics of their texts, estimated over all labelled documents. A text's
score compares its log-densities under both, from the Mahalanobis distances that the
covariances' Cholesky factors give.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import hash_words, text_chunks
from marketlens.llm.storage import stored
from marketlens.sources.tables import read_table

#: Statistics of a text: shares of kinds of characters, then of its words.
KINDS = {"symbols": b"#*$%&|<>@^~=_{}[]\\+/", "shouts": b"!", "capitals": bytes(range(65, 91)), "digits": b"0123456789",
         "stops": b".,;:?'\"()-"}
STATISTICS = (*KINDS, "word length", "distinct words", "commonest word", "repeated neighbours")
_OF_KIND = np.array([np.isin(np.arange(256), list(chars)) for chars in KINDS.values()])


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` per text.

    Roots and logarithms bring the shares nearer to a normal distribution. Each share is
    counted with some ordinary text added, so that a short text is never extreme.
    """
    def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

    chars = per_text((data & 0xC0) != 0x80, offsets)
    columns = [np.sqrt((per_text(kind[data], offsets) + extra) / (chars + 100))
               for kind, extra in zip(_OF_KIND, (0, 0, 1.5, 0, 2.5))]
    words, bounds = hash_words(data, offsets)
    n = np.diff(bounds)
    text = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    # Texts of a chunk are few, so 40 bits tell the words of one apart.
    order = np.sort((text << np.uint64(40)) | (words >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1]])) if len(order) else np.zeros(0, int)
    owner, times = (order[first] >> np.uint64(40)).astype(int), np.diff(np.append(first, len(order)))
    distinct, most = np.bincount(owner, minlength=len(n)), np.zeros(len(n))
    np.maximum.at(most, owner, times)
    twice = np.zeros(len(words), bool)
    twice[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    columns += [np.log((chars + 60) / (n + 10)), np.log((distinct + 20) / (n + 20)), np.log((most + 2) / (n + 30)),
                np.sqrt(per_text(twice, bounds) / (n + 20))]
    return np.stack(columns, 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document; a null text counts as an empty one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                rows = _statistics(data, offsets)
                ends = pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows)), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                    names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


class Discriminant(NamedTuple):
    """Per class (poor, good): share of the labelled rows, mean, and inverse Cholesky factor of the covariance."""
    shares: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row belongs to a good document."""
        if len(self.means) < 2:
            return np.full(len(rows), self.shares[1])
        fit = [np.log(share) + np.log(np.diag(inverse)).sum() - (((rows - mean) @ inverse.T) ** 2).sum(1) / 2
               for share, mean, inverse in zip(*self)]
        return 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, own: float = 0.9) -> Discriminant:
    """Learn from ``labelled`` rows with ``statistics`` and ``good`` (true or false; null rows are left out).

    Each covariance is drawn towards the variances of all rows, keeping ``own`` of itself: a
    statistic that hardly varies within one class then rules nothing out alone. Only sums over all
    rows come to the driver. If all rows are of one class, every score is that class's share.
    """
    k = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(k)]
    sums = labelled.where("good is not null").groupBy("good").agg(
        F.count("*"), *(F.sum(c) for c in x), *(F.sum(x[i] * x[j]) for i, j in zip(*np.triu_indices(k)))).collect()
    moments = {row[0]: (row[1], np.array(row[2:2 + k]), np.array(row[2 + k:])) for row in sums}
    if len(moments) < 2:
        return Discriminant([0.0, float(True in moments) if moments else 0.5], [], [])
    total = sum(n for n, _, _ in moments.values())

    def covariance(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        upper = np.zeros((k, k))
        upper[np.triu_indices(k)] = second / n
        return upper + np.triu(upper, 1).T - np.outer(first, first) / n ** 2

    spread = np.diag(covariance(total, *(sum(m[i] for m in moments.values()) for i in (1, 2))))
    model = Discriminant([], [], [])
    for good in (False, True):
        n, first, second = moments[good]
        mixed = own * covariance(n, first, second) + (1 - own) * np.diag(spread) + 1e-9 * np.eye(k)
        model.shares.append(n / total)
        model.means.append(first / n)
        model.factors.append(np.linalg.inv(np.linalg.cholesky(mixed)))
    return model


def score_statistics(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` for each row with ``statistics``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))], names=["doc_id", "score"])

    return rows.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of them, by a hash of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, good_from: float = 0.7) -> DataFrame:
    """Every document with the probability that it is good, learned from ``labels``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0
    poor, null unknown); other columns are ignored. Nothing but the text decides a score. Returned are
    ``doc_id``, ``held_out`` (its label, if any, was not learned from), ``score`` and ``predicted`` (1 from
    ``good_from`` on). Null and empty texts have a score, and repeated documents the same one.
    """
    rows = stored(text_statistics(docs), "text-statistics")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", (F.col("quality") == 1).alias("good"))
    model = fit_discriminant(rows.join(known, "doc_id"))
    return score_statistics(rows, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= good_from).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the quality that labelled documents suggest."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
