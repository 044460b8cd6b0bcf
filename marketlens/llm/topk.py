"""Exact search for the vectors with the largest inner products.

Vectors are kept in blocks with their components' extremes. For a query these
bound every score in a block, so blocks are taken in the order of their bounds,
their vectors are scored, and a query is done once the next bound falls below
the lowest of its best scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

FOUND = "query_id long, vec_id long, score long"


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer matrix product, in floating point where that is exact."""
    if a.size and b.size:
        largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
        if largest < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   k: int, block: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query its ``k`` best vectors, equal scores by smaller id, never one of its own id."""
    # Vectors that share their largest component stand together, which tightens the bounds.
    order = np.lexsort((ids, np.abs(vectors).argmax(1))) if vectors.shape[1] else np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), block)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = _products(np.maximum(queries, 0), high.T) + _products(np.minimum(queries, 0), low.T)
    turns = np.argsort(-bounds, axis=1, kind="stable")

    worst = np.iinfo(np.int64).min
    top_scores = np.full((len(queries), k), worst)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_ = np.arange(len(queries))
    for turn in range(len(starts)):
        open_ = open_[bounds[open_, turns[open_, turn]] >= top_scores[open_, -1]]
        if not len(open_):
            break
        chosen = turns[open_, turn]
        for number in np.unique(chosen):
            rows = open_[chosen == number]
            inside = slice(starts[number], starts[number] + block)
            scores = _products(queries[rows], vectors[inside].T)
            scores = np.where(ids[inside] == query_ids[rows][:, None], worst, scores)
            scores = np.hstack([top_scores[rows], scores])
            among = np.hstack([top_ids[rows], np.broadcast_to(ids[inside], (len(rows), len(ids[inside])))])
            best = np.lexsort((among, -np.maximum(scores, worst + 1)))[:, :k]
            top_scores[rows] = np.take_along_axis(scores, best, 1)
            top_ids[rows] = np.take_along_axis(among, best, 1)
    found = top_scores > worst
    return np.repeat(query_ids, found.sum(1)), top_ids[found], top_scores[found]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner products for every query.

    Both tables have ``vec_id`` and ``vector`` (array of whole numbers). Returned are
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller id, and a query never finds its own id. Vectors that are null or hold a
    null take no part, nor do rows without an id; repeated rows count once, and only vectors
    of equal length are compared.

    Queries and candidates are dealt into parts of bounded size, and every pair of
    parts is searched in a task of its own.
    """
    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull())
        return rows.where(F.col("vec_id").isNotNull() & whole).select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).distinct()

    queries, candidates = usable(queries), usable(candidates)
    n_queries, n_candidates = queries.count(), candidates.count()
    query_parts = -(-n_queries // min(max(n_queries // 8, 256), 8192)) or 1
    shards = -(-n_candidates // min(max(n_candidates // 32, 1024), 65536)) or 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        return rows.select(
            F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
            F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other),
            F.lit(asks).alias("asks"), "vec_id", "vector")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame(columns=["query_id", "vec_id", "score"], dtype="int64")
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.int64)
        found = best_in_blocks(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    cells = dealt(queries, "part", query_parts, "shard", shards, True).unionByName(
        dealt(candidates, "shard", shards, "part", query_parts, False))
    found = cells.groupBy("length", "part", "shard").applyInPandas(search, FOUND)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others.

    Components are scaled to whole numbers (64 steps to one), so scores are exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)
