"""Incremental maintenance of the profits and feature tables.

A batch of new rows changes only some keys. The keys it touches are
recomputed over all rows that concern them and swapped in; every other key
keeps its stored row. Merging the same batch twice gives the same result,
because the recomputation reads the full history, not the batch alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import AS_OF_MS
from marketlens.operators.features import churn_features
from marketlens.operators.profits import position_profits


def split_by_time(df: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """(rows before ``cutoff`` or with no time, rows from ``cutoff`` on)."""
    t = F.col("createdTime")
    return df.where(t.isNull() | (t < cutoff)), df.where(t >= cutoff)


def merge_by_key(current: DataFrame, recomputed: DataFrame, touched: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Current rows of untouched keys plus the recomputed rows of touched keys."""
    kept = current.join(touched.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(recomputed.select(*current.columns))


def touched_positions(batch_bets: DataFrame) -> DataFrame:
    return batch_bets.select("userId", "contractId").distinct()


def recompute_positions(bets: DataFrame, contracts: DataFrame, touched: DataFrame) -> DataFrame:
    """Profits of the touched positions over all their bets."""
    return position_profits(bets.join(touched, ["userId", "contractId"], "left_semi"), contracts)


def merge_profits(current: DataFrame, bets: DataFrame, contracts: DataFrame,
                  batch_bets: DataFrame) -> DataFrame:
    touched = touched_positions(batch_bets)
    return merge_by_key(current, recompute_positions(bets, contracts, touched), touched,
                        ["userId", "contractId"])


def touched_users(batch_bets: DataFrame, batch_comments: DataFrame, batch_contracts: DataFrame,
                  bets: DataFrame) -> DataFrame:
    """Users whose features a batch can change.

    Authors of new bets and comments, creators of new contracts, and
    everyone who bet on a new contract (it makes their bets known and gives
    them market ages).
    """
    new_ids = batch_contracts.select(F.col("id").alias("contractId"))
    on_new = bets.join(new_ids, "contractId", "left_semi").select("userId")
    return (batch_bets.select("userId")
            .unionByName(batch_comments.select("userId"))
            .unionByName(batch_contracts.select(F.col("creatorId").alias("userId")))
            .unionByName(on_new)
            .where(F.col("userId").isNotNull())
            .distinct())


def recompute_users(bets: DataFrame, contracts: DataFrame, comments: DataFrame,
                    touched: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Features of the touched users over the full tables (other users' rows are pruned)."""
    return churn_features(bets.join(touched, "userId", "left_semi"), contracts,
                          comments.join(touched, "userId", "left_semi"), as_of)


def merge_features(current: DataFrame, bets: DataFrame, contracts: DataFrame,
                   comments: DataFrame, batch: tuple[DataFrame, DataFrame, DataFrame],
                   as_of: int = AS_OF_MS) -> DataFrame:
    touched = touched_users(*batch, bets)
    return merge_by_key(current, recompute_users(bets, contracts, comments, touched, as_of),
                        touched, ["userId"])
