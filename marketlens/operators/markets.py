"""Market popularity and data-quality reports over the bet table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import AS_OF_MS, DAY_MS
from marketlens.functions.time import floor_div
from marketlens.operators.cohort import inactive_label, user_activity_span

# Each sketch keeps 2^12 registers: exact for small groups, about 1.6% standard error for large ones.
SKETCH_BITS = 12


def market_bet_summary(bets: DataFrame) -> DataFrame:
    """Per contract id seen in bets: bets, distinct bettors, first and last bet time."""
    return (bets.where(F.col("contractId").isNotNull())
            .groupBy("contractId")
            .agg(F.count(F.lit(1)).alias("bets"),
                 F.count_distinct("userId").alias("bettors"),
                 F.min("createdTime").alias("firstBetTime"),
                 F.max("createdTime").alias("lastBetTime")))


def orphan_bets(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Bets whose contract id matches no contract, per contract id (NULL ids form one row)."""
    known = contracts.select(F.col("id").alias("contractId"))
    orphans = bets.join(known, "contractId", "left_anti")
    return orphans.groupBy("contractId").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_distinct("userId").alias("users"),
        F.min("createdTime").alias("firstBetTime"),
        F.max("createdTime").alias("lastBetTime"))


BET_COLUMNS = ["userId", "contractId", "amount", "outcome", "shares", "createdTime", "isRedemption"]


def duplicate_bet_report(bets: DataFrame) -> DataFrame:
    """Each distinct bet row that occurs more than once, with its number of copies.

    Grouping treats NULL as equal to NULL, which is what "copies" means.
    """
    return (bets.groupBy(*BET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _approx_distinct(rows: DataFrame, key: str, item: str, out: str) -> DataFrame:
    """Row count and estimated number of distinct items per key, in one pass."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(item, SKETCH_BITS)).cast("long").alias(out))


def approx_bettors_per_market(bets: DataFrame) -> DataFrame:
    """Per contract id: exact bet count and an estimated number of distinct bettors."""
    rows = bets.where(F.col("contractId").isNotNull()).select("contractId", "userId")
    return _approx_distinct(rows, "contractId", "userId", "bettors").select(
        "contractId", F.col("_rows").alias("bets"), "bettors")


def approx_distinct_markets(bets: DataFrame) -> DataFrame:
    """Per user: estimated number of distinct contract ids bet on."""
    rows = bets.where(F.col("contractId").isNotNull()).select("userId", "contractId")
    return _approx_distinct(rows, "userId", "contractId", "markets").select("userId", "markets")


def market_creator_retention(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Per contract creator: the audience of their markets, and whether they still bet themselves.

    Creators without any timed bet of their own have null recency and label. Bets are
    reduced to one row per (user, market) before they meet the contracts.
    """
    created = contracts.groupBy("creatorId").agg(
        F.count(F.lit(1)).alias("markets"), F.min("createdTime").alias("firstMarketTime"))
    audience = (bets.groupBy("userId", "contractId").agg(F.count(F.lit(1)).alias("bets"))
                .join(contracts.select(F.col("id").alias("contractId"), "creatorId"), "contractId")
                .where(F.col("userId") != F.col("creatorId"))
                .groupBy("creatorId").agg(F.sum("bets").alias("bets"),
                                          F.count_distinct("userId").alias("bettors")))
    recency = user_activity_span(bets, as_of).select(F.col("userId").alias("creatorId"), "daysSinceLastBet")
    days = F.col("daysSinceLastBet")
    return (created.join(audience, "creatorId", "left").join(recency, "creatorId", "left")
            .select("creatorId", "markets", "firstMarketTime",
                    F.coalesce("bets", F.lit(0)).cast("long").alias("betsFromOthers"),
                    F.coalesce("bettors", F.lit(0)).cast("long").alias("otherBettors"),
                    days, F.when(days.isNotNull(), inactive_label(days)).alias("inactive")))


def user_tag_diversity(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per user with a known-contract bet: distinct markets, distinct tags, bets.

    Bets are reduced to one row per (user, market) before tags are attached,
    so tag arrays are exploded once per market a user touched.
    """
    per_market = (bets.groupBy("userId", "contractId").agg(F.count(F.lit(1)).alias("bets"))
                  .join(contracts.select(F.col("id").alias("contractId"), "groupSlugs"), "contractId"))
    base = per_market.groupBy("userId").agg(F.count(F.lit(1)).alias("markets"),
                                            F.sum("bets").cast("long").alias("bets"))
    tags = (per_market.select("userId", F.explode("groupSlugs").alias("tag"))
            .groupBy("userId").agg(F.count_distinct("tag").alias("tags")))
    return (base.join(tags, "userId", "left")
            .select("userId", "markets", F.coalesce("tags", F.lit(0)).cast("long").alias("tags"),
                    "bets"))


def approx_market_age_quantiles(windowed_bets: DataFrame, horizons=(7, 30),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.25 / 0.5 / 0.75 quantiles of window market ages, floored to days.

    ``windowed_bets`` are anchored bets (see ``features.anchored_bets``). The
    Greenwald-Khanna sketch behind ``percentile_approx`` has bounded size
    and merges map-side, so huge histories cost no more memory than small.
    """
    aggs = []
    for n in horizons:
        a = F.when(F.col(f"in_{n}"), F.col("marketAge"))
        aggs.append(F.percentile_approx(a, [0.25, 0.5, 0.75], accuracy).alias(f"q_{n}"))
    g = windowed_bets.groupBy("userId").agg(*aggs)
    cols = ["userId"]
    for n in horizons:
        for i, name in enumerate(("q25", "median", "q75")):
            cols.append(floor_div(F.col(f"q_{n}")[i], DAY_MS).alias(f"{name}MarketAgeLast{n}Days"))
    return g.select(*cols)
