"""Small tables built in tests. All ids, times and amounts are made up for the tests."""

from __future__ import annotations

from marketlens.config import AS_OF_MS, DAY_MS
from marketlens.sources.tables import BETS_SCHEMA, COMMENTS_SCHEMA, CONTRACTS_SCHEMA

HOUR = 3_600_000


def bets_df(spark, rows):
    """rows: (userId, contractId, createdTime[, amount, outcome, shares, isRedemption])."""
    full = []
    for r in rows:
        u, c, t = r[:3]
        amount, outcome, shares, red = (list(r[3:]) + [10, "YES", 20.0, None][len(r) - 3:])[:4]
        full.append((u, c, amount, outcome, shares, t, red))
    return spark.createDataFrame(full, BETS_SCHEMA)


def contracts_df(spark, rows):
    """rows: (id, creatorId, createdTime[, outcomeType, resolution, isResolved, resolutionTime, groupSlugs])."""
    full = []
    for r in rows:
        cid, creator, t = r[:3]
        otype, res, resolved, rtime, slugs = (list(r[3:]) + ["BINARY", "", False, None, []][len(r) - 3:])[:5]
        full.append((cid, creator, 100, -1, otype, slugs, resolved, res, t, rtime, None))
    return spark.createDataFrame(full, CONTRACTS_SCHEMA)


def comments_df(spark, rows):
    """rows: (id, userId, createdTime, likes)."""
    return spark.createDataFrame([(i, u, "", likes, t) for i, u, t, likes in rows], COMMENTS_SCHEMA)


def days_ago(n: float) -> int:
    return int(AS_OF_MS - n * DAY_MS)
