"""Join helpers for per-user lookups under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt values a per-user lookup is spread over. One trading bot may
# own a third of all bets; salting splits its rows over this many tasks.
DEFAULT_SALTS = 32


def salted_lookup(rows: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                  spread_by: Sequence[str], salts: int = DEFAULT_SALTS,
                  how: str = "inner") -> DataFrame:
    """Equi-join ``rows`` to a one-row-per-key ``lookup`` with salted keys.

    Each row of ``rows`` gets a salt from a hash of ``spread_by``; every
    lookup row is replicated once per salt value (``explode`` of a fixed
    sequence, not a cross join). A hot key then lands in ``salts``
    partitions instead of one, and the aggregation that follows still gets
    its own map-side partial aggregation. The salt column is dropped.
    """
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int"))
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    if left_key != right_key:
        replicated = replicated.withColumnRenamed(right_key, left_key)
    return salted_rows.join(replicated, [left_key, "_salt"], how).drop("_salt")


# Per-user lookups with at most this many rows are broadcast: about 48 bytes
# per row (id, anchor, day count), so the broadcast stays under ~100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def user_lookup(rows: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                spread_by: Sequence[str], lookup_rows: int | None,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Inner join to a one-row-per-key table, broadcast when its counted size allows.

    ``lookup_rows`` is the exact row count of ``lookup`` (known when it was
    materialized). Small lookups are broadcast, so the big side is not
    shuffled at all; larger or uncounted ones use the salted shuffle join.
    """
    if lookup_rows is not None and lookup_rows <= MAX_BROADCAST_KEYS:
        side = lookup if left_key == right_key else lookup.withColumnRenamed(right_key, left_key)
        return rows.join(F.broadcast(side), left_key, "inner")
    return salted_lookup(rows, lookup, left_key, right_key, spread_by, salts)
