"""Per-user bet histories: ordered export with ranks and gaps, and sessions.

Both avoid a window over a user's whole raw history, which would put the
heaviest user's bets in one task. Bets are first summarised per user and
slice of time (an hour for ranks, a UTC day for sessions); the window then
runs over slices, and raw bets are ranked only inside their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DAY_MS, STREAK_GAP_MS
from marketlens.functions.time import floor_div, utc_day

HOUR_MS = 3_600_000


def ordered_user_bets(bets: DataFrame) -> DataFrame:
    """Every timed bet with its rank in the user's history and the gap since the previous time.

    ``rank`` = 1 + number of the user's bets with a strictly smaller time
    (ties share a rank); ``gapMs`` = time minus the latest strictly smaller
    time, NULL for the first rank. Repeated rows stay.
    """
    t = F.col("createdTime")
    b = (bets.where(t.isNotNull())
         .select("userId", "contractId", "createdTime", "amount", "outcome", "shares")
         .withColumn("hour", floor_div(t, HOUR_MS)))
    hours = b.groupBy("userId", "hour").agg(F.count(F.lit(1)).alias("n"), F.max(t).alias("last"))
    w_hours = Window.partitionBy("userId").orderBy("hour")
    hours = hours.select(
        "userId", "hour",
        F.coalesce(F.sum("n").over(w_hours.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"),
        F.lag("last").over(w_hours).alias("earlierLast"))
    w_in = Window.partitionBy("userId", "hour").orderBy("createdTime")
    # A range that ends one millisecond earlier holds the strictly smaller times only.
    earlier = w_in.rangeBetween(Window.unboundedPreceding, -1)
    ranked = b.withColumn("_r", F.rank().over(w_in)).withColumn("_prev", F.max(t).over(earlier))
    out = ranked.join(hours, ["userId", "hour"])
    prev = F.coalesce(F.col("_prev"), F.col("earlierLast"))
    return out.select("userId", "contractId", "createdTime", "amount", "outcome", "shares",
                      (F.col("before") + F.col("_r")).cast("long").alias("rank"),
                      (F.col("createdTime") - prev).alias("gapMs"))


def day_summaries(bets: DataFrame) -> DataFrame:
    """One row per (user, UTC day): first and last bet time and bet count."""
    t = F.col("createdTime")
    return (bets.where(t.isNotNull())
            .groupBy("userId", utc_day(t).alias("day"))
            .agg(F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("bets")))


def session_days(days: DataFrame, gap_ms: int = STREAK_GAP_MS) -> DataFrame:
    """Tag each (user, day) summary with the start of the session it belongs to.

    With a gap of at least one day, a UTC day never holds a break (every
    gap inside a day is shorter than a day), so whole days fall into
    sessions; a session starts at a day whose first bet is
    more than ``gap_ms`` after the previous day's last bet.
    """
    w = Window.partitionBy("userId").orderBy("day")
    gap = F.col("first") - F.lag("last").over(w)
    flagged = days.withColumn("_start", F.when(gap.isNull() | (gap > F.lit(gap_ms).cast("long")),
                                               F.col("first")))
    return flagged.withColumn(
        "sessionStart",
        F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def betting_sessions(bets: DataFrame, gap_ms: int = STREAK_GAP_MS) -> DataFrame:
    """Sessions of bets that break after more than ``gap_ms`` without a bet.

    One row per (user, session): start and end time, bets, distinct markets.
    """
    if gap_ms < DAY_MS:
        raise ValueError("sessions are assembled from whole UTC days; the gap must be >= one day")
    days = session_days(day_summaries(bets), gap_ms)
    sessions = days.groupBy("userId", "sessionStart").agg(
        F.max("last").alias("sessionEnd"), F.sum("bets").cast("long").alias("bets"))
    t = F.col("createdTime")
    markets = (bets.where(t.isNotNull() & F.col("contractId").isNotNull())
               .select("userId", "contractId", utc_day(t).alias("day"))
               .distinct()
               .join(days.select("userId", "day", "sessionStart"), ["userId", "day"])
               .groupBy("userId", "sessionStart")
               .agg(F.count_distinct("contractId").alias("markets")))
    return (sessions.join(markets, ["userId", "sessionStart"], "left")
            .select("userId", "sessionStart", "sessionEnd", "bets",
                    F.coalesce("markets", F.lit(0)).cast("long").alias("markets")))
