"""Who can be judged for churn: activity spans, the cohort and its labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import ACTIVE_DAYS, AS_OF_MS, MAX_LAPSE_DAYS, MIN_TENURE_DAYS
from marketlens.functions.time import lit_ms, whole_days


def user_activity_span(bets: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """First and last bet time per user over all bets, and whole days to ``as_of``.

    Bets with a null time are ignored; repeated rows count in ``numBets``.
    A plain grouped aggregate, so map-side partial aggregation absorbs users
    with huge histories before the shuffle.
    """
    t = F.col("createdTime")
    return (bets.where(t.isNotNull())
            .groupBy("userId")
            .agg(F.min(t).alias("firstBetTime"), F.max(t).alias("lastBetTime"),
                 F.count(F.lit(1)).alias("numBets"))
            .select("userId", "firstBetTime", "lastBetTime",
                    whole_days(lit_ms(as_of), F.col("firstBetTime")).alias("daysSinceFirstBet"),
                    whole_days(lit_ms(as_of), F.col("lastBetTime")).alias("daysSinceLastBet"),
                    "numBets"))


def cohort_condition(first_days: Column, last_days: Column,
                     min_tenure: int = MIN_TENURE_DAYS, active: int = ACTIVE_DAYS,
                     max_lapse: int = MAX_LAPSE_DAYS) -> Column:
    """Old enough and recently active, or lapsed within ``max_lapse`` days.

    All bounds are strict, so a user exactly ``active`` days out is in
    neither class.
    """
    return (((first_days > min_tenure) & (last_days < active))
            | ((last_days > active) & (last_days < max_lapse)))


def inactive_label(last_days: Column, active: int = ACTIVE_DAYS) -> Column:
    return F.when(last_days > active, 1).otherwise(0).cast("int")


def churn_cohort(bets: DataFrame, as_of: int = AS_OF_MS, min_tenure: int = MIN_TENURE_DAYS,
                 active: int = ACTIVE_DAYS, max_lapse: int = MAX_LAPSE_DAYS) -> DataFrame:
    """Users whose churn can be judged at ``as_of``, with their inactive label."""
    span = user_activity_span(bets, as_of)
    f, l = F.col("daysSinceFirstBet"), F.col("daysSinceLastBet")
    return (span.where(cohort_condition(f, l, min_tenure, active, max_lapse))
            .select("userId", "daysSinceFirstBet", "daysSinceLastBet",
                    inactive_label(l, active).alias("inactive")))
