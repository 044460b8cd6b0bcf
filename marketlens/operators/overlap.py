"""How many bettors two months share, from one small sketch per month.

A theta sketch keeps a fixed number of hashed user ids, whatever the month's size. Sketches
of parts of a month merge, so a month is summarised once and needs no old bets later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import utc_date

#: Keeps 2^14 ids: exact below that, and about 1% of both months' bettors off above.
LOG_IDS = 14


def monthly_bettors(bets: DataFrame) -> DataFrame:
    """``month`` (its first day, UTC) and ``bettors``, a sketch of the users who bet in it; bets without a time don't count."""
    month = F.trunc(utc_date(F.col("createdTime")), "month")
    return bets.where("createdTime is not null").groupBy(month.alias("month")).agg(
        F.theta_sketch_agg("userId", LOG_IDS).alias("bettors"))


def bettor_overlap(months: DataFrame) -> DataFrame:
    """For each two months, about how many bettors ``stayed``, ``departed`` after the first and ``joined`` in the later one.

    ``months`` holds rows of ``monthly_bettors``, several per month if it was summarised in parts.
    """
    whole = months.groupBy("month").agg(F.theta_union_agg("bettors", LOG_IDS).alias("bettors"))
    last = whole.agg(F.max("month")).first()[0]
    later = F.sequence(F.add_months("month", 1), F.lit(last).cast("date"), F.expr("interval 1 month"))
    pairs = whole.where(F.col("month") < F.lit(last).cast("date")).select("month", "bettors", F.explode(later).alias("laterMonth")).join(
        whole.select(F.col("month").alias("laterMonth"), F.col("bettors").alias("laterBettors")), "laterMonth")
    return pairs.select(
        "month", "laterMonth",
        F.theta_sketch_estimate(F.theta_intersection("bettors", "laterBettors")).alias("stayed"),
        F.theta_sketch_estimate(F.theta_difference("bettors", "laterBettors")).alias("departed"),
        F.theta_sketch_estimate(F.theta_difference("laterBettors", "bettors")).alias("joined"))
