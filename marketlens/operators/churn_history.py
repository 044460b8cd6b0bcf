"""Who was active, lapsed or gone at each of many snapshot instants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import ACTIVE_DAYS, MAX_LAPSE_DAYS
from marketlens.functions.time import whole_days
from marketlens.operators.features import Snapshots


def activity_state(days: Column) -> Column:
    """Active up to ``ACTIVE_DAYS`` whole days after the last bet, gone from ``MAX_LAPSE_DAYS`` on."""
    return (F.when(days <= ACTIVE_DAYS, "active").when(days < MAX_LAPSE_DAYS, "lapsed")
            .otherwise("gone"))


def user_churn_history(bets: DataFrame, snapshots: Sequence[int]) -> DataFrame:
    """One row per snapshot and user who had bet before it, with the state then and one snapshot earlier.

    Bets on any contract count; those without a time don't. They are reduced to one row per
    user and snapshot interval before anything is ordered, so a user's window holds no more
    rows than there are snapshots.
    """
    snaps = Snapshots(tuple(sorted(snapshots)), cut=True)
    t = F.col("createdTime")
    latest = (bets.where(t.isNotNull()).groupBy("userId", snaps.first_index(t).alias("since"))
              .agg(F.max(t).alias("lastBet")).where(F.col("since") < snaps.n))
    by_user = Window.partitionBy("userId")
    until = F.coalesce(F.lead("since").over(by_user.orderBy("since")), F.lit(snaps.n)) - 1
    rows = (latest.withColumn("until", until)
            .select("userId", "lastBet", F.explode(F.sequence("since", "until")).alias("at"))
            .withColumn("asOf", snaps.instant(F.col("at"))))
    days = whole_days(F.col("asOf"), F.col("lastBet"))
    return (rows.withColumn("daysSinceLastBet", days)
            .withColumn("state", activity_state(F.col("daysSinceLastBet")))
            .select("asOf", "userId", "daysSinceLastBet", "state",
                    F.lag("state").over(by_user.orderBy("asOf")).alias("previousState")))


def monthly_lapse_rates(history: DataFrame) -> DataFrame:
    """Per snapshot, how many users were active one snapshot earlier, and the share now lapsed.

    The first snapshot has no earlier one and so no row.
    """
    return (history.where(F.col("previousState") == "active").groupBy("asOf")
            .agg(F.count(F.lit(1)).alias("previouslyActive"),
                 F.count_if(F.col("state") == "lapsed").alias("nowLapsed"))
            .withColumn("lapsedShare", F.col("nowLapsed") / F.col("previouslyActive")))
