"""Forecast which accounts will place no bet in the next 30 days.

The model learns from many past snapshots and is tested on later ones. Whatever a
snapshot's predictors use happened before it, so its forecasts could have been made on that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import DAY_MS, MIN_TENURE_DAYS
from marketlens.functions.time import utc_day, whole_days
from marketlens.operators.churn_history import user_churn_history
from marketlens.plans.materialize import materialize

#: Days before a snapshot over which activity is counted.
WINDOWS = (7, 30, 90)
#: Days since the last bet at which the chance of a return changes its slope.
KNOTS = (3, 7, 14, 30, 60, 120)
AHEAD_DAYS = 30


def _counts(rows: DataFrame, snapshots: Sequence[int], name: str, ahead: int = 0) -> DataFrame:
    """Per user and snapshot, how many ``rows`` and days with rows lie in each window before it.

    Rows are counted per user and UTC day first; a day then goes only to the few snapshots near it. With
    ``ahead``, also whether there is a row in that many days from the snapshot on.
    """
    days = rows.where("createdTime is not null").groupBy("userId", utc_day(F.col("createdTime")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    at = F.array(*(F.lit(s // DAY_MS).cast("long") for s in snapshots))
    day = F.col("day")
    near = days.select("userId", "day", "n", F.explode(
        F.filter(at, lambda s: (day >= s - max(WINDOWS)) & (day < s + ahead))).alias("at"))
    before = F.col("at") - day

    def within(w: int) -> Column:
        return (before > 0) & (before <= w)

    found = [F.sum(F.when(within(w), F.col("n")).otherwise(0)).alias(f"{name}{w}") for w in WINDOWS]
    found += [F.count_if(within(w)).alias(f"{name}Days{w}") for w in WINDOWS]
    if ahead:
        found.append(F.count_if(before <= 0).alias("ahead"))
    return near.groupBy("userId", (F.col("at") * DAY_MS).alias("asOf")).agg(*found)


def account_snapshots(bets: DataFrame, contracts: DataFrame, comments: DataFrame, snapshots: Sequence[int]) -> DataFrame:
    """One row per snapshot and account older than 30 days: its activity before, and ``inactive`` (no bet in 30 days after).

    Snapshots must be at 00:00 UTC, as activity is counted in whole UTC days.
    """
    if any(s % DAY_MS for s in snapshots):
        raise ValueError("snapshots must be at 00:00 UTC")
    joined = bets.where("createdTime is not null").groupBy("userId").agg(F.min("createdTime").alias("joined"))
    history = user_churn_history(bets, snapshots).select("asOf", "userId", "daysSinceLastBet")
    accounts = history.join(joined, "userId").withColumn("tenure", whole_days(F.col("asOf"), F.col("joined"))).where(
        F.col("tenure") > MIN_TENURE_DAYS).drop("joined")
    for rows, name, ahead in ((bets, "bets", AHEAD_DAYS), (comments, "comments", 0),
                              (contracts.withColumnRenamed("creatorId", "userId"), "created", 0)):
        accounts = accounts.join(_counts(rows, snapshots, name, ahead), ["userId", "asOf"], "left")
    return accounts.fillna(0).withColumn("inactive", (F.col("ahead") == 0).cast("int")).drop("ahead")


def inactivity_forecast(accounts: DataFrame, train_until: int) -> DataFrame:
    """``asOf``, ``userId``, ``inactive`` and its forecast ``probability`` for every account after ``train_until``.

    ``accounts`` comes from ``account_snapshots``; rows up to ``train_until`` are learned from, and their outcomes must be
    known by the first later snapshot. If they hold one class only, its share is every forecast.
    """
    later = accounts.where(F.col("asOf") > train_until)
    first = later.agg(F.min("asOf")).first()[0]
    last = accounts.where(F.col("asOf") <= train_until).agg(F.max("asOf")).first()[0]
    if first is not None and last is not None and last + AHEAD_DAYS * DAY_MS > first:
        raise ValueError("outcomes of the training snapshots reach into the forecast ones")
    days = F.col("daysSinceLastBet")
    counts = [c for c in accounts.columns if c not in ("asOf", "userId", "inactive", "daysSinceLastBet")]
    terms = {c: F.log1p(F.col(c).cast("double")) for c in counts} | {"recency": F.log1p(days.cast("double"))}
    terms |= {f"recency{k}": F.greatest(F.log1p(days.cast("double")) - F.log1p(F.lit(float(k))), F.lit(0.0)) for k in KNOTS}
    rows = accounts.select("asOf", "userId", "inactive", *(c.alias(f"x_{n}") for n, c in terms.items()))
    vectors = VectorAssembler(inputCols=[f"x_{n}" for n in terms], outputCol="features").transform(rows)
    training = vectors.where(F.col("asOf") <= train_until)
    shares = training.agg(F.avg("inactive"), F.count(F.lit(1))).first()
    forecast = vectors.where(F.col("asOf") > train_until)
    if shares[0] in (None, 0.0, 1.0):
        return forecast.select("asOf", "userId", "inactive", F.lit(0.5 if shares[0] is None else shares[0]).alias("probability"))
    model = LogisticRegression(labelCol="inactive", regParam=1e-4, maxIter=60).fit(training)
    return model.transform(forecast.select("asOf", "userId", "inactive", "features")).select(
        "asOf", "userId", "inactive", vector_to_array("probability")[1].alias("probability"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per snapshot: accounts, the share inactive, the mean squared error, and that of always forecasting the share."""
    share = F.avg("inactive")
    return forecast.groupBy("asOf").agg(
        F.count(F.lit(1)).alias("accounts"), share.alias("inactiveShare"),
        F.avg((F.col("probability") - F.col("inactive")) ** 2).alias("squaredError"), (share * (1 - share)).alias("shareError"))


def forecast_inactivity(bets: DataFrame, contracts: DataFrame, comments: DataFrame, snapshots: Sequence[int],
                        train_until: int) -> DataFrame:
    """Forecasts for the ``snapshots`` after ``train_until``, learned from those up to it."""
    return inactivity_forecast(materialize(account_snapshots(bets, contracts, comments, snapshots)), train_until)
