"""What happened to users before they stopped betting, and how long they stay.

Each function puts one possible cause next to the ``inactive`` label: a favourite topic that
dries up, money that runs out, prices that turn against the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import ACTIVE_DAYS, AS_OF_MS, DAY_MS
from marketlens.functions.time import lit_ms, to_timestamp_ms, utc_day, whole_days
from marketlens.operators.asof import count_until, latest_until
from marketlens.operators.cohort import churn_cohort, cohort_condition, inactive_label, user_activity_span
from marketlens.operators.features import anchored_bets
from marketlens.operators.joins import user_lookup
from marketlens.operators.profits import binary_contracts
from marketlens.plans.materialize import materialize


def preferred_tag_supply(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS, days: int = 30) -> DataFrame:
    """Per user of the feature population, their favourite tag and the new markets it had before their last bet.

    The favourite tag is the one that most of the user's bets on known contracts carry; the first in
    code-point order wins a tie. ``newMarketsLast30Days`` counts contracts with that tag created in the ``days``
    up to the last bet, ``newMarketsPrior30Days`` those in as many days before. Users without a tagged bet get
    a null tag and zeros.
    """
    users = anchored_bets(bets, contracts, as_of).anchors.select("userId", "anchor")
    tagged = contracts.select(F.col("id").alias("contractId"), F.col("createdTime").alias("time"),
                              F.explode(F.array_distinct("groupSlugs")).alias("tag")).where("tag is not null")
    # Bets are counted per market before they meet its tags.
    per_market = bets.where("contractId is not null").groupBy("userId", "contractId").agg(F.count(F.lit(1)).alias("n"))
    per_tag = per_market.join(tagged.drop("time"), "contractId").groupBy("userId", "tag").agg(F.sum("n").alias("n"))
    favourite = per_tag.groupBy("userId").agg(F.min(F.struct((-F.col("n")).alias("minus"), "tag")).alias("best")).select(
        "userId", "best.tag", (-F.col("best.minus")).alias("tagBets"))
    found = materialize(users.join(favourite, "userId", "left"))

    edges = [F.col("anchor") - lit_ms(k * days * DAY_MS) - (1 if k else 0) for k in range(3)]
    probes = found.select("userId", "tag", F.posexplode(F.array(*edges)).alias("edge", "time"))
    counts = count_until(tagged.select("tag", "time").where("time is not null"), probes, "tag").groupBy("userId").agg(
        *(F.sum(F.when(F.col("edge") == k, F.col("value"))).alias(f"until{k}") for k in range(3)))
    label = churn_cohort(bets, as_of).select("userId", "inactive")

    def known(c):
        return F.coalesce(c, F.lit(0)).cast("long")

    return found.join(label, "userId").join(counts, "userId", "left").select(
        "userId", "inactive", "tag", known(F.col("tagBets")).alias("tagBets"),
        known(F.col("until0") - F.col("until1")).alias("newMarketsLast30Days"),
        known(F.col("until1") - F.col("until2")).alias("newMarketsPrior30Days"))


def balance_before_churn(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Per cohort user, the balance of stakes and payouts at their last bet, and its highest and lowest until then.

    Every bet on a binary contract takes its amount when it is placed, and pays its winning shares once
    the contract is resolved. Bets without an amount or time take no part; changes at the same instant apply
    together; balances start at 0. A user's changes are ordered within a day only: each day adds
    its sum, high and low to those of the days before.
    """
    span = user_activity_span(bets, as_of)
    first, last = F.col("daysSinceFirstBet"), F.col("daysSinceLastBet")
    users = materialize(span.where(cohort_condition(first, last)).select(
        "userId", F.col("lastBetTime").alias("until"), inactive_label(last).alias("inactive")))
    terms = binary_contracts(contracts).select(F.col("id").alias("contractId"), "resolution", F.when(
        F.col("isResolved"), F.col("resolutionTime")).alias("resolved"))
    staked = bets.where("amount is not null and createdTime is not null").join(terms, "contractId")
    paid = F.when(F.col("outcome") == F.col("resolution"), F.col("shares"))
    changes = staked.select("userId", F.explode(F.array(
        F.struct(F.col("createdTime").alias("time"), (-F.col("amount")).cast("double").alias("change")),
        F.struct(F.when(F.col("resolved").isNotNull() & paid.isNotNull(), F.greatest("createdTime", "resolved")).alias("time"),
                 paid.alias("change")))).alias("c")).select("userId", "c.time", "c.change").where("time is not null")
    known = user_lookup(changes, users.select("userId", "until"), "userId", "userId", ["time"], users.count())
    moments = known.where("time <= until").groupBy("userId", "time").agg(F.sum("change").alias("change"))

    day = Window.partitionBy("userId", "day").orderBy("time")
    running = moments.withColumn("day", utc_day(F.col("time"))).withColumn("level", F.sum("change").over(day))
    days = running.groupBy("userId", "day").agg(F.max_by("level", "time").alias("end"), F.max("level").alias("high"),
                                                F.min("level").alias("low"))
    before = Window.partitionBy("userId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("end").over(before), F.lit(0.0))
    levels = days.withColumn("start", start).groupBy("userId").agg(
        F.sum("end").alias("balance"), F.max(F.col("start") + F.col("high")).alias("high"),
        F.min(F.col("start") + F.col("low")).alias("low"))
    nothing = F.lit(0.0)
    return users.join(levels, "userId", "left").select(
        "userId", "inactive", F.coalesce("balance", nothing).alias("balance"),
        F.greatest("high", nothing).alias("peakBalance"), F.least("low", nothing).alias("lowestBalance"))


def price_after_bet(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS, after: int = DAY_MS) -> DataFrame:
    """Per cohort user, how far prices moved for (``gain``) and against (``loss``) them after their purchases.

    A trade's price is its amount per share, if that lies between 0 and 1; bets on other than binary contracts,
    redemptions, and outcomes other than YES and NO are no trades. The price ``after`` milliseconds is that of the
    contract's latest trade until then, by any user, and the mean where several share that time. Both columns
    are means over all of a user's purchases.
    """
    price = F.try_divide(F.col("amount").cast("double"), F.col("shares"))
    binary = binary_contracts(contracts).select(F.col("id").alias("contractId"))
    trades = bets.where(F.col("createdTime").isNotNull() & F.col("outcome").isin("YES", "NO")
                        & ~F.coalesce("isRedemption", F.lit(False)) & (price > 0) & (price < 1)).join(
        binary, "contractId", "left_semi").select(
        "userId", "contractId", F.col("createdTime").alias("time"), "amount", (F.col("outcome") == "YES").alias("yes"),
        F.when(F.col("outcome") == "YES", price).otherwise(1 - price).alias("price"))
    prices = trades.groupBy("contractId", "time").agg(F.avg("price").alias("value"))
    purchases = trades.where("amount > 0").withColumn("time", F.col("time") + lit_ms(after)).drop("amount")
    move = F.col("value") - F.col("price")
    moved = latest_until(prices, purchases, "contractId").withColumn("move", F.when(F.col("yes"), move).otherwise(-move))
    per_user = moved.groupBy("userId").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.greatest("move", F.lit(0.0))).alias("up"),
        F.sum(F.greatest(-F.col("move"), F.lit(0.0))).alias("down"))
    return churn_cohort(bets, as_of).join(per_user, "userId", "left").select(
        "userId", "inactive", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.round(F.col("up") / F.col("purchases"), 6).alias("gain"),
        F.round(F.col("down") / F.col("purchases"), 6).alias("loss"))


def churn_survival_curve(bets: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Per year of joining, the estimated share of users who go on betting for longer than ``days``.

    A user's duration runs from the first to the last bet. Those whose last bet is more than 30 days old have stopped;
    all others are only known to have stayed that long (censored). The Kaplan-Meier estimate
    multiplies, over the durations up to ``days``, the shares of users at risk who didn't stop then.
    """
    spans = user_activity_span(bets, as_of).select(
        F.year(to_timestamp_ms(F.col("firstBetTime"))).alias("cohort"),
        whole_days(F.col("lastBetTime"), F.col("firstBetTime")).alias("days"), (F.col("daysSinceLastBet") > ACTIVE_DAYS).alias("gone"))
    ends = spans.groupBy("cohort", "days").agg(F.count_if("gone").alias("stopped"), F.count_if(~F.col("gone")).alias("censored"))
    # One row per duration in days, however many users there are.
    by_days = Window.partitionBy("cohort").orderBy("days")
    at_risk = F.sum(F.col("stopped") + F.col("censored")).over(by_days.rowsBetween(0, Window.unboundedFollowing))
    stayed = 1 - F.col("stopped") / F.col("atRisk")
    return ends.withColumn("atRisk", at_risk).select(
        "cohort", "days", "atRisk", "stopped", "censored",
        F.product(stayed).over(by_days.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))
