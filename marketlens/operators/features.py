"""Per-user churn features, decorrelated into joins and grouped aggregates.

For every cohort user the features describe the 7 and 30 days before the
user's latest bet on a known contract (the *anchor*): bets, betting days,
markets and bets per market, market ages, comments and created contracts,
plus the most recent daily streak and the days since the anchor.

One build can serve several snapshot instants at once. Every row carries
the index of the first snapshot it belongs to (the first instant after its
time, and after its contract's creation for bets); small per-user summaries
are then fanned out to the later snapshots with ``explode`` of an index
range, and raw bets and comments only to the snapshots whose 30-day window
holds them. The single-snapshot table is the same build with one instant
and no time cut.

Every statistic comes from map-side-combinable aggregates or from small
pre-aggregated rows (one per user and day, user and market, or user and
market-age day), so a user owning a large share of all bets never has its
raw history gathered in a single task:

* per user and UTC day: first and last time -> betting days and the streak
  (a day never contains a gap over 24 h, so runs break only between days);
* per user and market: window bet counts -> markets, spread of bets per
  market, exact median from a (count, frequency) table;
* per user and market-age day: counts and extremes -> exact floored median
  of market ages; std, min and max come from the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import AS_OF_MS, DAY_MS, HORIZONS, STREAK_GAP_MS
from marketlens.functions.quantiles import bucketed_median_floor, weighted_median
from marketlens.functions.time import floor_div, lit_ms, utc_day, whole_days
from marketlens.operators.cohort import cohort_condition
from marketlens.operators.joins import DEFAULT_SALTS, user_lookup

SNAP = "_snap"


@dataclass(frozen=True)
class Snapshots:
    """Analysis instants. With ``cut``, snapshot D sees only rows created before D."""

    instants: tuple[int, ...]
    cut: bool

    @property
    def n(self) -> int:
        return len(self.instants)

    @property
    def single(self) -> bool:
        """One instant and no time cut: every row belongs to snapshot 0."""
        return not self.cut and self.n == 1

    def first_index(self, *times: Column) -> Column:
        """Index of the first snapshot a row with these times belongs to (n = none).

        Without ``cut`` every row belongs to every snapshot. With ``cut`` a
        row belongs from the first instant later than all of its times; a
        row with a missing time belongs nowhere.
        """
        if not self.cut:
            return F.lit(0)
        arr = F.array(*[F.lit(d).cast("long") for d in self.instants])
        latest = F.greatest(*times) if len(times) > 1 else times[0]
        missing = F.lit(False)
        for t in times:
            missing = missing | t.isNull()
        return F.when(missing, F.lit(self.n)).otherwise(
            F.size(F.filter(arr, lambda d: d <= latest)))

    def indices_from(self, first: Column) -> Column:
        """Snapshot indices ``first .. n-1`` (empty when ``first`` is n)."""
        return F.when(first <= self.n - 1, F.sequence(first, F.lit(self.n - 1))).otherwise(
            F.array().cast("array<int>"))

    def instant(self, idx: Column) -> Column:
        return F.element_at(F.array(*[F.lit(d).cast("long") for d in self.instants]), idx + 1)


def _fan_out(df: DataFrame, snaps: Snapshots, first: str, keys: Sequence[str],
             aggs: Sequence[Column]) -> DataFrame:
    """Spread per-(keys, first snapshot) summaries to every later snapshot and merge them.

    With a single uncut snapshot there is nothing to spread: the summaries
    already are per snapshot 0.
    """
    if snaps.single:
        return df.drop(first).withColumn(SNAP, F.lit(0))
    spread = df.select("*", F.explode(snaps.indices_from(F.col(first))).alias(SNAP)).drop(first)
    return spread.groupBy(*keys, SNAP).agg(*aggs)


def known_contract_bets(bets: DataFrame, contracts: DataFrame) -> DataFrame:
    """Bets whose contract id matches a contract, with that contract's creation time.

    Bets on dropped or unknown markets are removed. The join strategy is
    left to the optimizer: contracts are broadcast when their measured size
    is under the threshold, otherwise both sides shuffle on the contract id
    and adaptive execution splits the few very popular markets.
    """
    c = contracts.select(F.col("id").alias("contractId"),
                         F.col("createdTime").alias("contractCreatedTime"))
    return bets.select("userId", "contractId", "createdTime").join(c, "contractId", "inner")


@dataclass(frozen=True)
class AnchoredBets:
    """The feature population and the bets inside its windows.

    ``keyed_anchors``: one row per (user, snapshot index) in the population
    with ``anchor`` (latest known-contract bet time), ``asOf`` and
    ``daysSinceLastBet``. ``bets``: known-contract bets, one row per (bet,
    snapshot) -- with several snapshots only those in the longest window of
    that snapshot, with a single one all of the population's -- with ``anchor``,
    one boolean ``in_<N>`` column per horizon (``createdTime >= anchor - N
    days``, no upper bound) and ``marketAge`` (bet time minus contract
    creation). ``known``: all known-contract bets with their first snapshot
    index, for whole-history statistics. ``summaries``: the stored result of
    ``bet_summaries``, when several families of features read it.
    """

    keyed_anchors: DataFrame
    bets: DataFrame
    known: DataFrame
    anchor_map: DataFrame
    horizons: tuple[int, ...]
    snapshots: Snapshots
    anchor_rows: int | None = None
    summaries: DataFrame | None = None

    @property
    def single(self) -> bool:
        return self.snapshots.single

    def finish(self, df: DataFrame) -> DataFrame:
        """Public form of a keyed result: drop the index for one snapshot, else name it asOf."""
        if self.single:
            return df.drop(SNAP)
        cols = [c for c in df.columns if c not in (SNAP, "asOf")]
        return df.select(self.snapshots.instant(F.col(SNAP)).alias("asOf"), *cols)

    @property
    def anchors(self) -> DataFrame:
        return self.finish(self.keyed_anchors.drop("asOf"))


def anchored_bets(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS,
                  horizons: Sequence[int] = HORIZONS, salts: int = DEFAULT_SALTS,
                  materialize_anchors: bool = True,
                  snapshots: Snapshots | None = None) -> AnchoredBets:
    """Cohort users (judged over all their bets) that have a known-contract bet.

    The cohort test uses every bet; the anchor uses only known-contract
    bets, so ``daysSinceLastBet`` can differ from the cohort's recency.
    """
    snaps = snapshots or Snapshots((as_of,), cut=False)
    horizons = tuple(horizons)
    t = F.col("createdTime")

    # Cohort: first and last bet per (user, snapshot), from per-(user, first index) extremes.
    span0 = (bets.where(t.isNotNull()).withColumn("_i0", snaps.first_index(t))
             .groupBy("userId", "_i0").agg(F.min(t).alias("_first"), F.max(t).alias("_last")))
    span = _fan_out(span0, snaps, "_i0", ["userId"],
                    [F.min("_first").alias("_first"), F.max("_last").alias("_last")])
    d = snaps.instant(F.col(SNAP))
    cohort = span.where(cohort_condition(whole_days(d, F.col("_first")), whole_days(d, F.col("_last"))))

    # Anchors: latest known-contract bet per (user, snapshot).
    kb = known_contract_bets(bets, contracts).withColumn(
        "_k0", snaps.first_index(t, F.col("contractCreatedTime")))
    latest0 = kb.groupBy("userId", "_k0").agg(F.max(t).alias("anchor"))
    latest = _fan_out(latest0, snaps, "_k0", ["userId"], [F.max("anchor").alias("anchor")])
    anchors = (latest.join(cohort.select("userId", SNAP), ["userId", SNAP], "inner")
               .withColumn("asOf", d)
               .withColumn("daysSinceLastBet", whole_days(F.col("asOf"), F.col("anchor"))))
    anchor_rows = None
    if materialize_anchors:
        # Small (one row per cohort user and snapshot) and read by every
        # metric family: computed once, and counted to pick the join below.
        from marketlens.plans.materialize import materialize
        anchors = materialize(anchors)
        anchor_rows = anchors.count()

    # Per user, the anchor of each snapshot (at most one entry per snapshot).
    amap = anchors.groupBy("userId").agg(
        F.map_from_entries(F.collect_list(F.struct(SNAP, "anchor"))).alias("_amap"))
    longest = max(horizons)
    if snaps.single:
        rows = user_lookup(kb, anchors.select("userId", "anchor"), "userId", "userId",
                           ["contractId", "createdTime"], anchor_rows, salts)
        # All known bets of the population: the same pass also feeds the streak.
        wb = rows.select("userId", "contractId", "createdTime", "contractCreatedTime", "anchor",
                         F.lit(0).alias(SNAP))
    else:
        rows = user_lookup(kb, amap, "userId", "userId", ["contractId", "createdTime"],
                           anchor_rows, salts)
        in_window = snaps.indices_from(F.col("_k0"))
        wins = F.filter(in_window, lambda i: F.map_contains_key(F.col("_amap"), i)
                        & (t >= F.col("_amap")[i] - lit_ms(longest * DAY_MS)))
        wb = (rows.select("userId", "contractId", "createdTime", "contractCreatedTime", "_amap",
                          F.explode(wins).alias(SNAP))
              .withColumn("anchor", F.col("_amap")[F.col(SNAP)]).drop("_amap"))
    wb = wb.withColumns({f"in_{n}": t >= F.col("anchor") - lit_ms(n * DAY_MS) for n in horizons})
    wb = wb.withColumn("marketAge", t - F.col("contractCreatedTime"))
    return AnchoredBets(anchors, wb, kb, amap, horizons, snaps, anchor_rows)


# Grouping ids of the four bet summaries (bit set = column not grouped, in the
# order userId, snapshot, day, contractId, ageDay).
_BY_DAY, _BY_MARKET, _BY_AGE_DAY, _BY_USER = 3, 5, 6, 7


def bet_summaries(ab: AnchoredBets) -> DataFrame:
    """All per-user window summaries in one pass, as one grouping-sets aggregate.

    One scan and one shuffle of pre-aggregated rows serve four levels:
    (user, UTC day), (user, market), (user, market-age day) and (user),
    each within a snapshot. Every consumer filters this result by ``gid``;
    the feature table stores it once for all of them.
    """
    if ab.summaries is not None:
        return ab.summaries
    t, age = F.col("createdTime"), F.col("marketAge")
    rows = ab.bets.select("userId", SNAP, "contractId", "createdTime", "marketAge",
                          *[f"in_{n}" for n in ab.horizons],
                          utc_day(t).alias("day"), floor_div(age, DAY_MS).alias("ageDay"))
    aggs = [F.grouping_id().alias("gid"), F.min(t).alias("first"), F.max(t).alias("last")]
    for n in ab.horizons:
        w = F.col(f"in_{n}")
        a = F.when(w, age)
        aggs += [F.count_if(w).alias(f"n_{n}"), F.min(a).alias(f"lo_{n}"), F.max(a).alias(f"hi_{n}"),
                 F.stddev_samp(a).alias(f"sd_{n}")]
    return rows.groupingSets(
        [["userId", SNAP, "day"], ["userId", SNAP, "contractId"], ["userId", SNAP, "ageDay"],
         ["userId", SNAP]],
        "userId", SNAP, "day", "contractId", "ageDay").agg(*aggs)


def _population_rows(ab: AnchoredBets, df: DataFrame, zero: bool = False) -> DataFrame:
    """One row per (user, snapshot) of the population; with ``zero``, missing counts are 0."""
    out = ab.keyed_anchors.select("userId", SNAP).join(df, ["userId", SNAP], "left")
    if zero:
        out = _fill_zero(out, [c for c in df.columns if c not in ("userId", SNAP)])
    return out


def _bet_activity(ab: AnchoredBets) -> DataFrame:
    s = bet_summaries(ab)
    days = s.where((F.col("gid") == _BY_DAY) & F.col("day").isNotNull())
    aggs = []
    for n in ab.horizons:
        aggs += [F.count_if(F.col(f"n_{n}") > 0).alias(f"bettingDaysLast{n}Days"),
                 F.sum(f"n_{n}").cast("long").alias(f"numBetsLast{n}Days")]
    return days.groupBy("userId", SNAP).agg(*aggs)


def bet_activity(ab: AnchoredBets) -> DataFrame:
    """Bets and distinct UTC betting days per window (a 7-day window can touch 8 dates)."""
    return ab.finish(_population_rows(ab, _bet_activity(ab), zero=True))


def streak_from_days(days: DataFrame, gap_ms: int = STREAK_GAP_MS,
                     keys: Sequence[str] = ("userId",)) -> DataFrame:
    """Whole days of the run of bets ending at each key's latest bet.

    ``days`` holds one row per (key, day) with the first and last bet time
    of that day. Walking back from the latest bet, the run continues while
    consecutive bets are at most ``gap_ms`` apart. Inside one UTC day every
    gap is under 24 h, so for gaps of a day or more the run can only break
    between two days: at a day whose first bet is more than ``gap_ms``
    after the previous day's last bet.
    """
    if gap_ms < DAY_MS:
        raise ValueError("streaks are assembled from whole UTC days; the gap must be >= one day")
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("day")
    gap = F.col("first") - F.lag("last").over(w)
    starts = days.withColumn("_break", gap.isNull() | (gap > F.lit(gap_ms).cast("long")))
    return (starts.groupBy(*keys)
            .agg(F.max(F.when(F.col("_break"), F.col("first"))).alias("_start"),
                 F.max("last").alias("_end"))
            .select(*keys, floor_div(F.col("_end") - F.col("_start"), DAY_MS).alias("dailyStreak")))


def _recent_streak(ab: AnchoredBets) -> DataFrame:
    t = F.col("createdTime")
    if ab.single:
        days = bet_summaries(ab).where((F.col("gid") == _BY_DAY) & F.col("day").isNotNull())
        return streak_from_days(days.select("userId", SNAP, "day", "first", "last"),
                                keys=["userId", SNAP])
    known = ab.known.where(t.isNotNull())
    if not ab.single:
        # Only users who are in some snapshot's population need a history.
        known = known.join(ab.anchor_map.select("userId"), "userId", "left_semi")
    per_day0 = (known.groupBy("userId", "_k0", utc_day(t).alias("day"))
                .agg(F.min(t).alias("first"), F.max(t).alias("last")))
    per_day = _fan_out(per_day0, ab.snapshots, "_k0", ["userId", "day"],
                       [F.min("first").alias("first"), F.max("last").alias("last")])
    if not ab.single:
        per_day = per_day.join(ab.keyed_anchors.select("userId", SNAP), ["userId", SNAP], "left_semi")
    return streak_from_days(per_day, keys=["userId", SNAP])


def recent_streak(ab: AnchoredBets) -> DataFrame:
    """``dailyStreak`` over each user's whole known-contract history (up to the snapshot)."""
    return ab.finish(_population_rows(ab, _recent_streak(ab)))


def _bets_per_market_stats(ab: AnchoredBets) -> DataFrame:
    keys = ["userId", SNAP]
    per_market = (bet_summaries(ab).where(F.col("gid") == _BY_MARKET)
                  .select(*keys, "contractId", *[F.col(f"n_{n}").alias(f"c_{n}") for n in ab.horizons]))
    aggs = []
    for n in ab.horizons:
        c = F.when(F.col(f"c_{n}") > 0, F.col(f"c_{n}"))
        aggs += [F.count(c).alias(f"numMarkets{n}Days"),
                 F.stddev_samp(c).alias(f"stdBetsPerMarket{n}Days"),
                 F.min(c).cast("long").alias(f"minBetsPerMarket{n}Days"),
                 F.max(c).cast("long").alias(f"maxBetsPerMarket{n}Days")]
    stats = per_market.groupBy(*keys).agg(*aggs)
    for n in ab.horizons:
        freq = (per_market.where(F.col(f"c_{n}") > 0)
                .groupBy(*keys, F.col(f"c_{n}").alias("betsInMarket"))
                .agg(F.count(F.lit(1)).alias("markets")))
        med = weighted_median(freq, keys, "betsInMarket", "markets", f"medianBetsPerMarket{n}Days")
        stats = stats.join(med, keys, "left")
    cols = list(keys)
    for n in ab.horizons:
        cols += [f"numMarkets{n}Days", f"medianBetsPerMarket{n}Days", f"stdBetsPerMarket{n}Days",
                 f"minBetsPerMarket{n}Days", f"maxBetsPerMarket{n}Days"]
    return stats.select(*cols)


def bets_per_market_stats(ab: AnchoredBets) -> DataFrame:
    """Markets bet on per window and the spread of bets per market.

    Median is exact (mean of the two middle counts), std is the sample std
    (NULL for one market).
    """
    out = _population_rows(ab, _bets_per_market_stats(ab))
    return ab.finish(_fill_zero(out, [f"numMarkets{n}Days" for n in ab.horizons]))


def _market_age_stats(ab: AnchoredBets) -> DataFrame:
    keys = ["userId", SNAP]
    summaries = bet_summaries(ab)
    aggs = []
    for n in ab.horizons:
        aggs += [floor_div(F.col(f"sd_{n}"), DAY_MS).alias(f"stdMarketAgeLast{n}Days"),
                 floor_div(F.col(f"lo_{n}"), DAY_MS).alias(f"minMarketAgeLast{n}Days"),
                 floor_div(F.col(f"hi_{n}"), DAY_MS).alias(f"maxMarketAgeLast{n}Days")]
    stats = summaries.where(F.col("gid") == _BY_USER).select(*keys, *aggs)
    buckets = summaries.where((F.col("gid") == _BY_AGE_DAY) & F.col("ageDay").isNotNull()).select(
        *keys, "ageDay",
        *[c for n in ab.horizons for c in (F.col(f"n_{n}").alias(f"k_{n}"), f"lo_{n}", f"hi_{n}")])
    for n in ab.horizons:
        med = bucketed_median_floor(buckets, keys, "ageDay", f"k_{n}", f"lo_{n}", f"hi_{n}",
                                    DAY_MS, f"medianMarketAgeLast{n}Days")
        stats = stats.join(med, keys, "left")
    cols = list(keys)
    for n in ab.horizons:
        cols += [f"medianMarketAgeLast{n}Days", f"stdMarketAgeLast{n}Days",
                 f"minMarketAgeLast{n}Days", f"maxMarketAgeLast{n}Days"]
    return stats.select(*cols)


def market_age_stats(ab: AnchoredBets) -> DataFrame:
    """Median, sample std, min and max of market age over window bets, in whole days.

    Each statistic is computed in milliseconds and floored to days
    afterwards (toward minus infinity). Bets count, not markets.
    """
    return ab.finish(_population_rows(ab, _market_age_stats(ab)))


def _windowed_rows(rows: DataFrame, ab: AnchoredBets, bounded: bool, salts: int) -> DataFrame:
    """User-keyed rows (comments, created contracts) fanned out to the snapshots whose
    longest window holds them, with that snapshot's anchor."""
    t = F.col("createdTime")
    longest = max(ab.horizons)
    if ab.single:
        joined = user_lookup(rows, ab.keyed_anchors.select("userId", "anchor"), "userId", "userId",
                             ["id"], ab.anchor_rows, salts)
        cond = t >= F.col("anchor") - lit_ms(longest * DAY_MS)
        if bounded:
            cond = cond & (t <= F.col("anchor"))
        return joined.where(cond).withColumn(SNAP, F.lit(0))
    rows = rows.withColumn("_r0", ab.snapshots.first_index(t))
    joined = user_lookup(rows, ab.anchor_map, "userId", "userId", ["id"], ab.anchor_rows, salts)

    def holds(i):
        a = F.col("_amap")[i]
        cond = F.map_contains_key(F.col("_amap"), i) & (t >= a - lit_ms(longest * DAY_MS))
        return cond & (t <= a) if bounded else cond

    wins = F.filter(ab.snapshots.indices_from(F.col("_r0")), holds)
    out = joined.select(*[c for c in rows.columns if c != "_r0"], "_amap", F.explode(wins).alias(SNAP))
    return out.withColumn("anchor", F.col("_amap")[F.col(SNAP)]).drop("_amap")


def _window(n: int, bounded: bool) -> Column:
    t = F.col("createdTime")
    cond = t >= F.col("anchor") - lit_ms(n * DAY_MS)
    if bounded:
        cond = cond & (t <= F.col("anchor"))
    return cond


def _comment_metrics(comments: DataFrame, ab: AnchoredBets, bounded: bool, salts: int) -> DataFrame:
    rows = _windowed_rows(comments.select("id", "userId", "likes", "createdTime"), ab, bounded, salts)
    aggs = []
    for n in ab.horizons:
        w = _window(n, bounded)
        aggs += [F.coalesce(F.sum(F.when(w, F.col("likes"))), F.lit(0)).cast("long")
                 .alias(f"numCommentLikesLast{n}Days"),
                 F.count_if(w).alias(f"numCommentsLast{n}Days")]
    return rows.groupBy("userId", SNAP).agg(*aggs)


def comment_metrics(comments: DataFrame, ab: AnchoredBets, bounded: bool = False,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Comments written and likes received from ``anchor - N days`` on.

    Without ``bounded`` there is no upper bound, so comments written after
    the last bet count too. Null likes are skipped; no comments give 0.
    """
    return ab.finish(_population_rows(ab, _comment_metrics(comments, ab, bounded, salts), zero=True))


def _contract_metrics(contracts: DataFrame, ab: AnchoredBets, bounded: bool, salts: int) -> DataFrame:
    rows = _windowed_rows(contracts.select("id", F.col("creatorId").alias("userId"), "createdTime"),
                          ab, bounded, salts)
    return rows.groupBy("userId", SNAP).agg(
        *[F.count_if(_window(n, bounded)).alias(f"numContractsCreatedLast{n}Days") for n in ab.horizons])


def contract_metrics(contracts: DataFrame, ab: AnchoredBets, bounded: bool = False,
                     salts: int = DEFAULT_SALTS) -> DataFrame:
    """Contracts of any type the user created from ``anchor - N days`` on."""
    return ab.finish(_population_rows(ab, _contract_metrics(contracts, ab, bounded, salts), zero=True))


def _fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in cols})


def feature_columns(horizons: Sequence[int] = HORIZONS) -> list[str]:
    """The feature table's columns, in order."""
    cols = ["userId", "daysSinceLastBet"]
    cols += [f"numContractsCreatedLast{n}Days" for n in horizons]
    cols += [f"numCommentLikesLast{n}Days" for n in horizons]
    cols += [f"numCommentsLast{n}Days" for n in horizons]
    for n in horizons:
        cols += [f"bettingDaysLast{n}Days", f"numBetsLast{n}Days"]
    cols += ["dailyStreak"]
    for n in horizons:
        cols += [f"numMarkets{n}Days", f"medianBetsPerMarket{n}Days", f"stdBetsPerMarket{n}Days",
                 f"minBetsPerMarket{n}Days", f"maxBetsPerMarket{n}Days"]
    for n in horizons:
        cols += [f"medianMarketAgeLast{n}Days", f"stdMarketAgeLast{n}Days",
                 f"minMarketAgeLast{n}Days", f"maxMarketAgeLast{n}Days"]
    return cols


def _features(bets: DataFrame, contracts: DataFrame, comments: DataFrame, snaps: Snapshots,
              horizons: Sequence[int], bounded: bool,
              salts: int) -> tuple[AnchoredBets, DataFrame]:
    from marketlens.plans.materialize import materialize
    ab = anchored_bets(bets, contracts, horizons=horizons, salts=salts, snapshots=snaps)
    ab = replace(ab, summaries=materialize(bet_summaries(ab)))
    keys = ["userId", SNAP]
    out = ab.keyed_anchors.select(*keys, "daysSinceLastBet")
    contracts_in = contracts
    if snaps.cut:
        contracts_in = contracts.where(F.col("createdTime").isNotNull())
    parts = [_contract_metrics(contracts_in, ab, bounded, salts),
             _comment_metrics(comments, ab, bounded, salts),
             _bet_activity(ab), _recent_streak(ab), _bets_per_market_stats(ab), _market_age_stats(ab)]
    for p in parts:
        out = out.join(p, keys, "left")
    counts = [f"{c}Last{n}Days" for c in ("numContractsCreated", "numCommentLikes", "numComments",
                                           "bettingDays", "numBets") for n in horizons]
    counts += [f"numMarkets{n}Days" for n in horizons]
    out = _fill_zero(out, counts)
    return ab, out.select(SNAP, *feature_columns(horizons))


def churn_features(bets: DataFrame, contracts: DataFrame, comments: DataFrame,
                   as_of: int = AS_OF_MS, horizons: Sequence[int] = HORIZONS,
                   bounded: bool = False, salts: int = DEFAULT_SALTS) -> DataFrame:
    """The per-user feature table: one row per cohort user with a known-contract bet.

    ``bounded=True`` also ends the comment and created-contract windows at
    the anchor, which removes activity after the last bet from the
    predictors.
    """
    ab, out = _features(bets, contracts, comments, Snapshots((as_of,), cut=False), horizons,
                        bounded, salts)
    return ab.finish(out)


def feature_checks(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS,
                   horizons: Sequence[int] = HORIZONS, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Integrity violations the feature job guards against, one row each.

    ``duplicate_contract_id`` (subject = contract id, window NULL),
    ``no_window_bets`` and ``no_market_age`` (subject = user, window = N).
    """
    dup = (contracts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
           .select(F.lit("duplicate_contract_id").alias("check"), F.col("id").alias("subject"),
                   F.lit(None).cast("long").alias("window")))
    ab = anchored_bets(bets, contracts, as_of, horizons, salts)
    aggs = []
    for n in horizons:
        aggs += [F.count_if(F.col(f"in_{n}")).alias(f"b_{n}"),
                 F.count(F.when(F.col(f"in_{n}"), F.col("marketAge"))).alias(f"a_{n}")]
    per_user = ab.anchors.select("userId").join(ab.bets.groupBy("userId").agg(*aggs), "userId", "left")
    out = dup
    for n in horizons:
        for check, col in (("no_window_bets", f"b_{n}"), ("no_market_age", f"a_{n}")):
            out = out.unionByName(
                per_user.where(F.coalesce(F.col(col), F.lit(0)) == 0)
                .select(F.lit(check).alias("check"), F.col("userId").alias("subject"),
                        F.lit(n).cast("long").alias("window")))
    return out


class FeatureCheckError(RuntimeError):
    """Raised by strict feature builds when integrity checks find violations."""


def assert_feature_checks(bets: DataFrame, contracts: DataFrame, as_of: int = AS_OF_MS) -> None:
    """Fail when any integrity violation exists (strict mode of the feature job)."""
    bad = feature_checks(bets, contracts, as_of).limit(20).collect()
    if bad:
        shown = ", ".join(f"{r['check']}:{r['subject']}" for r in bad)
        raise FeatureCheckError(f"feature integrity checks failed: {shown}")


def snapshot_dates(first_month: str = "2023-01", last_month: str = "2024-07") -> list[int]:
    """00:00 UTC of the first day of every month in the range, as epoch ms."""
    import datetime as dt
    y, m = map(int, first_month.split("-"))
    y2, m2 = map(int, last_month.split("-"))
    out = []
    while (y, m) <= (y2, m2):
        out.append(int(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc).timestamp() * 1000))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def rolling_churn_features(bets: DataFrame, contracts: DataFrame, comments: DataFrame,
                           snapshots: Sequence[int], horizons: Sequence[int] = HORIZONS,
                           salts: int = DEFAULT_SALTS) -> DataFrame:
    """The feature table at each snapshot D, from rows created before D, with as-of D.

    One build serves every snapshot: per-user summaries are fanned out to
    the snapshots after them, and raw bets and comments only to the
    snapshots whose windows hold them, so the work grows with the data plus
    a small multiple of the recent rows, not with data times snapshots.
    """
    ab, out = _features(bets, contracts, comments, Snapshots(tuple(snapshots), cut=True), horizons,
                        False, salts)
    return ab.finish(out)
