"""The churn study table, its outlier filter, and the profiles of both.

All profiles are aggregates that Spark distributes; only results of a
bounded size (one row per column, class or weekday) reach the driver, and
only where a closed-form statistic needs a tail probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import ACTIVE_DAYS, AS_OF_MS, OUTLIER_SIGMAS
from marketlens.functions.distributions import chi2_sf
from marketlens.functions.quantiles import exact_quantiles
from marketlens.functions.time import lit_ms, to_timestamp_ms, utc_day, whole_days
from marketlens.operators.cohort import cohort_condition, inactive_label

# The six activity counts the outlier filter screens.
OUTLIER_COLUMNS = [
    "numBetsLast7Days", "numBetsLast30Days",
    "numContractsCreatedLast7Days", "numContractsCreatedLast30Days",
    "numCommentsLast7Days", "numCommentsLast30Days",
]

COMMENT_COLUMNS = ["numCommentLikesLast7Days", "numCommentLikesLast30Days",
                   "numCommentsLast7Days", "numCommentsLast30Days"]


def with_tenure(features: DataFrame, bets: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Add ``firstBetTime`` (timestamp of the earliest timed bet, any contract) and tenure."""
    first = (bets.where(F.col("createdTime").isNotNull())
             .groupBy("userId").agg(F.min("createdTime").alias("_first")))
    return (features.join(first, "userId", "inner")
            .withColumn("firstBetTime", to_timestamp_ms(F.col("_first")))
            .withColumn("daysSinceFirstBet", whole_days(lit_ms(as_of), F.col("_first")))
            .drop("_first"))


def churn_study_table(features: DataFrame, bets: DataFrame, as_of: int = AS_OF_MS) -> DataFrame:
    """Features plus tenure, re-filtered to the cohort on the features' recency, with labels.

    ``inactive`` = no known-contract bet in more than 30 days;
    ``Streak7DayPlus`` = a current streak of more than 7 days.
    """
    t = with_tenure(features, bets, as_of)
    keep = cohort_condition(F.col("daysSinceFirstBet"), F.col("daysSinceLastBet"))
    return (t.where(keep)
            .withColumn("inactive", inactive_label(F.col("daysSinceLastBet"), ACTIVE_DAYS))
            .withColumn("Streak7DayPlus", F.when(F.col("dailyStreak") > 7, 1).otherwise(0)
                        .cast("int")))


def outlier_thresholds(features: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS,
                       sigmas: float = OUTLIER_SIGMAS) -> dict[str, float | None]:
    """mean + ``sigmas`` x sample std per column, from one aggregate (one small row)."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = features.agg(*aggs).first()
    out = {}
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = None if m is None or s is None or math.isnan(s) else m + sigmas * s
    return out


def below_thresholds(df: DataFrame, thresholds: dict[str, float | None]) -> DataFrame:
    """Rows strictly below every threshold; a NULL threshold keeps nothing."""
    cond = F.lit(True)
    for c, thr in thresholds.items():
        cond = cond & (F.col(c) < F.lit(thr).cast("double"))
    return df.where(F.coalesce(cond, F.lit(False)))


def churn_study_filtered(study: DataFrame, features: DataFrame,
                         columns: Sequence[str] = OUTLIER_COLUMNS,
                         sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Study rows below mean + 3 sigma on all six counts, thresholds from the full feature table.

    The six tests are independent; a constant column keeps no row.
    """
    return below_thresholds(study, outlier_thresholds(features, columns, sigmas))


def outlier_report(features: DataFrame, study: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS,
                   sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Per column: threshold from the features and from the study table, and rows above each."""
    spark = study.sparkSession
    orig = outlier_thresholds(features, columns, sigmas)
    reduced = outlier_thresholds(study, columns, sigmas)
    std_row = features.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    counts = []
    for c in columns:
        o, r = orig[c], reduced[c]
        counts += [F.count_if(F.col(c) > F.lit(o).cast("double")).alias(f"o_{c}"),
                   F.count_if(F.col(c) > F.lit(r).cast("double")).alias(f"r_{c}")]
    crow = study.agg(*counts).first()
    rows = []
    for c in columns:
        s = std_row[c]
        rows.append((c, orig[c], reduced[c], int(crow[f"o_{c}"]), int(crow[f"r_{c}"]),
                     bool(s is None or math.isnan(s) or s == 0)))
    schema = ("column string, origThreshold double, reducedThreshold double, aboveOrig bigint, "
              "aboveReduced bigint, constant boolean")
    return spark.createDataFrame(rows, schema)


def _numeric_columns(df: DataFrame) -> list[str]:
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
             T.DecimalType, T.TimestampType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def describe(df: DataFrame, stage: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Timestamps are described in epoch ms, with std NULL.
    """
    cols = _numeric_columns(df)
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    prepared = df.select(*[(F.unix_millis(F.col(c)) if c in ts_cols else F.col(c))
                           .cast("double").alias(c) for c in cols])
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"m_{c}"),
                 F.stddev_samp(x).alias(f"s_{c}"), F.min(x).alias(f"lo_{c}"),
                 F.max(x).alias(f"hi_{c}")]
    stats_row = prepared.agg(*aggs).first()
    q = exact_quantiles(prepared, cols, [0.25, 0.5, 0.75])
    qmap: dict[tuple[str, float], float] = {}
    for r in q.collect():
        qmap[(r["column"], r["quantile"])] = r["value"]
    rows = []
    for c in cols:
        n = int(stats_row[f"n_{c}"])
        std = None if c in ts_cols else stats_row[f"s_{c}"]
        if std is not None and math.isnan(std):
            std = None
        rows.append((stage, c, n, stats_row[f"m_{c}"], std, stats_row[f"lo_{c}"],
                     qmap.get((c, 0.25)), qmap.get((c, 0.5)), qmap.get((c, 0.75)),
                     stats_row[f"hi_{c}"]))
    schema = ("stage string, column string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def feature_describe(features_with_tenure: DataFrame, filtered: DataFrame) -> DataFrame:
    """Profiles of the feature table (with tenure) and of the filtered study table."""
    a = describe(features_with_tenure.drop("userId"), "features")
    b = describe(filtered.drop("userId"), "filtered")
    return a.unionByName(b)


def label_balance(study: DataFrame, filtered: DataFrame) -> DataFrame:
    """Users per inactive value, before ('study') and after ('filtered') the outlier filter."""
    parts = [d.groupBy("inactive").agg(F.count(F.lit(1)).alias("users"))
             .select(F.lit(name).alias("stage"), "inactive", "users")
             for name, d in (("study", study), ("filtered", filtered))]
    return parts[0].unionByName(parts[1])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value of each column: (column, value, users)."""
    stacked = None
    for c in columns:
        part = df.select(F.lit(c).alias("column"), F.col(c).cast("long").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("users")))


def comment_activity_counts(filtered: DataFrame) -> DataFrame:
    return value_counts(filtered, COMMENT_COLUMNS)


def recency_distribution(filtered: DataFrame) -> DataFrame:
    """Users per value of days since last bet, no zero fill."""
    return (filtered.groupBy("daysSinceLastBet").agg(F.count(F.lit(1)).alias("users"))
            .orderBy("daysSinceLastBet"))


def auto_bin_count(n: int, lo: float, hi: float, iqr: float) -> tuple[int, float]:
    """Equal-width bin count: min(max(Freedman-Diaconis, sqrt rule / 2), Sturges).

    Returns (bins, width); a zero range or width gives one bin.
    """
    r = hi - lo
    if n <= 0 or r == 0:
        return 1, 0.0
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    sqrt_half = r / (2.0 * math.sqrt(n))
    sturges = r / (math.log2(n) + 1.0)
    w = min(max(fd, sqrt_half), sturges)
    if w == 0:
        return 1, 0.0
    return int(math.ceil(r / w)), w


def histogram(df: DataFrame, column: str, series: str) -> DataFrame:
    """Equal-width histogram with an automatic bin count, empty bins included.

    Bins are [lo, hi) except the last, which also holds the maximum.
    """
    spark = df.sparkSession
    x = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    st = x.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(st["n"])
    schema = "series string, bin bigint, lo double, hi double, count bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    qs = {r["quantile"]: r["value"] for r in exact_quantiles(x, ["v"], [0.25, 0.75]).collect()}
    k, _ = auto_bin_count(n, lo, hi, qs[0.75] - qs[0.25])
    if hi == lo:
        lo_edge, hi_edge = lo - 0.5, hi + 0.5
    else:
        lo_edge, hi_edge = lo, hi
    rng = hi_edge - lo_edge
    b = F.least(F.floor((F.col("v") - F.lit(lo_edge)) * F.lit(k) / F.lit(rng)).cast("long"),
                F.lit(k - 1).cast("long"))
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(k).select(F.col("id").alias("bin"))
    edges = bins.select(
        "bin",
        (F.lit(lo_edge) + F.col("bin") * F.lit(rng) / F.lit(k)).alias("lo"),
        F.when(F.col("bin") == k - 1, F.lit(hi_edge))
         .otherwise(F.lit(lo_edge) + (F.col("bin") + 1) * F.lit(rng) / F.lit(k)).alias("hi"))
    return (edges.join(counts, "bin", "left")
            .select(F.lit(series).alias("series"), "bin", "lo", "hi",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def activity_histograms(features_with_tenure: DataFrame, filtered: DataFrame) -> DataFrame:
    """Histograms of tenure, positive streaks and 7- and 30-day bet counts."""
    parts = [histogram(features_with_tenure, "daysSinceFirstBet", "daysSinceFirstBet"),
             histogram(filtered.where(F.col("dailyStreak") > 0), "dailyStreak", "dailyStreak"),
             histogram(filtered, "numBetsLast7Days", "numBetsLast7Days"),
             histogram(filtered, "numBetsLast30Days", "numBetsLast30Days")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recency_box_stats(filtered: DataFrame) -> DataFrame:
    """Box-plot statistics of days since last bet per inactive class."""
    v = filtered.select("inactive", F.col("daysSinceLastBet").cast("double").alias("v"))
    q = (exact_quantiles(v, ["v"], [0.25, 0.5, 0.75], group_cols=["inactive"])
         .groupBy("inactive")
         .agg(F.max(F.when(F.col("quantile") == 0.25, F.col("value"))).alias("q1"),
              F.max(F.when(F.col("quantile") == 0.5, F.col("value"))).alias("median"),
              F.max(F.when(F.col("quantile") == 0.75, F.col("value"))).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lf", F.col("q1") - 1.5 * iqr).withColumn("_uf", F.col("q3") + 1.5 * iqr)
    # One row per class: a proven size for the broadcast.
    joined = v.where(F.col("v").isNotNull()).join(F.broadcast(q), "inactive")
    whiskers = joined.groupBy("inactive").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("whiskerLow"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("whiskerHigh"))
    out = whiskers.join(q, "inactive")
    bounded = v.join(F.broadcast(whiskers.select("inactive", "whiskerLow", "whiskerHigh")), "inactive")
    outliers = bounded.groupBy("inactive").agg(
        F.count_if((F.col("v") < F.col("whiskerLow")) | (F.col("v") > F.col("whiskerHigh")))
        .alias("outliers"))
    return (out.join(outliers, "inactive")
            .select("inactive", "n", "q1", "median", "q3", "whiskerLow", "whiskerHigh", "outliers"))


def bets_trend_line(filtered: DataFrame, x: str = "numBetsLast7Days",
                    y: str = "numBetsLast30Days") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` and what its 95% band needs."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    g = filtered.agg(F.regr_count(yc, xc).alias("n"), F.regr_slope(yc, xc).alias("slope"),
                     F.regr_intercept(yc, xc).alias("intercept"), F.regr_avgx(yc, xc).alias("meanX"),
                     F.regr_sxx(yc, xc).alias("sxx"), F.regr_syy(yc, xc).alias("syy"),
                     F.regr_sxy(yc, xc).alias("sxy"))
    ok = (F.col("sxx") > 0) & (F.col("n") >= 3)
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return g.select(F.col("n").cast("long").alias("n"),
                    F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"),
                    "meanX", "sxx",
                    F.when(ok, F.sqrt(sse / (F.col("n") - 2))).alias("residualStd"))


def last_bet_weekday_chi_square(filtered: DataFrame, anchors: DataFrame) -> DataFrame:
    """Pearson chi-squared test of last-bet weekday against the inactive label.

    Weekday (1 Monday .. 7 Sunday, UTC) of each user's anchor. The
    contingency table has at most 7 x 2 cells, so it is brought to the
    driver for the tail probability.
    """
    spark: SparkSession = filtered.sparkSession
    # Day 0 of the epoch (1970-01-01) was a Thursday; this is independent of the session zone.
    wd = F.pmod(utc_day(F.col("anchor")) + 3, F.lit(7)) + 1
    cells = (filtered.select("userId", "inactive").join(anchors.select("userId", "anchor"), "userId")
             .groupBy(wd.alias("weekday"), "inactive").agg(F.count(F.lit(1)).alias("k"))
             .collect())
    schema = "n bigint, weekdays bigint, chi2 double, dof bigint, pValue double"
    n = sum(r["k"] for r in cells)
    days = sorted({r["weekday"] for r in cells})
    classes = sorted({r["inactive"] for r in cells})
    if len(days) < 2 or len(classes) < 2:
        return spark.createDataFrame([(n, len(days), None, None, None)], schema)
    obs = {(r["weekday"], r["inactive"]): r["k"] for r in cells}
    row_tot = {d: sum(obs.get((d, c), 0) for c in classes) for d in days}
    col_tot = {c: sum(obs.get((d, c), 0) for d in days) for c in classes}
    chi2 = 0.0
    for d in days:
        for c in classes:
            e = row_tot[d] * col_tot[c] / n
            chi2 += (obs.get((d, c), 0) - e) ** 2 / e
    dof = (len(days) - 1) * (len(classes) - 1)
    return spark.createDataFrame([(n, len(days), chi2, dof, chi2_sf(chi2, dof))], schema)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per column: each value occurs in the column.

    The rank error is at most ``n / accuracy``; the sketches merge map-side.
    """
    stacked = None
    for c in columns:
        part = df.select(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    g = stacked.groupBy("column").agg(F.percentile_approx("v", list(probs), accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("quantile"),
                         F.col("qs").alias("value"))
    return (g.select("column", F.explode(pairs).alias("p"))
            .select("column", F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value")))
