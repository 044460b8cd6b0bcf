"""Exact medians and quantiles that never gather a whole group in one task.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value
of a group in one buffer. For a user with a huge history, or a whole column,
that is one task holding unbounded data. These helpers work on
pre-aggregated (value, count) rows instead:

* ``weighted_median`` -- per-group median from (value, weight) rows, for
  values with few distinct levels such as bets-per-market counts.
* ``bucketed_median_floor`` -- ``floor(median / unit)`` per group from
  (bucket, count, min, max) rows where bucket = ``floor(value / unit)``.
  The two middle values either share a bucket (answer: the bucket) or sit
  at the edge of adjacent non-empty buckets (answer from their max / min).
* ``exact_quantiles`` -- linearly interpolated quantiles of whole columns.
  Distinct values are cut into value ranges by an approximate sketch; each
  range is ranked in its own task and offset by the counts of the ranges
  before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _middle_ranks(n: Column) -> tuple[Column, Column]:
    """1-based ranks of the two middle elements (equal when ``n`` is odd)."""
    lo = F.floor((n + 1) / 2)
    hi = F.floor(n / 2) + 1
    return lo, hi


def weighted_median(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                    out: str = "median") -> DataFrame:
    """Median of a multiset given as one row per distinct (keys, value).

    Rows with a non-positive weight are ignored. Even sizes take the mean of
    the two middle values. The window runs over the distinct values of one
    group, not over its raw rows.
    """
    d = df.where(F.col(weight) > 0)
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    d = (d.withColumn("_cum", F.sum(weight).over(ordered))
          .withColumn("_n", F.sum(weight).over(whole)))
    lo, hi = _middle_ranks(F.col("_n"))
    return (d.groupBy(*keys)
             .agg(F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
                  F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"))
             .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(out)))


def bucketed_median_floor(df: DataFrame, keys: Sequence[str], bucket: str, count: str,
                          vmin: str, vmax: str, unit: int, out: str = "median") -> DataFrame:
    """``floor(median / unit)`` per group from bucket summaries.

    ``df`` holds one row per (keys, bucket) with ``bucket = floor(v / unit)``
    and the count, min and max of the values in it. Empty buckets (count 0)
    are ignored. The result is exact: when the two middle values fall in
    different buckets they are the max of the first and the min of the next.
    """
    d = df.where(F.col(count) > 0)
    ordered = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    d = (d.withColumn("_cum", F.sum(count).over(ordered))
          .withColumn("_n", F.sum(count).over(whole)))
    lo, hi = _middle_ranks(F.col("_n"))
    g = d.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo, F.struct(F.col(bucket).alias("b"), F.col(vmax).alias("v"))))
         .alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.struct(F.col(bucket).alias("b"), F.col(vmin).alias("v"))))
         .alias("_hi"))
    unit_l = F.lit(unit).cast("long")
    med = F.when(F.col("_lo.b") == F.col("_hi.b"), F.col("_lo.b").cast("long")).otherwise(
        F.floor((F.col("_lo.v") + F.col("_hi.v")) / (unit_l * 2)).cast("long"))
    return g.select(*keys, med.alias(out))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    group_cols: Sequence[str] = (), buckets: int = 256) -> DataFrame:
    """Linearly interpolated quantiles (position ``p * (n - 1)``) of columns.

    Returns one row per (group..., column, quantile) with ``value`` (NULL for
    a column with no non-null value). Values are cast to double. Work is
    spread over ``buckets`` value ranges per column, so no task holds all the
    distinct values of a column.
    """
    gcols = list(group_cols)
    stacked = (df.select(*gcols, *[F.col(c).cast("double").alias(c) for c in columns])
               .unpivot(gcols, list(columns), "column", "value").where(F.col("value").isNotNull()))
    keys = gcols + ["column"]
    counts = stacked.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))

    fracs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx("value", fracs, 10_000).alias("_bounds"),
        F.sum("cnt").alias("_n"))
    # The bounds table has one small row per (group, column): a proven size.
    tagged = (counts.join(F.broadcast(bounds), keys)
              .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("value")))))
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(F.sum("_bcnt").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(*keys, "_bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (tagged.join(offsets.select(*keys, "_bucket", "_offset"), keys + ["_bucket"])
              .withColumn("_end", F.col("_offset") + F.sum("cnt").over(within))
              .withColumn("_start", F.col("_end") - F.col("cnt")))
    # ranked: every distinct value with the 0-based rank range [_start, _end).
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (bounds.select(*keys, "_n", F.explode(probs_arr).alias("quantile"))
               .withColumn("_pos", F.col("quantile") * (F.col("_n") - 1))
               .withColumn("_r0", F.floor("_pos").cast("long"))
               .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("_n") - 1))
               .withColumn("_frac", F.col("_pos") - F.col("_r0")))
    t0 = targets.select(*keys, "quantile", F.col("_r0").alias("_r"), F.lit(0).alias("_which"))
    t1 = targets.select(*keys, "quantile", F.col("_r1").alias("_r"), F.lit(1).alias("_which"))
    tr = t0.unionByName(t1)
    hit = (ranked.join(F.broadcast(tr), keys)
           .where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end")))
           .groupBy(*keys, "quantile")
           .agg(F.max(F.when(F.col("_which") == 0, F.col("value"))).alias("_v0"),
                F.max(F.when(F.col("_which") == 1, F.col("value"))).alias("_v1")))
    res = targets.select(*keys, "quantile", "_frac").join(hit, keys + ["quantile"], "left")
    value = F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))
    value = F.when(F.col("_frac") == 0, F.col("_v0")).otherwise(value)
    return res.select(*keys, "quantile", value.alias("value"))
