"""Look up what was known at a given time, however many rows a key has.

A popular market or topic can own a large share of all rows. Its rows are ordered only within
one UTC day; what earlier days add is carried by one row per key and day. Nothing is
paired with every row of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import utc_day

_DAY, _PROBE = "_day", "_probe"


def _looked_up(points: DataFrame, probes: DataFrame, key: str, running, of_day, merge) -> DataFrame:
    known = probes.where(F.col(key).isNotNull() & F.col("time").isNotNull())
    rows = (points.select(key, "time", "value").withColumn(_PROBE, F.lit(False))
            .unionByName(known.withColumn(_PROBE, F.lit(True)), allowMissingColumns=True)
            .withColumn(_DAY, utc_day(F.col("time"))))
    until = Window.partitionBy(key, _DAY).orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, _DAY).agg(of_day.alias("value")).select(key, _DAY, running("value").over(before).alias("_earlier"))
    found = rows.withColumn("value", running("value").over(until)).where(_PROBE).join(days, [key, _DAY])
    return found.withColumn("value", merge(F.col("value"), F.col("_earlier"))).drop(_PROBE, _DAY, "_earlier")


def latest_until(points: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """``probes`` with ``value``, the latest one of their key at or before their ``time`` (null if none).

    ``points`` has ``key``, ``time`` and ``value``, one row per key and time. Probes without a key or time
    are left out.
    """
    value = F.col("value")
    return _looked_up(points, probes, key, lambda c: F.last(c, ignorenulls=True),
                      F.max_by(value, F.when(value.isNotNull(), F.col("time"))), lambda own, earlier: F.coalesce(own, earlier))


def count_until(events: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """``probes`` with ``value``, how many ``events`` their key has at or before their ``time``.

    ``events`` has ``key`` and ``time``. Probes without a key or time are left out.
    """
    def added(own, earlier):
        return F.coalesce(own, F.lit(0)) + F.coalesce(earlier, F.lit(0))

    return _looked_up(events.withColumn("value", F.lit(1).cast("long")), probes, key, F.sum, F.sum("value"), added)
