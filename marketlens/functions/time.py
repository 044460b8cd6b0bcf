"""Time arithmetic on epoch-millisecond longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.config import DAY_MS


def lit_ms(value: int) -> Column:
    """A long literal (epoch ms or a duration), never a 32-bit int."""
    return F.lit(value).cast("long")


def whole_days(later: Column, earlier: Column) -> Column:
    """Elapsed time floored to whole days, toward minus infinity."""
    return floor_div(later - earlier, DAY_MS)


def floor_div(value: Column, divisor: int) -> Column:
    """``floor(value / divisor)`` as a long, exact for long inputs."""
    return F.floor(value / F.lit(divisor).cast("long")).cast("long")


def utc_day(ms: Column) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-ms time."""
    return floor_div(ms, DAY_MS)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms time."""
    return F.date_from_unix_date(utc_day(ms).cast("int"))


def to_timestamp_ms(ms: Column) -> Column:
    """Epoch ms to a timestamp (UTC instant)."""
    return F.timestamp_millis(ms)
