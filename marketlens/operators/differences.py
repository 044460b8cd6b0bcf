"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_of_each(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of the last row, by ``order``, of every non-null ``key``."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")).select("_row.*")


def table_differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` that was ``added``, went ``missing`` or ``changed``, with the names of its changed columns.

    Both tables have the same columns and one row per key. Null equals null; arrays are equal if they hold
    the same values in the same order.
    """
    others = [c for c in before.columns if c != key]
    old, new = (t.select(key, F.struct(*others).alias(side)) for t, side in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full")
    unequal = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in others)))
    one_sided = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "missing")
    return both.select(key, F.coalesce(one_sided, F.lit("changed")).alias("change"), F.when(
        one_sided.isNull(), unequal).otherwise(F.array().cast("array<string>")).alias("changedColumns")).where(
        (F.col("change") != "changed") | (F.size("changedColumns") > 0))
