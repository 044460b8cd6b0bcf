"""Cutting lineage of reused intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for results that several later jobs (or iterative model fits) read:
    the plan upstream runs once, and a lost executor re-reads the checkpoint
    instead of recomputing the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
