"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` is known to have at most ``max_rows`` rows.

    Callers pass a bound that follows from how ``df`` was built (one row per
    shuffle partition, one row per load spec); otherwise use
    :func:`broadcast_checked`.
    """
    return F.broadcast(df) if max_rows <= 100_000 else df


def broadcast_checked(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Count ``df`` and hint a broadcast only when it has at most ``max_rows``
    rows; larger inputs are left to Spark's join selection."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
