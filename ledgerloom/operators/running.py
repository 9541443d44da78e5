"""Running totals over an ordered key without a single-partition window.

A window ordered over the whole table runs in one task. Here the order key
is cut into ranges at approximate quantiles (a bounded list of cut points),
each range sums locally in its own task, the per-range totals (one row per
range) become offsets, and each row adds the offset of its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.broadcast import broadcast_if_small


def _range_of(col: Column, cuts: Sequence[float]) -> Column:
    """How many cuts lie below the value."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.lit(list(cuts)), lambda cut: cut < col))


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   num_ranges: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add ``<value><suffix>``: the inclusive running sum of each value column
    in ``order_col`` order. ``order_col`` is numeric and unique per row."""
    spark = df.sparkSession
    n = max(1, num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    ranged = df.withColumn("_range", _range_of(F.col(order_col), cuts))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"_local_{v}") for v in value_cols])
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
                    for v in value_cols])
    out = local.join(broadcast_if_small(offsets, len(cuts) + 1), "_range")
    return out.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"{v}{suffix}") for v in value_cols])
