"""Attach a grand total (a one-row aggregate) to a small, bounded frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total(small: DataFrame, one_row: DataFrame, total_col: str = "_total") -> DataFrame:
    """Add ``one_row``'s single column as ``total_col`` to every row of ``small``.

    ``small`` must be bounded by construction (a top-k result, a sketch's
    candidate list): the rows and the total are unioned and the total is
    spread with a window over that handful of rows. No join is involved,
    so nothing turns into a cross product.
    """
    value = one_row.columns[0]
    rows = small.withColumn("_is_total", F.lit(False)).withColumn(
        total_col, F.lit(None).cast("bigint"))
    total = one_row.select(F.col(value).cast("bigint").alias(total_col)).withColumn(
        "_is_total", F.lit(True))
    both = rows.unionByName(total, allowMissingColumns=True)
    spread = both.withColumn(total_col, F.max(total_col).over(Window.partitionBy()))
    return spread.where(~F.col("_is_total")).drop("_is_total")
