"""The previous or next row of a key without holding a key's whole history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: Sequence[str], segment: str, order: str, value: Column, name: str,
                   ahead: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the row before in ``order`` (or after, if ``ahead``) with the same keys, else NULL.

    ``segment`` cuts the order into consecutive ranges. A window holds one segment of a key,
    and another one row for each of its segments, so a key with a large share of all rows is
    spread over tasks. NULL is a key value like any other. ``order`` must be unique per key.
    """
    step = F.lead if ahead else F.lag
    inside = Window.partitionBy(*keys, segment).orderBy(order)
    rows = df.withColumn("_value", F.struct(value.alias("v"))).withColumn("_near", step("_value").over(inside))
    edge = F.min_by("_value", order) if ahead else F.max_by("_value", order)
    edges = rows.groupBy(*keys, segment).agg(edge.alias("_edge")) \
        .withColumn("_far", step("_edge").over(Window.partitionBy(*keys).orderBy(segment))).drop("_edge")
    edges = edges.toDF(*[f"_{column}" if column in (*keys, segment) else column for column in edges.columns])
    same = [rows[key].eqNullSafe(edges[f"_{key}"]) for key in (*keys, segment)]
    found = F.coalesce("_near", "_far")["v"]
    return rows.join(edges, same).select(*df.columns, found.alias(name))
