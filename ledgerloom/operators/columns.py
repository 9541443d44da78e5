"""Column-level reshaping used by the loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def add_audit_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set audit columns to literal values, replacing existing ones."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def partition_columns_last(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Move partition columns to the end in the given order; the rest keep theirs."""
    missing = [p for p in partitions if p not in df.columns]
    if missing:
        raise ValueError(f"partition columns not in frame: {missing}")
    others = [c for c in df.columns if c not in partitions]
    return df.select(*others, *partitions)


def filter_null_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose required key column is NULL."""
    return df.where(F.col(key).isNull())


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which every listed column is NULL."""
    return df.dropna(how="all", subset=list(columns))


def with_columns_once(df: DataFrame, columns: Mapping[str, object]) -> DataFrame:
    """Add computed columns that later steps may reference many times.

    The columns come out of a generator (``inline`` of a one-element
    array), so Catalyst cannot substitute their expressions into later
    projections or pushed-down filters: each is evaluated once per row.
    Use it for costly expressions (JSON parsing, decoding) that several
    outputs or filters read.
    """
    row = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(row)))
