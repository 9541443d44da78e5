"""Writers to catalog tables and JDBC warehouses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerloom.sinks.tables import align_to_table


def insert_into_table(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append to (or overwrite) an existing catalog table, columns aligned by
    name and type-checked, so same-typed columns can never be swapped the
    way a positional insert would."""
    target = df.sparkSession.table(table).schema
    align_to_table(df, target).write.insertInto(table, overwrite=overwrite)


def replace_catalog_table(df: DataFrame, table: str) -> None:
    """Create the table if missing and replace all its rows."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: Mapping[str, str] | None = None, num_partitions: int = 8,
               batch_size: int = 10_000) -> None:
    """Write to a warehouse table over JDBC with a bounded number of
    concurrent connections and batched inserts. ``mode='overwrite'`` with
    ``truncate`` keeps the table definition; ``append`` adds rows."""
    opts = dict(properties or {})
    opts.setdefault("batchsize", str(batch_size))
    opts.setdefault("numPartitions", str(num_partitions))
    if mode == "overwrite":
        opts.setdefault("truncate", "true")
    df.coalesce(num_partitions).write.mode(mode).jdbc(url, table, properties=opts)
