"""Catalog tables stored as one Parquet dataset per name below a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``select * from <name>`` for a table kept as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def scan_table(spark: SparkSession, database: str, table: str,
               warehouse: str | None = None) -> DataFrame:
    """Read a table by database and name: a catalog table when no warehouse
    folder is given, else the Parquet dataset ``<warehouse>/<database>/<table>``."""
    if warehouse is None:
        return spark.table(f"{database}.{table}")
    return spark.read.parquet(os.path.join(warehouse, database, table))
