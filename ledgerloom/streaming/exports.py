"""Incremental table export to the lake, one Parquet folder per split."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.plans.lake import TRAINING_MAPPING, apply_mapping
from ledgerloom.session import work_folder
from ledgerloom.sinks.tables import read_or_empty
from ledgerloom.streaming.jobs import table_export

SPLITS = ["train", "validation"]


def table_files_glob(folder: str, name: str) -> str:
    """A glob naming the table's Parquet data, usable as a streaming source."""
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        return os.path.join(path, "*.parquet")
    # A single-file table: the file source needs a folder or glob, so the
    # last character is written as a one-letter class.
    return path[:-1] + f"[{path[-1]}]"


def export_training_rows(spark: SparkSession, folder: str, lake: str, checkpoint: str) -> None:
    """Export training rows new since the last run to ``<lake>/train`` and
    ``<lake>/validation`` (label, features, row id); other split values are
    not exported."""
    schema = spark.read.parquet(os.path.join(folder, "training_rows.parquet")).schema
    table_export(spark, table_files_glob(folder, "training_rows"), schema, lake, checkpoint,
                 "split", SPLITS, lambda df: apply_mapping(df, TRAINING_MAPPING))


def read_lake_splits(spark: SparkSession, lake: str) -> DataFrame:
    """Both split folders with the split added back as a column; a split without rows has no folder."""
    schema = StructType.fromDDL(", ".join(f"{m.target} {m.target_type}" for m in TRAINING_MAPPING))
    parts = [read_or_empty(spark, os.path.join(lake, split), schema).select(F.lit(split).alias("split"), *schema.names)
             for split in SPLITS]
    return reduce(DataFrame.unionByName, parts)


def table_to_lake_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export training rows per split; a second run finds nothing new."""
    root = work_folder(spark, "table-lake")
    lake, checkpoint = os.path.join(root, "lake"), os.path.join(root, "_checkpoint")
    export_training_rows(spark, folder, lake, checkpoint)
    export_training_rows(spark, folder, lake, checkpoint)
    return read_lake_splits(spark, lake)


# Expected result of exporting the training rows per split (DuckDB dialect).
TABLE_TO_LAKE_SQL = """
SELECT split, label, frequency, recency_days, tenure_days, monetary_value, avg_basket,
       return_ratio, web_share, support_tickets, row_id
FROM training_rows WHERE split IN ('train', 'validation')
"""
