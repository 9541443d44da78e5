"""Reporting tables derived from the vault's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import csv_fields as C
from ledgerloom.operators.neighbours import with_neighbour
from ledgerloom.plans import vault as V
from ledgerloom.session import work_folder

ACCOUNT = ["tenant_name", "source_system", "id"]
CONTENT = [name for name in C.ACCOUNT_COLUMNS if name != "id"]


def raw_rows_with_time(zone: V.LandingZone) -> DataFrame:
    """Raw rows of all loads with ``line_no`` and ``known_at``, when their source wrote the file.

    Files without an extraction time count from when they landed.
    """
    loads = V.account_loads(zone)
    rows = V.batch_rows(V.parsed_load_lines(zone, loads))
    times = zone.landed_files.select("file_id", F.coalesce("extracted_at", "landed_at").alias("known_at"))
    return rows.join(times, "file_id").select(
        "tenant_name", "source_system", *C.ACCOUNT_COLUMNS, "process_id", "line_no", "known_at")


def account_periods(rows: DataFrame) -> DataFrame:
    """The periods in which each account content was valid at its source.

    ``rows`` are raw rows with ``known_at``; those without an id don't count. An account is
    one tenant, source system and id. Of its rows with one extraction time the last loaded
    counts. Equal contents that follow each other form one period, and a return to an earlier
    content opens a new one. Order is by extraction time, so a late file changes the periods
    it belongs to. The last period is current and has no end.
    """
    one_a_time = rows.where("id is not null").groupBy(*ACCOUNT, F.col("known_at").alias("valid_from")).agg(
        F.max_by(F.struct(*CONTENT), F.struct("process_id", "line_no")).alias("content"))
    by_day = one_a_time.withColumn("day", F.date_trunc("day", "valid_from"))
    followed = with_neighbour(by_day, ACCOUNT, "day", "valid_from", F.col("content"), "before")
    opens = followed.where(~F.col("content").eqNullSafe(F.col("before"))).drop("before")
    closed = with_neighbour(opens, ACCOUNT, "day", "valid_from", F.col("valid_from"), "valid_to", ahead=True)
    return closed.select(*ACCOUNT, "content.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def account_dimension_query(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension, written as a table."""
    path = work_folder(spark, "account-dimension")
    account_periods(raw_rows_with_time(V.LandingZone.read(spark, folder))).write.parquet(path)
    return spark.read.parquet(path)
