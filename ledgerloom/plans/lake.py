"""Lake and warehouse loads: summary text -> table, mapped exports, bulk CSV.

* ``text_to_table`` refreshes the returning-customer summary table from the
  latest landed summary file, splitting lines the simple way (quotes
  deleted, every comma splits) into five string fields.
* ``apply_mapping`` selects, renames and casts through a mapping list;
  unmapped columns are dropped.
* ``summary_to_lake`` and ``table_to_lake`` export mapped tables to Parquet.
* ``bulk_copy`` appends headerless account CSV files to an accounts table
  all-or-nothing per file.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions import csv_fields as C
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sinks.tables import append_rows, folders_spread, read_or_empty
from ledgerloom.sinks.versions import VersionedTable
from ledgerloom.sources.landing import BULK_CSV, landed_lines, parse_account_lines, scan_text_lines
from ledgerloom.sources.tables import read_table

# Field names of the summary text, in order (case kept).
SUMMARY_FIELDS = ["customer_id", "Frequency", "recency", "T", "monetary_value"]


@dataclass(frozen=True)
class Mapping:
    """One column of a mapping: source name and type to target name and type."""
    source: str
    source_type: str
    target: str
    target_type: str


# The summary table's typed form.
SUMMARY_MAPPING = [
    Mapping("customer_id", "string", "customer_id", "string"),
    Mapping("Frequency", "string", "frequency", "int"),
    Mapping("recency", "string", "recency", "int"),
    Mapping("T", "string", "tenure", "int"),
    Mapping("monetary_value", "string", "monetary_value", "decimal(12,2)"),
]

TRAINING_FEATURES = ["frequency", "recency_days", "tenure_days", "monetary_value", "avg_basket",
                     "return_ratio", "web_share", "support_tickets"]
# Training rows as exported to the lake: label, features, row id.
TRAINING_MAPPING = (
    [Mapping("label", "double", "label", "double")]
    + [Mapping(f, "double", f, "double") for f in TRAINING_FEATURES]
    + [Mapping("row_id", "bigint", "row_id", "bigint")]
)


def parse_delimited(lines: DataFrame, value_col: str = "value",
                    keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """Split lines into the five summary fields without CSV quoting: every
    double quote and CR-LF pair is deleted, every comma splits, missing
    pieces are NULL and extra pieces dropped."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col(value_col), '"', ""), "\r\n", "")
    parts = F.split(cleaned, ",", -1)
    return lines.select(*keep, *[F.get(parts, i).alias(name)
                                 for i, name in enumerate(SUMMARY_FIELDS)])


def cast_plain(value: Column, type_name: str) -> Column:
    """Cast text when, trimmed of spaces, it is a plain number of the type in
    range; otherwise NULL. Strings pass unchanged."""
    if type_name == "string":
        return value
    trimmed = F.trim(value)
    if type_name in ("int", "bigint"):
        return F.when(trimmed.rlike("^[+-]?[0-9]+\\z"), trimmed.try_cast(type_name))
    if type_name.startswith("decimal") or type_name == "double":
        return F.when(trimmed.rlike("^[+-]?[0-9]+(\\.[0-9]+)?\\z"), trimmed.try_cast(type_name))
    return value.try_cast(type_name)


def apply_mapping(df: DataFrame, mapping: Sequence[Mapping],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and cast; columns not in the mapping are dropped."""
    cols = []
    for m in mapping:
        src = F.col(m.source)
        if m.source_type == "string":
            cols.append(cast_plain(src, m.target_type).alias(m.target))
        elif m.source_type == m.target_type:
            cols.append(src.alias(m.target))
        else:
            cols.append(src.try_cast(m.target_type).alias(m.target))
    return df.select(*keep, *cols)


def latest_summary_lines(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Lines of the summary file with the highest process id: it is the one a
    refresh in process order leaves in the table."""
    summaries = landed_files.where(F.col("kind") == "summary_txt")
    latest = summaries.agg(F.max("process_id").alias("process_id"))
    return scan_text_lines(summaries.join(latest, "process_id", "left_semi"), file_lines)


def summary_rows(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    return parse_delimited(latest_summary_lines(landed_files, file_lines), keep=())


def refresh_summary_table(landed_files: DataFrame, file_lines: DataFrame, path: str) -> DataFrame:
    """Create the summary table if missing and replace all its rows; readers see the old or the new table, whole."""
    table = VersionedTable(file_lines.sparkSession, path)
    table.replace(summary_rows(landed_files, file_lines))
    return table.read()


def refresh_under_readers(spark: SparkSession, landed_files: DataFrame, file_lines: DataFrame, root: str) -> DataFrame:
    """Recovery drill: refresh the summary table from every summary file while it is read.

    Each refresh stops once when part of its rows are written and is then run again. The table
    is read whole at the stop and after the end: ``process_id`` of the file, ``moment`` ('stopped'
    or 'finished') and the row. Before the first file is loaded there is nothing to read.
    """
    summaries = landed_files.where(F.col("kind") == "summary_txt")
    parsed = parse_delimited(scan_text_lines(summaries, file_lines), keep=["file_id", "line_no"])
    # A folder for each file, listed once: a refresh reads the rows of its own file alone.
    with folders_spread(spark):
        stored = StoredTable(parsed.hint("rebalance", "file_id"), "summary-rows", "file_id")
    rows = stored.read()
    table, reads = VersionedTable(spark, os.path.join(root, "summary")), os.path.join(root, "reads")

    def read(process_id: int, moment: str) -> None:
        now = table.read()
        if now is not None:
            now.select(F.lit(process_id).cast("bigint").alias("process_id"), F.lit(moment).alias("moment"), *SUMMARY_FIELDS) \
                .write.mode("append").parquet(reads)

    for file in summaries.select("file_id", "process_id").orderBy("process_id").toLocalIterator():
        new = rows.where(F.col("file_id") == file["file_id"])
        table.write(new.where("line_no % 2 = 0").select(*SUMMARY_FIELDS))  # stops here, with half of the rows
        read(file["process_id"], "stopped")
        table.replace(new.select(*SUMMARY_FIELDS))
        read(file["process_id"], "finished")
    stored.drop()
    return read_or_empty(spark, reads, StructType.fromDDL(
        "process_id bigint, moment string, " + ", ".join(f"{name} string" for name in SUMMARY_FIELDS)))


def duplicate_customers(summary: DataFrame) -> DataFrame:
    """customer_id values on two or more lines, with distinct full rows."""
    return (summary.groupBy("customer_id")
            .agg(F.count("*").alias("n_lines"),
                 F.count_distinct(F.struct(*SUMMARY_FIELDS)).alias("n_variants"))
            .where(F.col("n_lines") >= 2))


def _bulk_lines(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Every line of every bulk file, parsed and marked as malformed or not."""
    lines = landed_lines(landed_files, file_lines, [BULK_CSV])
    # The parser drops blank lines; here a blank line has one field and is bad.
    blank = lines.where(C.is_blank(F.col("text"))).select("file_id", "line_no", F.lit(True).alias("malformed"))
    return parse_account_lines(lines, header=False).drop("bad_record").unionByName(blank, allowMissingColumns=True)


def _outcomes(landed_files: DataFrame, parsed: DataFrame) -> DataFrame:
    stats = parsed.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.min(F.when(F.col("malformed"), F.col("line_no"))).alias("first_bad_line_no"))
    return (landed_files.where(F.col("kind") == BULK_CSV).select("file_id").join(stats, "file_id", "left")
            .select("file_id", F.col("first_bad_line_no").isNull().alias("loaded"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.col("first_bad_line_no").cast("int").alias("first_bad_line_no")))


def bulk_outcomes(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per bulk file: loadable when every line has seven fields that parse;
    the line count and the first bad line."""
    return _outcomes(landed_files, _bulk_lines(landed_files, file_lines))


def bulk_copy(landed_files: DataFrame, file_lines: DataFrame, table_path: str) -> DataFrame:
    """Append every line of each loadable bulk file to the accounts table.

    The lines are parsed once. All files are checked before rows are written, and
    files with a bad line are left out, so a rejected file leaves the table unchanged.
    Returns the per-file outcomes (rejected files carry their first bad line).
    """
    parsed = StoredTable(_bulk_lines(landed_files, file_lines), "bulk-lines")
    outcomes = StoredTable(_outcomes(landed_files, parsed.read()), "bulk-outcomes").read()
    good = parsed.read().join(outcomes.where("loaded"), "file_id", "left_semi")
    append_rows(good.select(*C.ACCOUNT_COLUMNS), table_path)
    parsed.drop()
    return outcomes


# ---------------------------------------------------------------- queries

def _lf(spark, folder):
    return read_table(spark, folder, "landed_files"), read_table(spark, folder, "file_lines")


def scan_text_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of summary files, skipping each file's first line."""
    return scan_text_lines(*_lf(spark, folder))


def parse_delimited_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summary lines split into the five named string fields."""
    return parse_delimited(scan_text_lines(*_lf(spark, folder)))


def apply_mapping_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summary fields selected, renamed and cast through the mapping."""
    return apply_mapping(parse_delimited(scan_text_lines(*_lf(spark, folder))), SUMMARY_MAPPING,
                         keep=["file_id", "line_no"])


def text_to_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the summary table from the landed summary files; the table."""
    path = os.path.join(work_folder(spark, "summary"), "returning_customers")
    return refresh_summary_table(*_lf(spark, folder), path)


def summary_to_lake_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed summary table to a Parquet lake folder; the export."""
    root = work_folder(spark, "summary-lake")
    table = refresh_summary_table(*_lf(spark, folder), os.path.join(root, "returning_customers"))
    lake = os.path.join(root, "lake", "returning_customers")
    apply_mapping(table, SUMMARY_MAPPING).write.mode("append").parquet(lake)
    return spark.read.parquet(lake)


def summary_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """customer ids on more than one line of the current summary table."""
    return duplicate_customers(summary_rows(*_lf(spark, folder)))


def bulk_copy_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load every headerless account file; the final accounts table."""
    run = work_folder(spark, "bulk")
    path = os.path.join(run, "accounts")
    spark.createDataFrame([], _business_schema()).write.parquet(path)
    bulk_copy(*_lf(spark, folder), path).write.parquet(os.path.join(run, "rejected_files"))
    return spark.read.parquet(path)


def bulk_outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per bulk file: loads or not, rows, first bad line."""
    return bulk_outcomes(*_lf(spark, folder))


def _business_schema():
    from ledgerloom.plans.vault import BUSINESS_SCHEMA
    return BUSINESS_SCHEMA


def bulk_copy_csv_files(spark: SparkSession, path: str, table_path: str) -> DataFrame:
    """Bulk-append headerless account CSV files from a path to the accounts
    table; a file with any malformed line loads nothing. Returns the
    rejected files with one of their bad lines."""
    from ledgerloom.plans.vault import BUSINESS_SCHEMA
    from ledgerloom.sources.files import files_with_bad_rows, parse_csv_full_width
    parsed = parse_csv_full_width(spark, path, BUSINESS_SCHEMA, header=False)
    try:
        rejected = files_with_bad_rows(parsed).cache()
        rejected.count()
        good = parsed.join(rejected.select("source_file"), "source_file", "left_anti")
        append_rows(good.select(*C.ACCOUNT_COLUMNS), table_path)
    finally:
        parsed.unpersist()
    return rejected


def refresh_under_readers_query(spark: SparkSession, folder: str) -> DataFrame:
    """What readers see while every summary file refreshes the table, with a stop in each refresh."""
    return refresh_under_readers(spark, read_table(spark, folder, "landed_files"), read_table(spark, folder, "file_lines"),
                                 work_folder(spark, "summary-refreshes"))
