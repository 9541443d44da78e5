"""The landing zone: landed files, their lines, and CSV scans over them.

``landed_files`` has one row per landed file and ``file_lines`` one row per
line of every file. Every reader here is a narrow projection over
``file_lines`` joined to the (much smaller) file list; Spark picks a
broadcast or a sort-merge join for it from the file list's size, and AQE
splits a file whose lines are a large share of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import csv_fields as C

ACCOUNT_CSV = "account_csv"
SUMMARY_TXT = "summary_txt"
BULK_CSV = "bulk_csv"


def files_of_kind(landed_files: DataFrame, kinds: Iterable[str]) -> DataFrame:
    return landed_files.where(F.col("kind").isin(list(kinds)))


def landed_lines(landed_files: DataFrame, file_lines: DataFrame, kinds: Iterable[str],
                 file_columns: Iterable[str] = ()) -> DataFrame:
    """Lines of files of the given kinds: ``file_id, line_no, text`` plus the
    requested landed_files columns. ``text`` is the line without a trailing
    carriage return."""
    files = files_of_kind(landed_files, kinds).select("file_id", *file_columns)
    return (
        spread_for_cpu(file_lines).join(files, "file_id")
        .select("file_id", "line_no", C.strip_trailing_cr(F.col("line")).alias("text"),
                *file_columns)
    )


def parse_csv_lines(lines: DataFrame, types: Mapping[str, str], keep: Iterable[str] = (),
                    header: bool = True) -> DataFrame:
    """Parse CSV lines by position into the columns of ``types`` (name to type).

    Input has ``file_id, line_no, text``; with ``header`` line 0 of every
    file is skipped whatever its text. Blank lines give no row. The output
    has ``file_id, line_no``, the typed columns, ``malformed``,
    ``bad_record`` (the line text when malformed) and the ``keep`` columns.

    The split into fields is the costly step and runs once per line: the
    typed columns come out of a generator (``inline``), and Catalyst does
    not push later filters on generated columns below it, where they would
    repeat the parse inside the filter.
    """
    keep = list(keep)
    data = lines.where(~C.is_blank(F.col("text")))
    if header:
        data = data.where(F.col("line_no") > 0)
    with_fields = data.select("file_id", "line_no", "text", *keep,
                              C.csv_fields(F.col("text")).alias("_fields"))
    typed = C.typed_fields(F.col("_fields"), types)
    parsed = with_fields.select("file_id", "line_no", "text", "_fields", *keep,
                                *[column.alias(n) for n, column in typed.items()])
    malformed = C.line_malformed(F.col("_fields"), {n: F.col(n) for n in types}, types)
    row = F.struct(*[F.col(n) for n in types], malformed.alias("malformed"),
                   F.when(malformed, F.col("text")).alias("bad_record"))
    return parsed.select("file_id", "line_no", *keep, F.inline(F.array(row))).select(
        "file_id", "line_no", *types, "malformed", "bad_record", *keep)


def parse_account_lines(lines: DataFrame, keep: Iterable[str] = (),
                        header: bool = True) -> DataFrame:
    """Parse account CSV lines into the seven typed business columns, as :func:`parse_csv_lines`."""
    return parse_csv_lines(lines, C.ACCOUNT_TYPES, keep, header)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core before CPU-heavy
    parsing. Large inputs already have many splits and are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_csv_typed(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Every landed account CSV parsed by position into the typed columns."""
    lines = landed_lines(landed_files, file_lines, [ACCOUNT_CSV])
    return parse_account_lines(lines).select("file_id", "line_no", *C.ACCOUNT_COLUMNS)


def scan_csv_corrupt(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """As :func:`scan_csv_typed`, keeping each malformed line in ``bad_record``."""
    lines = landed_lines(landed_files, file_lines, [ACCOUNT_CSV])
    return parse_account_lines(lines).select("file_id", "line_no", *C.ACCOUNT_COLUMNS,
                                             "bad_record")


def scan_text_lines(landed_files: DataFrame, file_lines: DataFrame,
                    kinds: Iterable[str] = (SUMMARY_TXT,)) -> DataFrame:
    """Raw lines of text files, skipping each file's first line only.

    Blank lines and later lines equal to the header are kept. The file
    reader has no per-file header skip for text, so the line number does it.
    """
    lines = landed_lines(landed_files, file_lines, kinds)
    return lines.where(F.col("line_no") > 0).select(
        "file_id", "line_no", F.col("text").alias("value"))


def scan_csv_typed_query(spark, folder: str) -> DataFrame:
    """Every landed account CSV file parsed into typed columns."""
    from ledgerloom.sources.tables import read_table
    return scan_csv_typed(read_table(spark, folder, "landed_files"),
                          read_table(spark, folder, "file_lines"))


def scan_csv_corrupt_query(spark, folder: str) -> DataFrame:
    """Landed account CSV lines parsed, keeping malformed line text."""
    from ledgerloom.sources.tables import read_table
    return scan_csv_corrupt(read_table(spark, folder, "landed_files"),
                            read_table(spark, folder, "file_lines"))
