"""Audits of the landing zone before (or instead of) loading it.

Per-file line profiles, header checks, repeated lines, replayed files,
late arrivals, quarantine-path collisions and refused files. All are
aggregations over ``file_lines`` joined to ``landed_files``; none collects
a file's lines into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import csv_fields as C
from ledgerloom.operators.broadcast import broadcast_checked
from ledgerloom.plans import vault as V
from ledgerloom.sources.landing import (
    SUMMARY_TXT,
    ACCOUNT_CSV, files_of_kind, landed_lines, parse_account_lines,
)
from ledgerloom.sources.tables import read_table

# The raw table's column names, in order, that an account file header must carry.
EXPECTED_HEADER = list(C.ACCOUNT_COLUMNS)


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def file_profile(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per account file: lines by outcome (blank, all-empty, malformed, null id, ok)."""
    files = files_of_kind(landed_files, [ACCOUNT_CSV]).select("file_id")
    lines = landed_lines(landed_files, file_lines, [ACCOUNT_CSV])
    totals = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        _count_if((F.col("line_no") > 0) & C.is_blank(F.col("text"))).alias("n_blank"))
    parsed = parse_account_lines(lines)
    all_empty = C.all_fields_null({n: F.col(n) for n in C.ACCOUNT_COLUMNS})
    outcomes = parsed.groupBy("file_id").agg(
        _count_if(all_empty).alias("n_all_empty"),
        _count_if(F.col("malformed")).alias("n_malformed"),
        _count_if(F.col("id").isNull() & ~all_empty).alias("n_null_id"),
        _count_if(~F.col("malformed") & F.col("id").isNotNull()).alias("n_ok"))
    counts = ["n_lines", "n_blank", "n_all_empty", "n_malformed", "n_null_id", "n_ok"]
    return (files.join(totals, "file_id", "left").join(outcomes, "file_id", "left")
            .fillna(0, counts).select("file_id", *counts))


def header_check(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per account file: its header, whether it names the raw columns in order
    (trimmed, case-insensitive), and how many data lines repeat it exactly."""
    files = files_of_kind(landed_files, [ACCOUNT_CSV]).select("file_id")
    lines = landed_lines(landed_files, file_lines, [ACCOUNT_CSV])
    headers = lines.where(F.col("line_no") == 0).select("file_id", F.col("text").alias("header"))
    names = F.transform(F.split(F.col("header"), ",", -1), lambda n: F.lower(F.trim(n)))
    ok = F.coalesce(names == F.array(*[F.lit(n) for n in EXPECTED_HEADER]), F.lit(False))
    # Match data lines to their file's header on a 64-bit hash (the shuffle
    # carries no line text), then confirm the few matches on the full text.
    data = lines.where(F.col("line_no") > 0)
    hashed = data.select("file_id", "line_no", F.xxhash64("text").alias("_h"))
    header_h = headers.select("file_id", F.xxhash64("header").alias("_h"))
    candidates = hashed.join(header_h, ["file_id", "_h"]).select("file_id", "line_no")
    repeats = (data.join(candidates, ["file_id", "line_no"], "left_semi")
               .join(headers, "file_id").where(F.col("text") == F.col("header"))
               .groupBy("file_id").agg(F.count("*").alias("n_repeated_headers")))
    return (files.join(headers, "file_id", "left").join(repeats, "file_id", "left")
            .select("file_id", "header", ok.alias("header_ok"),
                    F.coalesce("n_repeated_headers", F.lit(0)).cast("bigint")
                    .alias("n_repeated_headers")))


def duplicate_lines(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Data lines (not blank) occurring two or more times in the same account file."""
    lines = landed_lines(landed_files, file_lines, [ACCOUNT_CSV])
    data = lines.where((F.col("line_no") > 0) & ~C.is_blank(F.col("text")))
    return (data.groupBy("file_id", F.col("text").alias("line"))
            .agg(F.count("*").alias("n_copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("n_copies") >= 2))


def replayed_files(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Account files whose whole content repeats an earlier file of the same spec.

    Each file gets an order-independent fingerprint of its (line_no, text)
    pairs: two 64-bit hashes summed over lines (as decimals, so the sums
    cannot overflow) plus the line count. Files with equal spec and
    fingerprint form a group, and every file is paired only with the
    earliest file of its group; that pair is then checked line by line, so a
    fingerprint collision cannot produce a wrong answer.
    """
    files = files_of_kind(landed_files, [ACCOUNT_CSV]).select("file_id", "spec_id", "process_id")
    lines = landed_lines(landed_files, file_lines, [ACCOUNT_CSV]).select("file_id", "line_no", "text")
    h1 = F.xxhash64(F.col("line_no"), F.col("text")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), F.col("line_no"), F.col("text")).cast("decimal(38,0)")
    prints = lines.groupBy("file_id").agg(F.count("*").alias("n"), F.sum(h1).alias("h1"),
                                          F.sum(h2).alias("h2"))
    fp = files.join(prints, "file_id")
    group = ["spec_id", "n", "h1", "h2"]
    firsts = fp.groupBy(*group).agg(F.min(F.struct("process_id", "file_id")).alias("first"))
    pairs = (fp.join(firsts, group)
             .where(F.col("process_id") > F.col("first.process_id"))
             .select("file_id", F.col("first.file_id").alias("original_file_id"), "spec_id", "n"))
    # Only lines of files that are the original of some candidate are read
    # on that side, not the whole zone.
    originals = pairs.select(F.col("original_file_id").alias("file_id")).distinct()
    orig_lines = lines.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("text").alias("orig_text"))
    matched = (lines.join(pairs.select("file_id", "original_file_id"), "file_id")
               .join(orig_lines, ["original_file_id", "line_no"])
               .where(F.col("text") == F.col("orig_text"))
               .groupBy("file_id").agg(F.count("*").alias("matched")))
    return (pairs.join(matched, "file_id").where(F.col("matched") == F.col("n"))
            .select("file_id", "original_file_id", "spec_id"))


def late_files(landed_files: DataFrame, max_lag_s: int = 86_400) -> DataFrame:
    """Files landing more than ``max_lag_s`` after extraction, and how many
    files of the same spec (summary files: same kind) were extracted later
    but processed earlier.

    A file F overtakes a late file L when F.process_id < L.process_id and
    F.extracted_at > L.extracted_at. Process order follows landing time, so
    for files that land after they are extracted F.extracted_at falls in
    (L.extracted_at, L.landed_at]: a range join done as an equi-join on day
    buckets (L is repeated once per day of that interval) plus the exact
    test. Files stamped as extracted after they landed cannot be bounded
    that way and are compared with every late file of their group directly.
    """
    lf = landed_files.select(
        "file_id", "kind", "process_id",
        F.when(F.col("kind") == SUMMARY_TXT, F.col("kind")).otherwise(F.col("spec_id").cast("string"))
        .alias("grp"),
        F.unix_micros("extracted_at").alias("ext"), F.unix_micros("landed_at").alias("landed"))
    lag = F.floor((F.col("landed") - F.col("ext")) / F.lit(1_000_000)).cast("bigint")
    late = lf.where((F.col("landed") - F.col("ext")) > F.lit(max_lag_s * 1_000_000)).withColumn(
        "lag_s", lag)
    day = F.lit(86_400 * 1_000_000)
    late_days = late.select(
        "file_id", "grp", "process_id", "ext",
        F.explode(F.sequence(F.floor(F.col("ext") / day), F.floor(F.col("landed") / day)))
        .alias("day"))
    others = lf.select(F.col("file_id").alias("f_id"), "grp", F.col("process_id").alias("f_pid"),
                       F.col("ext").alias("f_ext"), F.col("landed").alias("f_landed"))
    normal = others.where(F.col("f_ext") <= F.col("f_landed")).withColumn(
        "day", F.floor(F.col("f_ext") / day))
    odd = others.where(~(F.col("f_ext") <= F.col("f_landed")))
    hit = (F.col("f_pid") < F.col("process_id")) & (F.col("f_ext") > F.col("ext"))
    via_days = late_days.join(normal, ["grp", "day"]).where(hit).select("file_id", "f_id")
    via_odd = late.select("file_id", "grp", "process_id", "ext").join(odd, "grp").where(hit).select(
        "file_id", "f_id")
    counts = via_days.unionByName(via_odd).groupBy("file_id").agg(
        F.count("*").alias("n_overtaken"))
    return (late.join(counts, "file_id", "left")
            .select("file_id", "kind", "lag_s",
                    F.coalesce("n_overtaken", F.lit(0)).cast("bigint").alias("n_overtaken")))


def quarantine_path_collisions(landed_files: DataFrame, load_specs: DataFrame) -> DataFrame:
    """Base names shared by two or more account files, with distinct tenants."""
    files = files_of_kind(landed_files, [ACCOUNT_CSV]).select(
        F.regexp_extract("path", "([^/]*)$", 1).alias("base_name"), "spec_id")
    with_tenant = files.join(broadcast_checked(load_specs.select("spec_id", "tenant_name")),
                             "spec_id", "left")
    return (with_tenant.groupBy("base_name")
            .agg(F.count("*").alias("n_files"),
                 F.count_distinct("tenant_name").alias("n_tenants"))
            .where(F.col("n_files") >= 2))


# ---------------------------------------------------------------- queries

def _lf(spark, folder):
    return read_table(spark, folder, "landed_files"), read_table(spark, folder, "file_lines")


def file_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed account file, lines by outcome."""
    return file_profile(*_lf(spark, folder))


def header_check_query(spark: SparkSession, folder: str) -> DataFrame:
    """Header validity and repeated header lines per account file."""
    return header_check(*_lf(spark, folder))


def duplicate_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines repeated within one account file."""
    return duplicate_lines(*_lf(spark, folder))


def replayed_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Account files repeating an earlier file of the same spec."""
    return replayed_files(*_lf(spark, folder))


def late_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Files landing over a day after extraction, with the loads they overtook."""
    return late_files(read_table(spark, folder, "landed_files"))


def quarantine_path_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Account file base names shared by several files."""
    return quarantine_path_collisions(read_table(spark, folder, "landed_files"),
                                      read_table(spark, folder, "load_specs"))


def refused_loads_query(spark: SparkSession, folder: str) -> DataFrame:
    """Account and bulk files that cannot load: no spec or no tenant."""
    return V.refused_loads(V.LandingZone.read(spark, folder))

