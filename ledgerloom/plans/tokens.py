"""Token-log audit: decode logged bearer tokens and flag renewal needs.

Each log row is one use of a token. The audit decodes header and payload,
reads the ``sub``, ``iss``, ``iat`` and ``exp`` claims, and measures the
seconds a token had left at the moment of use (the row's ``logged_at``).
A token is due for renewal with no usable expiry or 60 seconds or less
left. Malformed tokens are flagged per row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_text import allow_repeated_keys, parse_json_text
from ledgerloom.functions import tokens as T
from ledgerloom.operators.columns import with_columns_once
from ledgerloom.plans.classifier import utc_day
from ledgerloom.sources.landing import spread_for_cpu
from ledgerloom.sources.tables import read_table

# A token with this many seconds left, or fewer, is due for renewal.
RENEWAL_MARGIN_S = 60


def decode(log: DataFrame) -> DataFrame:
    """Per log row: well_formed, header and payload JSON text, typed claims,
    the malformed reason, plus the log columns.

    Each costly step (split, base64 decode, JSON parse) is computed once per
    row and read by every claim.
    """
    allow_repeated_keys(log.sparkSession)
    parts = with_columns_once(log, {"_parts": T.token_parts(F.col("token"))})
    texts = with_columns_once(parts, {
        "_h": T.base64url_text(F.get(F.col("_parts"), 0)),
        "_p": T.base64url_text(F.get(F.col("_parts"), 1))})
    parsed = with_columns_once(texts, {"_hv": parse_json_text(F.col("_h")),
                                       "_pv": parse_json_text(F.col("_p"))})
    reason = T.malformed_reason(F.col("token"), F.col("_parts"), F.col("_hv"), F.col("_pv"))
    flagged = with_columns_once(parsed, {"malformed_reason": reason})
    well = F.col("malformed_reason").isNull()
    pv = F.col("_pv")
    return flagged.select(
        *log.columns, "malformed_reason", well.alias("well_formed"),
        F.when(well, F.col("_h")).alias("header"),
        F.when(well, F.col("_p")).alias("payload"),
        F.when(well, T.string_claim(pv, "sub")).alias("sub"),
        F.when(well, T.string_claim(pv, "iss")).alias("iss"),
        F.when(well, T.integer_claim(pv, "iat")).alias("iat"),
        F.when(well, T.integer_claim(pv, "exp")).alias("exp"))


def with_expiry(decoded: DataFrame) -> DataFrame:
    """Add seconds_left (exp minus the use time, whole epoch seconds) and due."""
    left = F.try_subtract("exp", F.unix_seconds("logged_at"))
    return decoded.withColumn("seconds_left", left).withColumn(
        "due", F.coalesce(F.col("seconds_left") <= F.lit(RENEWAL_MARGIN_S), F.lit(True)))


def audit(checked: DataFrame) -> DataFrame:
    """Per service: uses, distinct tokens, malformed, no-exp, expired,
    near-expiry and due counts."""
    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return checked.groupBy("service").agg(
        F.count("*").alias("n_uses"),
        F.count_distinct("token").alias("n_tokens"),
        n(~F.col("well_formed")).alias("n_malformed"),
        n(F.col("well_formed") & F.col("exp").isNull()).alias("n_no_exp"),
        n(F.col("seconds_left") < 0).alias("n_expired"),
        n((F.col("seconds_left") >= 0) & (F.col("seconds_left") <= RENEWAL_MARGIN_S))
        .alias("n_near_expiry"),
        n(F.col("due")).alias("n_due"))


def used_after_expiry(checked: DataFrame) -> DataFrame:
    late = checked.where(F.col("well_formed") & (F.col("seconds_left") < 0))
    return late.groupBy("token").agg(
        F.max("sub").alias("sub"), F.max("exp").alias("exp"),
        F.count("*").alias("n_late_uses"),
        F.min("logged_at").alias("first_late"), F.max("logged_at").alias("last_late"))


def lifetimes(decoded: DataFrame) -> DataFrame:
    """Per service: issued lifetimes (exp - iat) of distinct well-formed tokens."""
    tokens = (decoded.where(F.col("well_formed") & F.col("iat").isNotNull()
                            & F.col("exp").isNotNull())
              .select("service", "token", F.try_subtract("exp", "iat").alias("life"))
              .dropDuplicates(["service", "token"]))
    return tokens.groupBy("service").agg(
        F.count("*").alias("n_tokens"),
        F.min("life").alias("min_life"), F.max("life").alias("max_life"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY life)").cast("bigint")
        .alias("median_life"))


def malformed_breakdown(decoded: DataFrame) -> DataFrame:
    return (decoded.where(~F.col("well_formed"))
            .groupBy("service", F.col("malformed_reason").alias("reason"))
            .agg(F.count("*").alias("n_rows")))


def distinct_subjects(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("sub").isNotNull())
            .groupBy("service", utc_day(F.col("logged_at")).alias("day"))
            .agg(F.approx_count_distinct("sub", rsd=0.01).alias("n_subjects")))


def hourly_usage(checked: DataFrame) -> DataFrame:
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("logged_at") / 3600) * 3600)
    return checked.groupBy("service", hour.alias("hour")).agg(
        F.count("*").alias("n_uses"),
        F.avg(F.col("due").cast("double")).alias("due_share"))


# ---------------------------------------------------------------- queries

def _log(spark, folder):
    return spread_for_cpu(read_table(spark, folder, "token_log"))


def _checked(spark, folder):
    return with_expiry(decode(_log(spark, folder)))


def decode_query(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded header, payload and claims per logged token."""
    return decode(_log(spark, folder)).select(
        "token_id", "well_formed", "header", "payload", "sub", "iss", "iat", "exp")


def time_to_expiry_query(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each logged token had left when used."""
    return _checked(spark, folder).select("token_id", "seconds_left")


def due_query(spark: SparkSession, folder: str) -> DataFrame:
    """Renewal flag per logged token use."""
    return _checked(spark, folder).select("token_id", "service", "seconds_left", "due")


def audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-service audit of logged token use."""
    return audit(_checked(spark, folder))


def after_expiry_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens used after they expired, with first and last late use."""
    return used_after_expiry(_checked(spark, folder))


def lifetimes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-service distribution of issued token lifetimes."""
    return lifetimes(decode(_log(spark, folder)))


def malformed_query(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed tokens by the first rule they fail."""
    return malformed_breakdown(decode(_log(spark, folder)))


def distinct_subjects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subjects per service per UTC day."""
    return distinct_subjects(decode(_log(spark, folder)))


def hourly_usage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and due share per service per UTC hour."""
    return hourly_usage(_checked(spark, folder))
