"""Customer purchases from order history.

A customer's orders of one calendar day are one purchase, worth the sum of their
prices. Orders without a customer, date or price don't count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ledgerloom.plans.lake import SUMMARY_FIELDS, parse_delimited
from ledgerloom.session import work_folder
from ledgerloom.sources.files import read_text_skip_first_line
from ledgerloom.sources.tables import read_table


def stored_day(df: DataFrame, column: str) -> Column:
    """The calendar date of a timestamp as stored, whatever the session's time zone."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))
    return F.to_date(column)


def counted_orders(orders: DataFrame) -> DataFrame:
    """The orders that are part of a purchase."""
    return orders.where(
        "o_custkey is not null and o_orderdate is not null and o_totalprice is not null and not isnan(o_totalprice)")


def purchases(orders: DataFrame) -> DataFrame:
    """``customer_id``, ``day`` and ``worth`` of every purchase."""
    return counted_orders(orders).groupBy(F.col("o_custkey").alias("customer_id"), stored_day(orders, "o_orderdate").alias("day")) \
        .agg(F.sum("o_totalprice").alias("worth"))


def returning_customers(bought: DataFrame) -> DataFrame:
    """Frequency, recency, tenure and mean value of customers with purchases on two days or more.

    ``Frequency`` counts purchases after the first, ``recency`` the days from the first to the last
    and ``T`` the days from the first to the latest purchase of any customer. ``monetary_value`` is
    the mean worth of the purchases after the first. A customer with a large share of all
    orders is summed up in every task before the shuffle.
    """
    latest = bought.agg(F.max("day")).first()[0]
    per_customer = bought.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"),
        F.sum("worth").alias("total"), F.min_by("worth", "day").alias("first_worth")).where("n > 1")
    return per_customer.select(
        "customer_id", (F.col("n") - 1).alias("Frequency"), F.datediff("last", "first").alias("recency"),
        F.datediff(F.lit(latest).cast("date"), "first").alias("T"),
        ((F.col("total") - F.col("first_worth")) / (F.col("n") - 1)).alias("monetary_value"))


def write_summary_text(summary: DataFrame, folder: str) -> None:
    """Write the summary as comma-separated text, every file with a header line.

    Numbers are written in plain digits, enough of them to read the same value back.
    """
    plain = F.col("monetary_value").cast("decimal(38,18)").cast("string")
    summary.withColumn("monetary_value", plain).select(*SUMMARY_FIELDS).write.option("header", True).csv(folder)


def read_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """The five text fields of summary files, split as every summary text is."""
    return parse_delimited(read_text_skip_first_line(spark, folder), keep=())


def returning_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    """The returning-customer summary of all orders, also written as text."""
    root = work_folder(spark, "customer-summary")
    table = os.path.join(root, "table")
    returning_customers(purchases(read_table(spark, folder, "orders"))).write.parquet(table)
    summary = spark.read.parquet(table)
    write_summary_text(summary, os.path.join(root, "text"))
    return summary


# Expected result (DuckDB dialect).
RETURNING_CUSTOMERS_SQL = """
WITH bought AS (
  SELECT o_custkey AS customer_id, o_orderdate::DATE AS day, sum(o_totalprice) AS worth FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice)
  GROUP BY ALL
),
numbered AS (
  SELECT *, min(day) OVER (PARTITION BY customer_id) AS first, max(day) OVER () AS latest FROM bought
)
SELECT customer_id, count(*) FILTER (day > first) AS "Frequency", (max(day) - min(day))::INT AS recency,
       (any_value(latest) - min(day))::INT AS "T", avg(worth) FILTER (day > first) AS monetary_value
FROM numbered GROUP BY customer_id HAVING count(*) > 1
"""
