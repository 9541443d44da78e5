"""Classifier data from order history: will a customer buy in the coming quarter?

Every calendar quarter with purchases starts at a cutoff. What was known of a customer
before the cutoff gives the features, a purchase in the quarter gives the label. The latest
quarter may be incomplete and has no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.customers import counted_orders, purchases, stored_day
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sources.tables import read_table

VALIDATION_CUTOFFS = 4


def _quarter(day: Column) -> Column:
    return F.to_date(F.date_trunc("quarter", day))


def known_items(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """``customer_id``, ``day`` and ``returned`` of every shipped item of a counted order.

    An item is known from the later of its order's and its shipping day. An order that is
    listed twice has its items once; items that are listed twice count twice.
    """
    counted = counted_orders(orders)
    placed = counted.groupBy("o_orderkey", F.col("o_custkey").alias("customer_id")).agg(
        F.min(stored_day(counted, "o_orderdate")).alias("placed"))
    items = lineitem.where("l_shipdate is not null").select(
        F.col("l_orderkey").alias("o_orderkey"), stored_day(lineitem, "l_shipdate").alias("shipped"),
        F.coalesce((F.col("l_returnflag") == "R").cast("long"), F.lit(0)).alias("returned"))
    return placed.join(items, "o_orderkey").select(
        "customer_id", F.greatest("placed", "shipped").alias("day"), "returned")


def repurchase_rows(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per cutoff and customer with a purchase before it.

    Purchases and items are added up by customer and quarter first, so a customer with a large share
    of all orders leaves one row a quarter, and the running sums along the quarters stay short. What is
    known after a quarter holds at each cutoff up to the customer's next one. Only these last rows are
    multiplied by cutoffs, so no shuffle, sort or sum has to hold a row per customer and cutoff.
    """
    bought = purchases(orders)
    # One row per calendar quarter.
    quarters = sorted(row[0] for row in bought.select(_quarter(F.col("day"))).distinct().collect())
    cutoffs = quarters[:-1]
    known = F.array(*map(F.lit, cutoffs)).cast("array<date>")

    one = F.lit(1).cast("long")
    quarter = _quarter(F.col("day")).alias("quarter")
    sums = ("n", "worth", "items", "returned")
    per_quarter = bought.select("customer_id", quarter, "day", "worth", one.alias("n")).unionByName(
        known_items(orders, lineitem).select("customer_id", quarter, "returned", one.alias("items")),
        allowMissingColumns=True).groupBy("customer_id", "quarter").agg(
            F.min("day").alias("first"), F.max("day").alias("last"), *[F.sum(name).alias(name) for name in sums])

    along = Window.partitionBy("customer_id").orderBy("quarter")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = per_quarter.select(
        "customer_id", "quarter", F.lead("quarter").over(along).alias("next"),
        F.lead("n").over(along).isNotNull().alias("buys_next"),
        F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"),
        *[F.sum(name).over(so_far).alias(name) for name in sums]).where("n is not null")
    before = history.withColumn("cutoff", F.explode(F.filter(known, lambda cutoff: (cutoff > F.col("quarter")) & (
        F.col("next").isNull() | (cutoff <= F.col("next"))))))
    label = F.col("buys_next") & F.col("cutoff").eqNullSafe(F.col("next"))
    validation = F.col("cutoff").isin(cutoffs[-VALIDATION_CUTOFFS:])
    return before.select(
        "cutoff", "customer_id", F.when(validation, "validation").otherwise("train").alias("split"),
        label.cast("double").alias("label"), (F.col("n") - 1).cast("double").alias("frequency"),
        F.datediff("cutoff", "last").cast("double").alias("recency_days"),
        F.datediff("cutoff", "first").cast("double").alias("tenure_days"),
        F.col("worth").alias("monetary_value"), (F.col("worth") / F.col("n")).alias("avg_basket"),
        F.try_divide("returned", "items").alias("return_ratio"))


def write_splits(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/train`` and ``<folder>/validation``; returns both as read back."""
    spark = rows.sparkSession
    # Not partitioned by split: that would sort each task's rows.
    stored = StoredTable(rows, "repurchase-rows")
    paths = [os.path.join(folder, split) for split in ("train", "validation")]
    for path in paths:
        stored.read().where(F.col("split") == os.path.basename(path)).write.parquet(path)
    stored.drop()
    return spark.read.schema(rows.schema).parquet(*paths)


def training_set_query(spark: SparkSession, folder: str) -> DataFrame:
    """Features and labels of all customers at every cutoff, written as one folder per split."""
    rows = repurchase_rows(read_table(spark, folder, "orders"), read_table(spark, folder, "lineitem"))
    return write_splits(rows, work_folder(spark, "repurchase"))


# Expected result (DuckDB dialect).
TRAINING_SET_SQL = """
WITH counted AS (
  SELECT o_orderkey, o_custkey AS customer_id, o_orderdate::DATE AS day, o_totalprice FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice)
),
bought AS (SELECT customer_id, day, sum(o_totalprice) AS worth FROM counted GROUP BY ALL),
quarters AS (SELECT DISTINCT date_trunc('quarter', day)::DATE AS cutoff FROM bought),
cutoffs AS (SELECT cutoff, row_number() OVER (ORDER BY cutoff DESC) - 1 AS from_end FROM quarters QUALIFY from_end > 0),
history AS (
  SELECT cutoff, from_end, customer_id, count(*) AS n, min(day) AS first, max(day) AS last, sum(worth) AS worth
  FROM cutoffs JOIN bought ON day < cutoff GROUP BY ALL
),
items AS (
  SELECT cutoff, customer_id, avg(coalesce(l_returnflag = 'R', false)::INT) AS return_ratio
  FROM (SELECT o_orderkey, customer_id, min(day) AS day FROM counted GROUP BY ALL)
  JOIN lineitem ON l_orderkey = o_orderkey JOIN cutoffs ON day < cutoff AND l_shipdate < cutoff GROUP BY ALL
),
labels AS (SELECT DISTINCT date_trunc('quarter', day)::DATE AS cutoff, customer_id, 1 AS bought FROM bought)
SELECT cutoff, customer_id, CASE WHEN from_end <= 4 THEN 'validation' ELSE 'train' END AS split,
       coalesce(bought, 0)::DOUBLE AS label, (n - 1)::DOUBLE AS frequency, (cutoff - last)::DOUBLE AS recency_days,
       (cutoff - first)::DOUBLE AS tenure_days, worth AS monetary_value, worth / n AS avg_basket, return_ratio
FROM history LEFT JOIN items USING (cutoff, customer_id) LEFT JOIN labels USING (cutoff, customer_id)
"""
