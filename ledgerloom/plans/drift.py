"""How far the feature values sent for scoring have moved from the training data.

For each month and feature, the two cumulative distributions are compared where they
differ most. Values are counted first, so a common value is one row. The sums along the
values run in ranges of values, each in its own task, with the totals of lower ranges
added; no task holds all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.broadcast import broadcast_checked
from ledgerloom.plans.classifier import FEATURES, request_features, utc_day
from ledgerloom.sources.landing import spread_for_cpu
from ledgerloom.sources.tables import read_table


def _present(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def value_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each present value of each feature occurs: keys, ``feature``, ``value``, ``n``."""
    long = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), _present(name).cast("double").alias("value")) for name in FEATURES])).alias("f"))
    return long.select(*keys, "f.*").where("value is not null").groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def missing_shares(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows and the share of them without a value, by feature: keys, ``feature``, ``rows``, ``missing``."""
    wide = rows.groupBy(*keys).agg(F.count("*").alias("rows"), *[
        F.avg(_present(name).isNull().cast("double")).alias(name) for name in FEATURES])
    return wide.unpivot([*keys, "rows"], FEATURES, "feature", "missing")


def largest_distances(base: DataFrame, others: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """``key``, ``feature`` and ``distance``: the largest difference of two cumulative shares.

    ``base`` and ``others`` are value counts, ``others`` with a ``key``. The base's share changes
    only between values of the other side or at them, so it is enough to look at and just below those.
    """
    ranges = ranges or int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = base.select(F.lit(None).cast(others.schema[key].dataType).alias(key), "feature", "value", "n",
                       F.col("n").alias("base_n")).unionByName(
        others.select(key, "feature", "value", "n", F.lit(0).cast("bigint").alias("base_n")))
    cuts = both.groupBy("feature").agg(F.percentile_approx(
        "value", [i / ranges for i in range(1, ranges + 1)], 10 * ranges).alias("cuts"))
    placed = both.join(F.broadcast(cuts), "feature").withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")

    up_to = Window.partitionBy("feature", "range").orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("feature", "range", key).orderBy("value")
    local = placed.withColumns({
        "base_le": F.sum("base_n").over(up_to), "own_le": F.sum("n").over(own),
        "base_at": F.sum("base_n").over(Window.partitionBy("feature", "range", "value"))}).where(F.col(key).isNotNull())

    def offsets(*keys: str, of: str) -> DataFrame:
        """Totals of the ranges below each range, and of all; one row a range."""
        total = placed.where(f"{key} is not null" if key in keys else "true").groupBy(*keys, "range").agg(F.sum(of).alias("t"))
        over = Window.partitionBy(*keys)
        return broadcast_checked(total.select(
            *keys, "range", (F.sum("t").over(over.orderBy("range")) - F.col("t")).alias(f"{of}_below"),
            F.sum("t").over(over).alias(f"{of}_all")))

    joined = local.join(offsets("feature", of="base_n"), ["feature", "range"]) \
        .join(offsets("feature", key, of="n"), ["feature", key, "range"]).where("base_n_all > 0")

    def apart(own_sum: Column, base_sum: Column) -> Column:
        return F.abs((own_sum + F.col("n_below")) / F.col("n_all") - (base_sum + F.col("base_n_below")) / F.col("base_n_all"))

    return joined.groupBy(key, "feature").agg(F.max(F.greatest(
        apart(F.col("own_le"), F.col("base_le")),
        apart(F.col("own_le") - F.col("n"), F.col("base_le") - F.col("base_at")))).alias("distance"))


def feature_drift(train: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per month and feature over requests with a JSON object.

    Missing shares, and the largest distance between the values' cumulative distributions: 0 if
    both sides hold the same values equally often, NULL if a side has none.
    """
    parsed = request_features(requests).where("is_object") \
        .withColumn("month", F.trunc(utc_day(F.col("received_at")), "month"))
    distances = largest_distances(value_counts(train), value_counts(parsed, "month"), "month")
    in_training = missing_shares(train).select("feature", F.when(F.col("rows") > 0, F.col("missing")).alias("train_missing"))
    return missing_shares(parsed, "month").join(F.broadcast(in_training), "feature", "left") \
        .join(distances, ["month", "feature"], "left").select(
            "month", "feature", F.col("rows").alias("n_requests"), F.col("missing").alias("request_missing"),
            "train_missing", "distance")


def feature_drift_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly drift of the scoring requests from the train split."""
    train = read_table(spark, folder, "training_rows").where("split = 'train'")
    return feature_drift(train, spread_for_cpu(read_table(spark, folder, "prediction_requests")))
