"""Customer summaries, feature drift and account state as of a load."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import customers as C
from ledgerloom.plans import drift
from ledgerloom.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_returning_customers_match_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    found = C.returning_customers_query(spark, folder)
    assert_same_rows(found, folder, C.RETURNING_CUSTOMERS_SQL)
    assert found.where("not (1 <= Frequency and Frequency <= recency and recency <= T)").count() == 0


def test_summary_text_reads_back_to_the_same_values(spark, tmp_path):
    rows = [(1, 3, 10, 20, 0.1 + 0.2), (2, 1, 1, 1, 123456789.125), (3, 2, 5, 9, 1e-7)]
    summary = spark.createDataFrame(rows, "customer_id bigint, Frequency bigint, recency int, T int, monetary_value double")
    C.write_summary_text(summary, str(tmp_path / "text"))
    texts = C.read_summary_text(spark, str(tmp_path / "text"))
    typed = texts.select(*[F.col(field.name).cast(field.dataType) for field in summary.schema])
    assert sorted(map(tuple, typed.collect())) == rows


def cumulative_distance(left, right):
    points = np.unique(np.concatenate([left, right]))
    shares = [np.searchsorted(np.sort(side), points, "right") / len(side) for side in (left, right)]
    return np.abs(shares[0] - shares[1]).max()


@pytest.mark.parametrize("ranges", [1, 5])
def test_distances_with_ties_and_empty_sides(spark, ranges):
    pick = np.random.default_rng(1)
    base = {"frequency": pick.integers(0, 9, 300).astype(float), "web_share": pick.random(200)}
    months = {(1, "frequency"): pick.integers(3, 12, 90).astype(float), (2, "frequency"): base["frequency"],
              (1, "web_share"): pick.random(40) / 2, (2, "web_share"): np.array([-5.0]), (1, "avg_basket"): np.array([1.0])}

    def counts(sides, schema):
        return spark.createDataFrame([(*key, float(value), int(n)) for key, side in sides for value, n in
                                      zip(*np.unique(side, return_counts=True))], schema)

    found = drift.largest_distances(
        counts([((name,), side) for name, side in base.items()], "feature string, value double, n bigint"),
        counts(list(months.items()), "month int, feature string, value double, n bigint"), "month", ranges)
    got = {(row.month, row.feature): row.distance for row in found.collect()}
    want = {key: cumulative_distance(base[key[1]], side) for key, side in months.items() if key[1] in base}
    assert got == pytest.approx(want) and got[2, "frequency"] == 0 and got[2, "web_share"] == 1


def test_feature_drift_over_requests(spark, sf001):
    found = drift.feature_drift_query(spark, sf001).toPandas().set_index(["month", "feature"])
    parsed = drift.request_features(read_table(spark, sf001, "prediction_requests")).where("is_object") \
        .withColumn("month", F.to_date(F.date_trunc("month", "received_at"))).toPandas()
    train = read_table(spark, sf001, "training_rows").where("split = 'train'").toPandas()
    assert len(found) == 8 * parsed["month"].nunique()
    for (month, feature), row in found.iterrows():
        own = parsed.loc[parsed["month"] == month, feature].astype(float)
        assert row["n_requests"] == len(own) and row["request_missing"] == pytest.approx(own.isna().mean())
        assert row["train_missing"] == pytest.approx(train[feature].isna().mean())
        assert row["distance"] == pytest.approx(cumulative_distance(train[feature].dropna(), own.dropna()))
    none = drift.feature_drift(read_table(spark, sf001, "training_rows").where("false"), read_table(
        spark, sf001, "prediction_requests")).where("train_missing is null and distance is null")
    assert none.count() == len(found)
