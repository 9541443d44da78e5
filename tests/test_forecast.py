"""Purchase forecast: the fit against the parameters that made the data, forecasts against the published formula."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import forecast as P

TRUE = {"r": 0.8, "alpha": 40.0, "a": 0.9, "b": 2.5}
HISTORY = "customer_id bigint, Frequency bigint, recency int, T int"


def made_up_customers(n, seed=5):
    """Histories drawn from the model itself."""
    pick = np.random.default_rng(seed)
    for i in range(n):
        rate, leaving = pick.gamma(TRUE["r"], 1 / TRUE["alpha"]), pick.beta(TRUE["a"], TRUE["b"])
        end, at, days = int(pick.integers(100, 900)), 0.0, set()
        while (at := at + pick.exponential(1 / rate)) < end:
            days.add(math.ceil(at))
            if pick.random() < leaving:
                break
        yield i, len(days), max(days, default=0), end


def log_likelihood(x, recency, t, r, alpha, a, b):
    """Of one customer, as published."""
    lg = math.lgamma
    start = lg(r + x) - lg(r) + r * math.log(alpha) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x)
    inactive = a / (b + x - 1) * (alpha + recency) ** -(r + x) if x else 0
    return start + math.log((alpha + t) ** -(r + x) + inactive)


def expected_purchases(x, recency, t, r, alpha, a, b, days=90):
    """The published formula, its hypergeometric function as a plain series."""
    z, term, series = days / (alpha + t + days), 1.0, 0.0
    for k in range(5000):
        series += term
        term *= (r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z
    whole = (a + b + x - 1) / (a - 1) * (1 - ((alpha + t) / (alpha + t + days)) ** (r + x) * series)
    return whole / (1 + (a / (b + x - 1) * ((alpha + t) / (alpha + recency)) ** (r + x) if x else 0))


def test_fit_and_forecast(spark):
    rows = list(made_up_customers(3000))
    customers = spark.createDataFrame(rows, HISTORY)
    fitted = P.fit(customers)

    def mean(parameters):
        return np.mean([log_likelihood(*row[1:], **parameters) for row in rows])

    best = mean(fitted)
    assert best >= mean(TRUE)
    for name in P.PARAMETERS:
        for factor in (0.7, 0.97, 1.03, 1.4):
            assert mean(fitted | {name: fitted[name] * factor}) <= best + 1e-6
        assert fitted[name] == pytest.approx(TRUE[name], rel=0.5)

    found = P.forecast(customers, fitted).collect()
    assert len(found) == len(rows)
    for row in found[:300]:
        want = expected_purchases(row.Frequency, row.recency, row["T"], **fitted)
        assert row.expected_purchases == pytest.approx(want, rel=1e-6)
        assert row.p_active == 1 if row.Frequency == 0 else 0 < row.p_active < 1
        assert row.r == fitted["r"]


def test_a_later_last_purchase_never_lowers_the_chance(spark):
    same = spark.createDataFrame([(i, 3, 3 + i, 400) for i in range(398)], HISTORY)
    chances = [row.p_active for row in P.forecast(same, TRUE).orderBy("recency").collect()]
    assert chances == sorted(chances)


def test_all_orders_and_no_orders(spark, sf0001):
    found = P.forecast_query(spark, sf0001)
    orders = spark.read.parquet(f"{sf0001}/orders.parquet").where("o_custkey is not null and o_orderdate is not null")
    assert found.count() == orders.select("o_custkey").distinct().count()
    assert found.where("not (p_active between 0 and 1) or not (expected_purchases >= 0)").count() == 0
    single = spark.createDataFrame([(1, 0, 0, 0), (2, 0, 0, 5)], HISTORY)
    assert P.forecast(single, P.fit(single)).where(F.col("p_active") == 1).count() == 2
    with pytest.raises(ValueError, match="no customers"):
        P.fit(single.where("false"))
