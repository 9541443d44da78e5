"""Which customers are still active, and how often each will buy, from order history.

The BG/NBD model (Fader, Hardie and Lee, 2005): an active customer buys at a rate drawn from a
gamma distribution (``r``, ``alpha``) and turns inactive after a purchase with a probability drawn
from a beta distribution (``a``, ``b``). The four parameters are fitted by maximum likelihood
to all customers. Each step of the fit is one aggregation over the purchase histories that judges
many parameter sets together; only their likelihoods reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.customers import purchases
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sources.tables import read_table

DAYS_AHEAD = 90
PARAMETERS = ("r", "alpha", "a", "b")
# The fit stops once a step gains less than this per customer, or after the last round.
LEAST_GAIN = 2e-7
ROUNDS = 60
# Parameters stay between e^-LARGEST and e^LARGEST: the likelihood can rise forever towards an endless parameter.
LARGEST = 16.0


def histories(bought: DataFrame) -> DataFrame:
    """``Frequency``, ``recency`` and ``T`` of every customer, those with a single purchase day included."""
    latest = bought.agg(F.max("day")).first()[0]
    return bought.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("Frequency"), F.datediff(F.max("day"), F.min("day")).alias("recency"),
        F.datediff(F.lit(latest).cast("date"), F.min("day")).alias("T"))


def mean_log_likelihoods(counted: DataFrame, frequencies: pd.Series, points: np.ndarray) -> np.ndarray:
    """The mean log-likelihood per customer at each point, a row of log parameters.

    ``counted`` has histories with ``n``, their number of customers, and ``frequencies`` the
    customers per Frequency, of which there are at most as many as days.
    """
    x, n = frequencies.index.to_numpy(), frequencies.to_numpy()
    before = np.arange(x.max())
    r, alpha, a, b = np.exp(points).T[:, :, None]

    def up_to_frequency(terms: np.ndarray) -> np.ndarray:
        return np.pad(terms.cumsum(axis=1), ((0, 0), (1, 0)))[:, x]

    by_frequency = r * np.log(alpha) + up_to_frequency(np.log(r + before)) \
        + up_to_frequency(np.log(b + before) - np.log(a + b + before))

    def timing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(points))
        for batch in batches:
            count, frequency, recency, days = (batch.column(name).to_numpy() for name in ("n", "Frequency", "recency", "T"))
            whole = r + frequency
            odds = np.log(a) - np.log(b + np.maximum(frequency, 1) - 1) + whole * np.log((alpha + days) / (alpha + recency))
            either = np.where(frequency > 0, np.logaddexp(0, odds), 0)
            total += ((either - whole * np.log(alpha + days)) * count).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(points))), pa.array(total)], ["point", "total"])

    found = counted.mapInArrow(timing, "point bigint, total double").groupBy("point").agg(F.sum("total").alias("total"))
    timed = found.toPandas().set_index("point")["total"].sort_index().to_numpy()
    return ((by_frequency * n).sum(axis=1) + timed) / n.sum()


def _slope_and_curve(value: Callable[[np.ndarray], np.ndarray], at: np.ndarray,
                     h: float = 1e-3) -> tuple[float, np.ndarray, np.ndarray]:
    """Value, gradient and second derivatives at a point, from one call with all neighbouring points."""
    k = len(at)
    unit = np.eye(k) * h
    pairs = [(i, j) for i in range(k) for j in range(i)]
    steps = [np.zeros(k), *unit, *-unit, *[unit[i] + unit[j] for i, j in pairs], *[-unit[i] - unit[j] for i, j in pairs]]
    found = value(at + np.array(steps))
    here, up, down = found[0], found[1 : k + 1], found[k + 1 : 2 * k + 1]
    curve = np.diag((up + down - 2 * here) / h ** 2)
    for (i, j), both_up, both_down in zip(pairs, found[2 * k + 1 :], found[2 * k + 1 + len(pairs) :], strict=False):
        curve[i, j] = curve[j, i] = (both_up + both_down + 2 * here - up[i] - down[i] - up[j] - down[j]) / (2 * h ** 2)
    return here, (up - down) / (2 * h), curve


def maximise(value: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> np.ndarray:
    """Climb by Newton steps of several lengths at once, each kept uphill by its damping."""
    at = start
    for _ in range(ROUNDS):
        here, slope, curve = _slope_and_curve(value, at)
        sizes, axes = np.linalg.eigh(curve)
        steps = [axes @ ((axes.T @ slope) / (np.abs(sizes) + damping)) for damping in 10.0 ** np.arange(-7, 3)]
        tried = np.clip(at + np.array([np.clip(step, -3, 3) for step in steps]), -LARGEST, LARGEST)
        found = np.nan_to_num(value(tried), nan=-np.inf)
        if found.max() <= here + LEAST_GAIN:
            return at if found.max() <= here else tried[found.argmax()]
        at = tried[found.argmax()]
    return at


def fit(customers: DataFrame) -> dict[str, float]:
    """The parameters that make the customers' histories most likely. Fails without customers."""
    stored = StoredTable(customers.groupBy("Frequency", "recency", "T").agg(F.count("*").alias("n")), "histories")
    counted = stored.read()
    frequencies = counted.groupBy("Frequency").agg(F.sum("n").alias("n")).toPandas().set_index("Frequency")["n"]
    if frequencies.empty:
        raise ValueError("there are no customers to fit")
    days = counted.agg(F.sum(F.col("n") * F.col("T")) / F.sum("n")).first()[0]
    rate = (frequencies * frequencies.index).sum() / frequencies.sum() / max(days, 1.0)
    start = np.clip(np.log([1.0, 1 / max(rate, 1e-4), 0.5, 2.0]), -LARGEST, LARGEST)

    def value(points: np.ndarray) -> np.ndarray:
        return mean_log_likelihoods(counted, frequencies, points)

    best = maximise(value, start)
    # The likelihood can have several peaks in a and b: climb again wherever another pair is better already.
    pairs = np.array([(a, b) for a in range(-14, 5, 2) for b in range(-8, 13, 2)], float)
    while True:
        points = np.vstack([best, np.column_stack([np.tile(best[:2], (len(pairs), 1)), pairs])])
        found = np.nan_to_num(value(points), nan=-np.inf)
        if found.max() <= found[0] + LEAST_GAIN:
            break
        best = maximise(value, points[found.argmax()])
    stored.drop()
    return dict(zip(PARAMETERS, np.exp(best).tolist(), strict=True))


def purchases_if_active(x: np.ndarray, t: np.ndarray, r: float, alpha: float, a: float, b: float,
                        days: int = DAYS_AHEAD) -> np.ndarray:
    """Expected purchases in the coming days of customers who are active after ``t`` days.

    A customer who never turned inactive would make K purchases, K negative binomial. Purchase j + 1 happens
    if K > j and the customer stayed through j purchases; the chances of all j are added up.
    """
    shape, share = r + x, days / (alpha + t + days)
    exactly = np.exp(shape * np.log1p(-share))
    more, stayed = 1 - exactly, np.ones(len(x))
    total, j = np.zeros(len(x)), 0
    while (more * stayed > 1e-9 * (total + 1e-9)).any():
        total += more * stayed
        stayed *= (b + x + j) / (a + b + x + j)
        exactly *= (shape + j) / (j + 1) * share
        more = np.maximum(more - exactly, 0)
        # What is left of a difference of numbers near 1 is rounding.
        more[more < 1e-14] = 0
        j += 1
    return total


def forecast(customers: DataFrame, parameters: dict[str, float]) -> DataFrame:
    """Every customer with ``p_active`` and ``expected_purchases`` of the next 90 days."""
    @F.pandas_udf("double")
    def if_active(x: pd.Series, t: pd.Series) -> pd.Series:
        return pd.Series(purchases_if_active(x.to_numpy(float), t.to_numpy(float), **parameters))

    r, alpha, a, b = own = [F.lit(parameters[name]) for name in PARAMETERS]
    # Inactive since the last purchase, against active ever since
    odds = a / (b + F.col("Frequency") - 1) * F.exp(
        (r + F.col("Frequency")) * F.log((alpha + F.col("T")) / (alpha + F.col("recency"))))
    active = F.when(F.col("Frequency") == 0, 1.0).otherwise(1 / (1 + odds))
    return customers.select(
        "customer_id", "Frequency", "recency", "T", active.alias("p_active"),
        (active * if_active("Frequency", "T")).alias("expected_purchases"),
        *[value.alias(name) for name, value in zip(PARAMETERS, own, strict=True)])


def forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model to all customers, store its parameters and forecast each customer."""
    root = work_folder(spark, "purchase-forecast")
    histories(purchases(read_table(spark, folder, "orders"))).write.parquet(os.path.join(root, "histories"))
    customers = spark.read.parquet(os.path.join(root, "histories"))
    parameters = fit(customers)
    spark.createDataFrame([parameters], ", ".join(f"{name} double" for name in PARAMETERS)) \
        .write.parquet(os.path.join(root, "parameters"))
    return forecast(customers, parameters)
