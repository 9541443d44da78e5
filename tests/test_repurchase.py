"""Repurchase training rows: expected SQL, no knowledge of later orders, written splits."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import repurchase as R
from ledgerloom.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_match_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(R.training_set_query(spark, folder), folder, R.TRAINING_SET_SQL)


def test_later_orders_never_change_a_feature(spark, sf001):
    orders, lineitem = read_table(spark, sf001, "orders"), read_table(spark, sf001, "lineitem")
    end = dt.date(1998, 1, 1)
    early = R.repurchase_rows(orders.where(F.col("o_orderdate") < F.lit(end)), lineitem).drop("split")
    later = R.repurchase_rows(orders, lineitem).where(F.col("cutoff") < F.lit(dt.date(1997, 10, 1))).drop("split")
    rounded = [F.round(name, 4).alias(name) if kind == "double" else F.col(name) for name, kind in early.dtypes]
    assert early.count() == later.count() > 0
    assert early.select(*rounded).exceptAll(later.select(*rounded)).isEmpty()


def test_splits_are_written_even_if_empty(spark, sf0001, tmp_path):
    orders, lineitem = read_table(spark, sf0001, "orders"), read_table(spark, sf0001, "lineitem")
    for name, some in (("all", orders), ("none", orders.where("false"))):
        found = R.write_splits(R.repurchase_rows(some, lineitem), str(tmp_path / name))
        assert sorted(path.name for path in (tmp_path / name).iterdir()) == ["train", "validation"]
        validation = spark.read.parquet(str(tmp_path / name / "validation"))
        assert validation.count() == found.where("split = 'validation'").count()
        assert validation.select("cutoff").distinct().count() == (4 if name == "all" else 0)


def test_rows_of_every_cutoff_are_never_shuffled_sorted_or_added_up(spark, sf0001):
    """A customer's row is multiplied by the cutoffs in the last step, which holds no rows in memory."""
    rows = R.repurchase_rows(read_table(spark, sf0001, "orders"), read_table(spark, sf0001, "lineitem"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan
    after = plan[:plan.index("Generate explode")]
    assert not any(step in after for step in ("Aggregate", "Window", "Sort", "Join", "Union"))
