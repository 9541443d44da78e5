"""Reporting tables on loads made up for the tests, and against their expected-result SQL."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.neighbours import with_neighbour
from ledgerloom.plans import dimensions as D
from ledgerloom.plans import dimensions_sql as S
from tests.conftest import data_root
from tests.oracle import assert_same_rows

ROWS = ("tenant_name string, source_system string, id bigint, name string, email string, country string, "
        "amount decimal(12,2), opened_on date, status string, process_id bigint, line_no int, known_at timestamp")


def account_rows(spark, rows):
    """``rows``: id, status, process id, line number, day of January, source system."""
    return spark.createDataFrame(
        [("t", source, key, "n", None, None, None, None, status, process, line, None)
         for key, status, process, line, _, source in rows], ROWS) \
        .drop("known_at").join(spark.createDataFrame(
            [(process, line, f"2026-01-{day:02d} 05:00:00") for _, _, process, line, day, _ in rows],
            "process_id bigint, line_no int, at string"), ["process_id", "line_no"]) \
        .withColumn("known_at", F.to_timestamp("at"))


def test_periods_put_late_files_in_their_place(spark):
    rows = [(1, "a", 10, 1, 1, None), (1, "b", 11, 1, 5, None), (1, "a", 12, 1, 9, None),
            (1, "b", 13, 1, 3, None),  # landed last but was written third
            (1, "x", 9, 1, 9, None), (1, "x", 12, 0, 9, None),  # the same time, loaded earlier
            (1, "a", 1, 1, 2, "crm"), (None, "a", 10, 2, 1, None)]
    found = D.account_periods(account_rows(spark, rows)).collect()
    periods = sorted((r.source_system or "", r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.is_current)
                     for r in found)
    assert periods == [("", 1, 3, "a", False), ("", 3, 9, "b", False), ("", 9, None, "a", True), ("crm", 2, None, "a", True)]


@pytest.mark.parametrize("ahead", [False, True])
def test_neighbours_equal_a_plain_window(spark, ahead):
    rows = spark.range(900).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("key"), F.col("id").alias("at"), F.floor(F.col("id") / 50).alias("part"),
        F.when(F.col("id") % 7 > 0, F.col("id") * 2).alias("value"))
    got = {(r.key, r.at): r.near for r in with_neighbour(rows, ["key"], "part", "at", F.col("value"), "near", ahead).collect()}
    for key in (None, "hot"):
        line = [i for i in range(900) if (i % 3 > 0) == (key == "hot")]
        line = line[::-1] if ahead else line
        for before, at in zip([None, *line], line):
            assert got[key, at] == (before * 2 if before is not None and before % 7 else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_dimension_matches_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    found = D.account_dimension_query(spark, folder)
    assert_same_rows(found, folder, S.ACCOUNT_DIMENSION_SQL)
    assert found.where("is_current").count() == found.select(*D.ACCOUNT).distinct().count()
