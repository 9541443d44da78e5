"""Column reshaping operators."""

import datetime as dt

import pytest

from ledgerloom.operators.columns import (
    add_audit_columns, drop_empty_rows, filter_null_key, lowercase_columns,
    partition_columns_last,
)


def test_column_operators(spark):
    df = spark.createDataFrame([(1, "a", None), (None, None, None), (None, "b", "x")],
                               "ID long, Name string, process_id string")
    low = lowercase_columns(df)
    assert low.columns == ["id", "name", "process_id"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "A int, a int"))
    assert filter_null_key(low, "id").count() == 2
    assert drop_empty_rows(low, ["id", "name"]).count() == 2
    stamped = add_audit_columns(low, {"process_id": 7, "insert_tst": dt.datetime(2026, 1, 1)})
    assert {r["process_id"] for r in stamped.collect()} == {7}
    moved = partition_columns_last(stamped, ["process_id", "id"])
    assert moved.columns == ["name", "insert_tst", "process_id", "id"]
