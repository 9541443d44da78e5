"""Inputs that used to make a whole job fail, and strict JSON texts."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import csv_fields
from ledgerloom.functions.json_text import allow_repeated_keys, parse_json_text
from ledgerloom.operators.running import running_totals
from ledgerloom.plans import generation, tokens
from ledgerloom.sinks.tables import read_or_empty


def test_a_field_may_hold_very_many_quotes(spark):
    line = '1,"' + '""' * 100_000 + ',x",end'
    row = spark.createDataFrame([(line,)], "line string").select(
        csv_fields.csv_fields(F.col("line")).alias("f")).first()
    assert row.f == ["1", '"' * 100_000 + ",x", "end"]


def test_quoted_fields_keep_their_edges(spark):
    lines = ["", '"a"', ',"",', '"a,b",c', 'x"y,z"w,v', '"open,to the end', 'a,"b""c"']
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select(
        csv_fields.split_quoted(F.col("line")).alias("f")).collect()
    assert [row.f for row in rows] == [
        [""], ['"a"'], ["", '""', ""], ['"a,b"', "c"], ['x"y,z"w', "v"], ['"open,to the end'], ["a", '"b""c"']]


def test_running_totals_over_very_many_ranges(spark):
    rows = spark.range(5000).select("id", F.lit(1).alias("n"))
    out = running_totals(rows, "id", ["n"], num_ranges=2000)
    assert out.where("n_cum != id + 1").count() == 0


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1} trailing', False), ('{"a":1}}', False), ("", False),
    ('{"a":1},{"a":2}', False), ('{"a":1}] x [', False), ('{"a":1,"a":2}', True), ('{"a":', False)])
def test_a_json_text_is_one_whole_value(spark, text, whole):
    allow_repeated_keys(spark)
    row = spark.createDataFrame([(text,)], "t string").select(parse_json_text(F.col("t")).isNotNull().alias("v"))
    assert row.first().v is whole


def test_a_failing_model_call_gives_an_error_row(spark):
    class Failing:
        def generate(self, body):
            if body == "bad":
                raise ValueError("no answer")
            return 200, "fine"

    requests = spark.createDataFrame([(1, "good"), (2, "bad")], "prompt_id bigint, body string")
    rows = {r.prompt_id: (r.status, r.body) for r in generation.batch_generate(requests, Failing).collect()}
    assert rows == {1: (200, "fine"), 2: (500, "ValueError: no answer")}


def test_an_extreme_expiry_gives_no_seconds_left(spark):
    rows = spark.sql("select -9223372036854775808L as exp, timestamp'2026-01-01' as logged_at")
    assert tokens.with_expiry(rows).first().seconds_left is None


def test_an_unreadable_table_is_not_taken_for_an_absent_one(spark, tmp_path):
    (tmp_path / "part.parquet").write_text("not a table, made up for the test")
    schema = spark.range(1).schema
    assert read_or_empty(spark, str(tmp_path / "absent"), schema).count() == 0
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_or_empty(spark, str(tmp_path), schema).count()
