"""File readers and catalog sinks, with round trips through real files."""

import uuid

import pytest

from ledgerloom.plans.vault import BUSINESS_SCHEMA
from ledgerloom.sinks.warehouse import insert_into_table

# Made-up account lines; each file also gets the header line.
LINES = [
    "1,ann,,,10.50,,",
    '2,"bo, jr",b@x,DE,20.00,2020-01-31,ok',
    ",cy,,,30.00,,",
    "x4,di,,,40.00,,",
    "5,ed,,,oops,,",
    "6,flo",
    "7,gus,,,70.00,,,extra",
    ",,,,,,",
    '8,"say ""hi""",,,1.00,2020-02-30,ok',
    "9,  Ünï  ,,,-5.5,,",
]


def test_insert_aligns_by_name(spark, tmp_path):
    table = f"accounts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (id BIGINT, name STRING, email STRING) USING parquet "
              f"LOCATION '{tmp_path / table}'")
    try:
        df = spark.createDataFrame([("a@x", "ann", 1)], "email string, name string, id bigint")
        insert_into_table(df, table)
        row = spark.table(table).first()
        assert (row["id"], row["name"], row["email"]) == (1, "ann", "a@x")
        with pytest.raises(ValueError):
            insert_into_table(df.drop("email"), table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_bulk_csv_files_all_or_nothing(spark, tmp_path):
    from ledgerloom.plans.lake import bulk_copy_csv_files
    from ledgerloom.plans.vault import BUSINESS_SCHEMA
    drop = tmp_path / "bulk"
    drop.mkdir()
    (drop / "good.csv").write_text('1,"say ""hi"", ok",,,2.00,,\n2,b,,,3.00,,\n', encoding="utf-8")
    (drop / "bad.csv").write_text("3,c,,,1.00,,\n5,ed,,,oops,,\n", encoding="utf-8")
    table = str(tmp_path / "accounts")
    spark.createDataFrame([], BUSINESS_SCHEMA).write.parquet(table)
    rejected = bulk_copy_csv_files(spark, str(drop), table)
    assert [r["source_file"].endswith("bad.csv") for r in rejected.collect()] == [True]
    names = sorted(r["name"] for r in spark.read.parquet(table).collect())
    assert names == ["b", 'say "hi", ok']
