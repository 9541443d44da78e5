"""Partitioned writes of many small loads."""

import re

from pyspark.sql import functions as F

from ledgerloom.sinks import tables
from ledgerloom.sinks.tables import read_or_empty, write_csv_folders, write_partitions


def writers(folder, suffix):
    """Numbers of the tasks that wrote the files of a table."""
    return {re.match(r"part-(\d+)", file.name)[1] for file in folder.rglob(f"part-*.{suffix}")}


def test_many_small_loads_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(60).select("id", (F.col("id") % 30).alias("load"))
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    write_partitions(rows, str(tmp_path / "table"), ["load"], rows.schema)
    write_csv_folders(rows, str(tmp_path / "csv"), ["load"], rows.select("load"))
    assert len(writers(tmp_path / "table", "parquet")) > 1
    assert len(writers(tmp_path / "csv", "csv")) > 1
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == merging


def test_small_loads_have_no_checksum_files_and_are_listed_by_few_tasks(spark, tmp_path):
    rows = spark.range(80).select("id", (F.col("id") % 40).alias("load"))
    table = str(tmp_path / "table")
    write_partitions(rows, table, ["load"], rows.schema)
    write_csv_folders(rows, str(tmp_path / "csv"), ["load"], rows.select("load"))
    assert not list(tmp_path.rglob(".*.crc"))
    group = f"listing {tmp_path}"
    spark.sparkContext.setJobGroup(group, "list the table's folders")
    try:
        found = read_or_empty(spark, table, rows.schema)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup(group)
             for stage in status.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism < 40
    assert found.count() == 80


def test_a_first_write_that_stopped_halfway_is_replaced(spark, tmp_path):
    rows = spark.range(12).select("id", (F.col("id") % 4).alias("load"))
    table, folders = str(tmp_path / "table"), str(tmp_path / "csv")
    # What a stopped write may leave: some loads, one of them in part.
    write_partitions(rows.where("load < 2 and id != 5"), table, ["load"], rows.schema)
    write_csv_folders(rows.where("load < 2 and id != 5"), folders, ["load"], rows.select("load").where("load < 2"))
    write_partitions(rows, table, ["load"], rows.schema)
    write_csv_folders(rows.where("load != 1"), folders, ["load"], rows.select("load"))
    assert sorted(r["id"] for r in spark.read.parquet(table).collect()) == list(range(12))
    found = spark.read.schema("id bigint, load int").option("header", True).csv(folders)
    assert sorted(r["id"] for r in found.collect()) == [i for i in range(12) if i % 4 != 1]


def test_only_loads_that_are_stored_already_are_replaced(spark, tmp_path, monkeypatch):
    rows = spark.range(40).select("id", (F.col("id") % 3).cast("string").alias("tenant_name"), F.expr(
        "if(id % 8 = 7, null, id % 8)").alias("process_id"))
    table, folders, parts = str(tmp_path / "table"), str(tmp_path / "csv"), ["tenant_name", "process_id"]
    modes, adding = [], tables._adding
    monkeypatch.setattr(tables, "_adding", lambda *given: modes.append(given[3]) or adding(*given))

    def load(batch):
        modes.clear()
        loads = batch.select(*parts).distinct()
        write_partitions(batch, table, parts, rows.schema, loads)
        write_csv_folders(batch, folders, parts, loads)
        return set(modes)

    assert load(rows.where("process_id < 2")) == {False}
    assert load(rows.where("process_id in (2, 3)")) == {False}
    # Load 3 comes again, along with new ones; then all of them do.
    assert load(rows.where("process_id >= 3 or process_id is null")) == {False, True}
    assert load(rows.where("process_id >= 3 or process_id is null")) == {True}
    assert sorted(r["id"] for r in spark.read.parquet(table).collect()) == list(range(40))
    found = spark.read.schema("id bigint, tenant_name string, process_id bigint").option("header", True).csv(folders)
    assert sorted(r["id"] for r in found.collect()) == list(range(40))
