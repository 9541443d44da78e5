"""The vault load for any target table, with schemas from the catalog.

A feed file holds CSV lines for one table. Its load spec names the raw and the core
database, the table, the key fields and the names of the key hash columns; the raw
catalog table gives columns, types and partitions. Loads go through the same steps as
account files (see ``plans.vault``):

1. rows without an id are copied to a quarantine folder per tenant, process and file;
2. all rows but entirely empty ones are stamped and appended to the raw table;
3. rows get two key hashes, a content hash and a record hash, and those whose tenant,
   key and content no earlier load had are appended to the core table of the same name.

All pending files of a target table load in one pass. The lines are parsed once, into a
table that every later step reads, so a lost executor costs no second parse. A log in the
core database names the finished loads; a run that stopped before its log entry is done
again without adding rows twice.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.csv_fields import strip_trailing_cr
from ledgerloom.functions.fingerprint import field_text, fingerprint, fingerprint_by_names
from ledgerloom.operators.change_detection import first_load_rows, unseen_versions
from ledgerloom.operators.columns import (
    add_audit_columns, drop_empty_rows, filter_null_key, lowercase_columns, partition_columns_last,
)
from ledgerloom.plans.vault import has_tenant
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sinks.tables import write_csv_folders
from ledgerloom.sinks.warehouse import insert_into_table
from ledgerloom.sources.landing import parse_csv_lines, spread_for_cpu
from ledgerloom.sources.tables import read_table, scan_table

AUDIT_TYPES = {"process_id": "bigint", "insert_tst": "timestamp", "tenant_name": "string", "source_system": "string"}
#: Audit columns that differ between two loads of the same content.
LOAD_COLUMNS = ("process_id", "insert_tst")
#: Table property with the business columns as JSON, in the order of a file's fields.
FILE_COLUMNS = "ledgerloom.file_columns"
LOG = "load_log"


@dataclass(frozen=True)
class Feeds:
    """Landed files of any target table, their lines and load specs."""
    files: DataFrame
    lines: DataFrame
    specs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Feeds:
        return cls(*(read_table(spark, folder, name) for name in ("feed_files", "feed_lines", "feed_specs")))


@dataclass(frozen=True)
class Target:
    """A table that feeds load into, as the load specs name it (lower case)."""
    source_database: str
    target_database: str
    table: str
    id_field_name: str
    sid_field_name: str
    partitions: tuple[str, ...]


def targets(specs: DataFrame) -> list[Target]:
    """The target tables that the specs name, one for each pair of raw and core table.

    Their number follows from the configuration, not from the data. Specs of one
    table must agree on its key columns and partitions.
    """
    text = [F.lower(name).alias(name) for name in
            ("source_database", "target_database", "table_name", "id_field_name", "sid_field_name")]
    rows = specs.select(*text, F.transform("partitions", lambda p: F.lower(p)).alias("partitions")).distinct().collect()
    found = sorted((Target(*row[:5], tuple(row["partitions"])) for row in rows), key=lambda t: (t.source_database, t.table))
    for name in ("source_database", "target_database"):
        tables = [(getattr(target, name), target.table) for target in found]
        if len(set(tables)) < len(tables):
            raise ValueError(f"load specs disagree on keys, partitions or databases of a table: {tables}")
    return found


def create_raw_table(spark: SparkSession, database: str, table: str, columns: dict[str, str],
                     partitions: tuple[str, ...]) -> None:
    """Create a raw catalog table for files with the given columns, audit columns added, partitions last."""
    types = columns | AUDIT_TYPES
    missing = [name for name in partitions if name not in types]
    if missing or set(columns) & set(AUDIT_TYPES):
        raise ValueError(f"{table}: unknown partitions {missing}, or columns that clash with audit columns")
    _create_table(spark, database, table, {name: types[name] for name in
                                           [*(n for n in types if n not in partitions), *partitions]}, partitions)
    listed = json.dumps(list(columns)).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE `{database}`.`{table}` SET TBLPROPERTIES ('{FILE_COLUMNS}' = '{listed}')")


def _create_table(spark: SparkSession, database: str, table: str, types: dict[str, str],
                  partitions: tuple[str, ...]) -> None:
    columns = ", ".join(f"`{name}` {kind}" for name, kind in types.items())
    by = f"PARTITIONED BY ({', '.join(f'`{name}`' for name in partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet {by}")


def file_types(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    """Business columns of a raw table and their types, in the order of a file's fields."""
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{table}`").collect()}
    schema = spark.table(f"`{database}`.`{table}`").schema
    listed = json.loads(properties[FILE_COLUMNS]) if FILE_COLUMNS in properties else [
        name for name in schema.names if name not in AUDIT_TYPES]
    return {name: schema[name].dataType.simpleString() for name in listed}


def refused_files(feeds: Feeds) -> DataFrame:
    """Files that cannot load: their spec is missing or names no tenant."""
    specs = feeds.specs.select("spec_id", "tenant_name", F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "no_spec").when(~has_tenant(F.col("tenant_name")), "no_tenant")
    return feeds.files.join(specs, "spec_id", "left").select("file_id", "path", reason.alias("reason")) \
        .where("reason is not null")


def hashed(rows: DataFrame, raw: StructType, target: Target) -> DataFrame:
    """Core rows: raw columns and four hashes, partitions last. ``rows`` also has the spec's key field lists.

    The content hash covers the raw table's columns in its order, but for those that
    only tell loads apart. A key column that would replace a raw column is refused.
    """
    names = [target.id_field_name, target.sid_field_name, "diff_hash", "record_hash"]
    if set(names) & set(raw.names) or len(set(names)) < len(names):
        raise ValueError(f"{target.table}: key columns {names[:2]} clash with other columns")
    texts = {field.name: field_text(F.col(field.name), field.dataType) for field in raw.fields
             if field.name not in LOAD_COLUMNS}
    content = list(texts.values())
    with_keys = rows.select("*", fingerprint_by_names(F.col("id_fields"), texts).alias(names[0]),
                            fingerprint_by_names(F.col("sid_fields"), texts).alias(names[1]),
                            fingerprint(content).alias("diff_hash"))
    record = fingerprint([*content, F.col(names[0]), F.col("diff_hash")]).alias("record_hash")
    return partition_columns_last(with_keys.select("*", record).select(*raw.names, *names), target.partitions)


def load_target(spark: SparkSession, feeds: Feeds, target: Target, quarantine: str,
                load_time: dt.datetime, prefix: str = "") -> None:
    """Load all pending files of one target table through raw into core."""
    source, core_database = prefix + target.source_database, prefix + target.target_database
    raw_table, core_table = f"`{source}`.`{target.table}`", f"`{core_database}`.`{target.table}`"
    types, raw = file_types(spark, source, target.table), spark.table(raw_table).schema
    if "id" not in types:
        raise ValueError(f"{raw_table} has no id column")
    kinds = {field.name: field.dataType.simpleString() for field in raw.fields}
    hashes = [target.id_field_name, target.sid_field_name, "diff_hash", "record_hash"]
    _create_table(spark, core_database, target.table, {
        **{name: kind for name, kind in kinds.items() if name not in target.partitions},
        **dict.fromkeys(hashes, "string"), **{name: kinds[name] for name in target.partitions}}, target.partitions)
    _create_table(spark, core_database, LOG, {"table_name": "string", "process_id": "bigint", "finished_at": "timestamp"}, ())

    specs = feeds.specs.where(
        (F.lower("source_database") == target.source_database) & (F.lower("table_name") == target.table)
        & has_tenant(F.col("tenant_name"))).select("spec_id", "tenant_name", "source_system", "id_fields", "sid_fields")
    done = scan_table(spark, core_database, LOG).where(F.col("table_name") == target.table).select("process_id")
    loads = StoredTable(feeds.files.join(specs, "spec_id").join(done, "process_id", "left_anti").select(
        "file_id", "process_id", "tenant_name", "source_system", "id_fields", "sid_fields",
        F.regexp_extract("path", "([^/]*)$", 1).alias("base_name")), "pending-loads")
    pending = loads.read()
    if pending.isEmpty():
        loads.drop()
        return
    carried = [name for name in pending.columns if name != "file_id"]
    # A load's columns travel in a struct of their own, as a file may have columns of the same names.
    lines = spread_for_cpu(feeds.lines).join(pending.select("file_id", F.struct(*carried).alias("_load")), "file_id") \
        .select("file_id", "line_no", strip_trailing_cr(F.col("line")).alias("text"), "_load")
    parsed = StoredTable(parse_csv_lines(lines, types, keep=["_load"]), "parsed-lines")
    rows = parsed.read()

    folder = ["tenant_name", "process_id", "base_name"]
    write_csv_folders(filter_null_key(rows, "id").select(
        *[F.col(f"_load.{name}").alias(name) for name in folder], "file_id", *[c for c in types if c not in folder],
        "bad_record"), os.path.join(quarantine, source, target.table), folder, pending)

    batch = add_audit_columns(drop_empty_rows(rows, list(types)), {"insert_tst": load_time}).withColumns(
        {name: F.col(f"_load.{name}") for name in ("process_id", "tenant_name", "source_system", "id_fields", "sid_fields")})
    # Loads that an earlier, stopped run had already put into raw are not appended again.
    in_raw = spark.table(raw_table).select("process_id").join(pending, "process_id", "left_semi").distinct()
    new_rows = batch.join(in_raw, "process_id", "left_anti").select(*raw.names)
    insert_into_table(partition_columns_last(lowercase_columns(new_rows), target.partitions), raw_table)

    key = ["tenant_name", target.id_field_name, "diff_hash"]
    unseen = unseen_versions(hashed(batch, raw, target), spark.table(core_table), key)
    insert_into_table(first_load_rows(unseen, key, "process_id").select(*spark.table(core_table).columns), core_table)
    insert_into_table(pending.select(F.lit(target.table).alias("table_name"), "process_id",
                                     F.lit(load_time).cast("timestamp").alias("finished_at")), f"`{core_database}`.`{LOG}`")
    parsed.drop()
    loads.drop()


def load_tables(spark: SparkSession, feeds: Feeds, root: str, load_time: dt.datetime | None = None,
                prefix: str = "") -> DataFrame:
    """Load every pending feed file into the tables its spec names; returns the files refused.

    The raw catalog tables must exist. Core tables are created if missing. Quarantine
    folders and the list of refused files are kept below ``root``. ``prefix`` is put
    before the specs' database names.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    for target in targets(feeds.specs):
        load_target(spark, feeds, target, os.path.join(root, "quarantine"), load_time, prefix)
    refused = os.path.join(root, "refused")
    refused_files(feeds).write.mode("overwrite").parquet(refused)
    return spark.read.parquet(refused)


def core_versions(spark: SparkSession, specs: DataFrame, prefix: str = "") -> DataFrame:
    """The rows of all core tables with the columns they share; the key hashes as ``id_key`` and ``sid_key``."""
    parts = [scan_table(spark, prefix + target.target_database, target.table).select(
        F.lit(f"{target.target_database}.{target.table}").alias("target_table"), "process_id", "tenant_name",
        "source_system", F.col(target.id_field_name).alias("id_key"), F.col(target.sid_field_name).alias("sid_key"),
        "diff_hash", "record_hash") for target in targets(specs)]
    return reduce(DataFrame.unionByName, parts)


def listed_types(columns: DataFrame) -> dict[str, dict[str, str]]:
    """Column types by table, from a list of the tables' columns by position."""
    listed: dict[str, dict[str, str]] = {}
    for row in columns.select("table_name", "position", "column_name", "data_type").distinct() \
            .orderBy("table_name", "position").collect():
        listed.setdefault(row["table_name"].lower(), {})[row["column_name"].lower()] = row["data_type"].lower()
    return listed


def create_listed_tables(spark: SparkSession, columns: DataFrame, specs: DataFrame, root: str, prefix: str = "") -> None:
    """Databases below ``root`` and the raw tables of all targets, from a list of their columns by position."""
    listed = listed_types(columns)
    for target in targets(specs):
        for database in (target.source_database, target.target_database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{database}` LOCATION '{os.path.join(root, database)}'")
        create_raw_table(spark, prefix + target.source_database, target.table, listed[target.table], target.partitions)


def load_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feed files into new catalog tables; the rows of every core table."""
    feeds, root = Feeds.read(spark, folder), work_folder(spark, "feeds")
    prefix = f"run_{uuid.uuid4().hex[:8]}_"
    create_listed_tables(spark, read_table(spark, folder, "feed_columns"), feeds.specs, root, prefix)
    load_tables(spark, feeds, root, prefix=prefix)
    return core_versions(spark, feeds.specs, prefix)
