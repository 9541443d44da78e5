"""The vault load: landed account CSV -> quarantine + raw -> hashed, insert-only core.

A *load* is one landed ``account_csv`` file with a usable load spec (a
non-blank tenant). Loads apply in ``process_id`` order:

1. **raw**: the file's lines are parsed with the raw table's business
   schema, by position. With ``on_bad='copy'`` every row except all-NULL
   ones is kept; with ``'reject'`` only well-formed rows with an id. Each
   row is stamped with one load time, the spec's source system and tenant,
   and the file's process id, and appended to raw, partitioned by
   ``process_id, tenant_name``. Rows without an id are copied to a
   quarantine CSV folder per tenant, process and file name whatever
   ``on_bad`` says.
2. **core**: each raw row gets ``id_hash``, ``sid_hash``, ``diff_hash`` and
   ``record_hash``; it is appended when no earlier load put a row with the
   same ``(tenant_name, id_hash, diff_hash)`` into core. History counts, not
   only the latest version, and repeats inside a load are all kept.

Instead of one Spark job per file, a run takes every pending load at once:
rows whose key appears in core are dropped, and of the rest each key is
inserted by the earliest load that has it. That is exactly the table the
file-by-file order gives (see ``operators.change_detection``), and it costs
one parse, one anti-join and one aggregation for the whole landing zone.

Restarts: a load writes only its own ``process_id`` partitions, through
dynamic partition overwrite, so re-running a load that stopped part-way
replaces what it had written. A progress log records finished process ids
after raw, quarantine and core are written; the next run skips them, and
core rows of unfinished loads never count as history.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from ledgerloom.functions import csv_fields as C
from ledgerloom.functions.fingerprint import field_text, fingerprint, fingerprint_by_names
from ledgerloom.operators.columns import (
    add_audit_columns, drop_empty_rows, filter_null_key, partition_columns_last,
)
from ledgerloom.operators.change_detection import (
    first_load_copies, insert_only_delta, unseen_versions,
)
from ledgerloom.operators.running import running_totals
from ledgerloom.session import work_folder
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sinks.tables import is_missing, read_or_empty, table_schema, write_csv_folders, write_partitions
from ledgerloom.sources.files import landed_csv_lines
from ledgerloom.sources.landing import ACCOUNT_CSV, BULK_CSV, parse_account_lines, spread_for_cpu
from ledgerloom.sources.tables import read_table

BUSINESS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("country", StringType()),
    StructField("amount", DecimalType(12, 2)),
    StructField("opened_on", DateType()),
    StructField("status", StringType()),
])
AUDIT_FIELDS = [StructField("insert_tst", TimestampType()), StructField("source_system", StringType())]
PARTITION_FIELDS = [StructField("process_id", LongType()), StructField("tenant_name", StringType())]
PARTITIONS = [f.name for f in PARTITION_FIELDS]
RAW_SCHEMA = StructType(BUSINESS_SCHEMA.fields + AUDIT_FIELDS + PARTITION_FIELDS)
HASH_COLUMNS = ["id_hash", "sid_hash", "diff_hash", "record_hash"]
CORE_SCHEMA = StructType(
    BUSINESS_SCHEMA.fields + AUDIT_FIELDS
    + [StructField(h, StringType()) for h in HASH_COLUMNS] + PARTITION_FIELDS)
RAW_COLUMNS = RAW_SCHEMA.names
CORE_COLUMNS = CORE_SCHEMA.names
# Fields of diff_hash in table order: business columns, source system, tenant.
CONTENT_FIELDS = [*C.ACCOUNT_COLUMNS, "source_system", "tenant_name"]
CHANGE_KEY = ["tenant_name", "id_hash", "diff_hash"]
QUARANTINE_SCHEMA = StructType(
    [StructField("file_id", LongType())] + BUSINESS_SCHEMA.fields
    + [StructField("bad_record", StringType())])
PROGRESS_SCHEMA = StructType([
    StructField("process_id", LongType()), StructField("file_id", LongType()),
    StructField("finished_at", TimestampType())])
# Load-spec tables up to this many rows are broadcast to the joins that use them.
SPEC_BROADCAST_MAX = 100_000
LOAD_COLUMNS = ["file_id", "path", "base_name", "process_id", "spec_id", "tenant_name",
                "source_system", "on_bad"]


@dataclass(frozen=True)
class VaultTables:
    """Where one vault keeps its tables (all Parquet, except the CSV quarantine).

    ``version`` names the folders of raw and core, which an erasure writes anew.
    """
    root: str
    version: str = "accounts"

    @property
    def raw(self) -> str:
        return os.path.join(self.root, "raw", self.version)

    @property
    def core(self) -> str:
        return os.path.join(self.root, "core", self.version)

    @property
    def erased(self) -> str:
        return os.path.join(self.root, "_erased", "accounts")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine", "accounts")

    @property
    def progress(self) -> str:
        return os.path.join(self.root, "_progress", "accounts")

    @property
    def refused(self) -> str:
        return os.path.join(self.root, "_refused", "accounts")


@dataclass(frozen=True)
class LandingZone:
    """The three landing-zone inputs of the vault load."""
    landed_files: DataFrame
    file_lines: DataFrame
    load_specs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LandingZone:
        return cls(read_table(spark, folder, "landed_files"),
                   read_table(spark, folder, "file_lines"),
                   read_table(spark, folder, "load_specs"))

    @functools.cached_property
    def specs_broadcastable(self) -> bool:
        """Whether the load-spec table is small enough to broadcast (counted once)."""
        return self.load_specs.count() <= SPEC_BROADCAST_MAX

    def specs(self, *columns: str) -> DataFrame:
        """Spec columns, hinted for broadcast when the table was found small."""
        df = self.load_specs.select(*columns)
        return F.broadcast(df) if self.specs_broadcastable else df


def has_tenant(tenant):
    return tenant.isNotNull() & (F.trim(tenant) != F.lit(""))


def specs_for_hashing(zone: LandingZone) -> DataFrame:
    """The spec columns the hashes need (broadcast once the table is counted small)."""
    return zone.specs("spec_id", "id_fields", "sid_fields")


def check_spec_layout(load_specs: DataFrame) -> None:
    """All specs must name the hash columns and partitions the tables use.

    A key column name that collides with a raw column is refused rather
    than overwriting that column.
    """
    rows = (load_specs.select("id_field_name", "sid_field_name", "partitions")
            .distinct().limit(50).collect())
    for r in rows:
        names = (r["id_field_name"], r["sid_field_name"])
        clash = [n for n in names if n in RAW_COLUMNS]
        if clash:
            raise ValueError(f"key column names collide with raw columns: {clash}")
        if names != ("id_hash", "sid_hash"):
            raise ValueError(f"unsupported hash column names {names}")
        if list(r["partitions"] or []) != PARTITIONS:
            raise ValueError(f"unsupported partitions {r['partitions']}")


def account_loads(zone: LandingZone) -> DataFrame:
    """Account CSV files that can load: they have a spec with a tenant."""
    specs = zone.specs("spec_id", "tenant_name", "source_system", "on_bad").where(
        has_tenant(F.col("tenant_name")))
    files = zone.landed_files.where(F.col("kind") == ACCOUNT_CSV).select(
        "file_id", "path", F.regexp_extract("path", "([^/]*)$", 1).alias("base_name"),
        "process_id", "spec_id")
    return files.join(specs, "spec_id").select(*LOAD_COLUMNS)


def refused_loads(zone: LandingZone) -> DataFrame:
    """Account and bulk files that cannot load: no spec, or a spec without tenant."""
    files = zone.landed_files.where(F.col("kind").isin(ACCOUNT_CSV, BULK_CSV))
    specs = zone.specs("spec_id", "tenant_name").select(
        "spec_id", F.col("tenant_name").alias("_tenant"), F.lit(True).alias("_known"))
    joined = files.join(specs, "spec_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("no_spec"))
              .when(~has_tenant(F.col("_tenant")), F.lit("no_tenant")))
    return (joined.select("file_id", "path", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def parsed_load_lines(zone: LandingZone, loads: DataFrame) -> DataFrame:
    """Parsed lines of the given loads with their load columns."""
    lines = spread_for_cpu(zone.file_lines).join(loads, "file_id").select(
        "file_id", "line_no", C.strip_trailing_cr(F.col("line")).alias("text"),
        *[c for c in LOAD_COLUMNS if c != "file_id"])
    return parse_account_lines(lines, keep=[c for c in LOAD_COLUMNS if c != "file_id"])


def batch_rows(parsed: DataFrame) -> DataFrame:
    """The rows a load appends to raw, before stamping. ``on_bad='copy'``
    (the default) keeps every row that is not entirely empty; ``'reject'``
    keeps only well-formed rows with an id."""
    reject = F.coalesce(F.lower(F.col("on_bad")) == F.lit("reject"), F.lit(False))
    copied = drop_empty_rows(parsed.where(~reject), C.ACCOUNT_COLUMNS)
    accepted = parsed.where(reject & ~F.col("malformed") & F.col("id").isNotNull())
    return copied.unionByName(accepted)


def stamp(batch: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Stamp one load time on every row (the other audit columns come from
    each row's load spec and file)."""
    return add_audit_columns(batch, {"insert_tst": load_time})


def with_hashes(rows: DataFrame, specs: DataFrame) -> DataFrame:
    """Add the four fingerprints to raw rows carrying ``spec_id``."""
    texts = {name: field_text(F.col(name), RAW_SCHEMA[name].dataType)
             for name in [*C.ACCOUNT_COLUMNS, "source_system", "tenant_name"]}
    content = [texts[n] for n in CONTENT_FIELDS]
    hashed = rows.join(specs, "spec_id").select(
        "*",
        fingerprint_by_names(F.col("id_fields"), texts).alias("id_hash"),
        fingerprint_by_names(F.col("sid_fields"), texts).alias("sid_hash"),
        fingerprint(content).alias("diff_hash"),
    )
    return hashed.withColumn(
        "record_hash", fingerprint([*content, F.col("id_hash"), F.col("diff_hash")])
    ).drop("id_fields", "sid_fields")


def account_key() -> Column:
    """A digest that tells an account (tenant and id) without naming it; NULL without an id."""
    return F.sha2(F.concat("tenant_name", F.lit("\x1f"), F.col("id").cast("string")), 256)


def without_erased(rows: DataFrame, tables: VaultTables) -> DataFrame:
    """The rows but for those of erased accounts (see ``plans.erasure``)."""
    spark = rows.sparkSession
    if table_schema(spark, tables.erased) is None:
        return rows
    erased = spark.read.parquet(tables.erased)
    return rows.withColumn("account_key", account_key()).join(erased, "account_key", "left_anti").drop("account_key")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rows without an id, with the original text of malformed lines."""
    return filter_null_key(parsed, "id")


def write_quarantine(parsed: DataFrame, loads: DataFrame, path: str) -> None:
    """Write the id-less rows, one CSV folder for each load, with or without such rows."""
    folder = ["tenant_name", "process_id", "base_name"]
    # The writer reads these few rows twice; the lines are parsed once.
    rows = quarantine_rows(parsed).select(*folder, *QUARANTINE_SCHEMA.names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv_folders(rows, path, folder, loads)
    finally:
        rows.unpersist()


def hashed_raw_rows(zone: LandingZone, load_time: dt.datetime | None = None) -> DataFrame:
    """Every raw row the landing zone produces, with lineage and hashes:
    ``file_id, line_no`` + raw columns + hashes. Loads are independent of
    each other in raw, so this equals the raw table after a full run."""
    loads = account_loads(zone)
    parsed = parsed_load_lines(zone, loads)
    rows = stamp(batch_rows(parsed), load_time or _epoch())
    return with_hashes(rows, specs_for_hashing(zone)).select(
        "file_id", "line_no", *CORE_COLUMNS)


def core_from_raw(hashed: DataFrame) -> DataFrame:
    """The core table a full run in process order leaves, from hashed raw rows."""
    return first_load_copies(hashed.select(*CORE_COLUMNS), CHANGE_KEY, "process_id")


@dataclass
class RunReport:
    """What one run did: how many loads it finished, and the files it
    refused for a missing spec or tenant."""
    n_finished: int
    refused: DataFrame


def run_landing_zone(spark: SparkSession, zone: LandingZone, tables: VaultTables,
                     load_time: dt.datetime | None = None, max_loads: int | None = None,
                     up_to_process_id: int | None = None,
                     on_step: Callable[[str], None] | None = None) -> RunReport:
    """Load every pending account file through raw into core.

    ``max_loads`` bounds how many pending loads (in process order) this run
    takes; ``up_to_process_id`` stops at a given load. ``on_step`` is called
    after each write ("raw", "quarantine", "core", "progress").
    """
    check_spec_layout(zone.load_specs)
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    step = on_step or (lambda name: None)
    done = read_or_empty(spark, tables.progress, PROGRESS_SCHEMA).select("process_id")
    pending = account_loads(zone).join(done, "process_id", "left_anti")
    if up_to_process_id is not None:
        pending = pending.where(F.col("process_id") <= F.lit(up_to_process_id))
    if max_loads is not None:
        pending = pending.orderBy("process_id").limit(max_loads)
    refused = refused_loads(zone)
    # The pending list is one row per file; pin it so every step of this run
    # sees the same loads (the progress log changes at the end of the run).
    pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_pending = pending.count()
        if n_pending:
            _load_pending(spark, zone, tables, pending, load_time, step)
        # Files refused for a missing spec or tenant, as of this run.
        refused.write.mode("overwrite").parquet(tables.refused)
    finally:
        pending.unpersist()
    return RunReport(n_pending, refused)


def _load_pending(spark: SparkSession, zone: LandingZone, tables: VaultTables,
                  pending: DataFrame, load_time: dt.datetime,
                  step: Callable[[str], None]) -> None:
    # One parse feeds the raw write, the quarantine and the core delta. It is a
    # table, so a lost executor does not cause a second parse.
    stored = StoredTable(parsed_load_lines(zone, pending), "parsed-lines")
    parsed = stored.read()
    try:
        raw_batch = without_erased(stamp(batch_rows(parsed), load_time), tables)
        raw_rows = partition_columns_last(raw_batch.select(*RAW_COLUMNS), PARTITIONS)
        write_partitions(raw_rows, tables.raw, PARTITIONS, RAW_SCHEMA, pending)
        step("raw")

        write_quarantine(parsed, pending, tables.quarantine)
        step("quarantine")

        history = read_or_empty(spark, tables.core, CORE_SCHEMA).join(
            pending.select("process_id"), "process_id", "left_anti")
        hashed = with_hashes(raw_batch, specs_for_hashing(zone)).select(*CORE_COLUMNS)
        # Core is read for history while it is written: only the pending loads'
        # partitions are replaced, which the history excludes, and that comes
        # last, after every read is done.
        delta = insert_only_delta(hashed, history, CHANGE_KEY, "process_id")
        write_partitions(delta, tables.core, PARTITIONS, CORE_SCHEMA, pending)
        step("core")
    finally:
        stored.drop()

    finished = pending.select("process_id", "file_id",
                              F.lit(load_time).cast("timestamp").alias("finished_at"))
    finished.write.mode("append").parquet(tables.progress)
    step("progress")


def _epoch() -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def read_raw(spark: SparkSession, tables: VaultTables) -> DataFrame:
    return read_or_empty(spark, tables.raw, RAW_SCHEMA).select(*RAW_COLUMNS)


def read_core(spark: SparkSession, tables: VaultTables) -> DataFrame:
    return read_or_empty(spark, tables.core, CORE_SCHEMA).select(*CORE_COLUMNS)


def read_quarantine(spark: SparkSession, tables: VaultTables) -> DataFrame:
    """The quarantine folders read back with their typed schema."""
    schema = StructType(QUARANTINE_SCHEMA.fields + [
        StructField("tenant_name", StringType()), StructField("process_id", LongType()),
        StructField("base_name", StringType())])
    try:
        return (spark.read.schema(schema).option("header", True).option("escape", '"')
                .option("multiLine", True).csv(tables.quarantine))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def load_counts(spark: SparkSession, zone: LandingZone, tables: VaultTables) -> DataFrame:
    """Per finished load: raw rows after its append, core rows before its
    insert, rows inserted. Counts come from the tables' partitions and the
    running sums are computed range by range, not in one task."""
    loads = account_loads(zone).select("process_id", "file_id", "tenant_name")
    done = read_or_empty(spark, tables.progress, PROGRESS_SCHEMA).select("process_id").distinct()
    raw_n = read_raw(spark, tables).groupBy("process_id").agg(F.count("*").alias("raw_n"))
    core_n = read_core(spark, tables).groupBy("process_id").agg(F.count("*").alias("inserted"))
    per_load = (loads.join(done, "process_id", "left_semi")
                .join(raw_n, "process_id", "left").join(core_n, "process_id", "left")
                .fillna(0, ["raw_n", "inserted"]))
    cum = running_totals(per_load, "process_id", ["raw_n", "inserted"])
    return cum.select(
        "process_id", "file_id", "tenant_name",
        F.col("raw_n_cum").cast("bigint").alias("raw_rows"),
        (F.col("inserted_cum") - F.col("inserted")).cast("bigint").alias("core_rows_before"),
        F.col("inserted").cast("bigint").alias("inserted"),
    )


# ---------------------------------------------------------------- queries

def _fresh_tables(spark: SparkSession, purpose: str) -> VaultTables:
    return VaultTables(work_folder(spark, purpose))


def latest_load(zone: LandingZone) -> tuple[int, int]:
    """(file_id, process_id) of the last load in process order."""
    row = account_loads(zone).orderBy(F.col("process_id").desc()).select(
        "file_id", "process_id").first()
    if row is None:
        raise ValueError("the landing zone has no loadable account file")
    return row["file_id"], row["process_id"]


def ingest_landing_zone_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed account file through raw into core; the final core."""
    tables = _fresh_tables(spark, "vault")
    run_landing_zone(spark, LandingZone.read(spark, folder), tables)
    return read_core(spark, tables)


def ingest_csv_files(spark: SparkSession, csv_folder: str, landed_files: DataFrame, load_specs: DataFrame,
                     tables: VaultTables) -> RunReport:
    """Load a folder of headered account CSV files through raw into core.

    ``landed_files`` has a ``stored_at`` column with each file's address (see
    ``sources.files.landed_csv_lines``). Files that are finished are not loaded again.
    """
    lines = landed_csv_lines(spark, csv_folder, landed_files)
    return run_landing_zone(spark, LandingZone(landed_files, lines, load_specs), tables)


def load_raw_query(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Raw-load one account file (default: the latest load) and return its batch."""
    zone = LandingZone.read(spark, folder)
    if file_id is None:
        file_id, _ = latest_load(zone)
    pid = account_loads(zone).where(F.col("file_id") == F.lit(file_id)).select(
        "process_id").first()["process_id"]
    tables = _fresh_tables(spark, "vault-raw")
    run_landing_zone(spark, _only_file(zone, file_id), tables)
    return read_raw(spark, tables).where(F.col("process_id") == F.lit(pid))


def load_core_query(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Core rows inserted by one load (default: the latest), after all earlier loads."""
    zone = LandingZone.read(spark, folder)
    if file_id is None:
        file_id, pid = latest_load(zone)
    else:
        pid = account_loads(zone).where(F.col("file_id") == F.lit(file_id)).select(
            "process_id").first()["process_id"]
    tables = _fresh_tables(spark, "vault-core")
    run_landing_zone(spark, zone, tables, up_to_process_id=pid)
    # Raw rows, core rows before the insert and inserted rows, kept beside the tables.
    load_counts(spark, zone, tables).write.parquet(os.path.join(tables.root, "load_counts"))
    return read_core(spark, tables).where(F.col("process_id") == F.lit(pid))


def _only_file(zone: LandingZone, file_id: int) -> LandingZone:
    return LandingZone(zone.landed_files.where(F.col("file_id") == F.lit(file_id)),
                       zone.file_lines, zone.load_specs)


def unseen_versions_query(spark: SparkSession, folder: str,
                          file_id: int | None = None) -> DataFrame:
    """Rows of one load (default: the latest) whose tenant, entity and content
    combination no earlier load had."""
    zone = LandingZone.read(spark, folder)
    if file_id is None:
        file_id, pid = latest_load(zone)
    else:
        pid = account_loads(zone).where(F.col("file_id") == F.lit(file_id)).select(
            "process_id").first()["process_id"]
    hashed = hashed_raw_rows(zone)
    batch = hashed.where(F.col("file_id") == F.lit(file_id))
    history = hashed.where(F.col("process_id") < F.lit(pid))
    return unseen_versions(batch, history, CHANGE_KEY).select(
        "line_no", "id", "id_hash", "diff_hash", "tenant_name")


def quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every loadable file's id-less rows; the rows written."""
    zone = LandingZone.read(spark, folder)
    loads = account_loads(zone)
    tables = _fresh_tables(spark, "quarantine")
    parsed = parsed_load_lines(zone, loads)
    write_quarantine(parsed, loads, tables.quarantine)
    return quarantine_rows(parsed).select(*QUARANTINE_SCHEMA.names)


def load_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the landing zone and report per-load counts."""
    zone = LandingZone.read(spark, folder)
    tables = _fresh_tables(spark, "vault-counts")
    run_landing_zone(spark, zone, tables)
    return load_counts(spark, zone, tables)


def run_stopped_after(spark: SparkSession, zone: LandingZone, tables: VaultTables,
                      seconds: float, **kwargs) -> bool:
    """Start a landing-zone run and cancel its Spark jobs after ``seconds``,
    as if the run were killed mid-write. Returns True when it was cut."""
    sc = spark.sparkContext
    group = f"vault-stop-{uuid.uuid4().hex[:8]}"
    sc.setJobGroup(group, "landing-zone run stopped on purpose", interruptOnCancel=True)
    finished = threading.Event()

    def cancel_from_then_on():
        # Cancel whatever job of the run is active, until the run ends.
        if not finished.wait(seconds):
            while not finished.wait(0.1):
                sc.cancelJobGroup(group)

    killer = threading.Thread(target=cancel_from_then_on, daemon=True)
    killer.start()
    try:
        run_landing_zone(spark, zone, tables, **kwargs)
        return False
    except Exception as error:
        if "cancel" not in str(error).lower():
            raise
        return True
    finally:
        finished.set()
        killer.join()
        sc.setLocalProperty("spark.jobGroup.id", None)


def resume_after_stop_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery drill: stop the landing-zone load at several points -- between
    loads, right after the raw or core write, and in the middle of running
    jobs -- restart it each time, and return the final core table."""
    zone = LandingZone.read(spark, folder)
    tables = _fresh_tables(spark, "vault-resume")

    class Stop(Exception):
        pass

    def stop_after(name):
        def hook(step):
            if step == name:
                raise Stop(step)
        return hook

    run_landing_zone(spark, zone, tables, max_loads=3)
    for point in ("raw", "quarantine", "core"):
        try:
            run_landing_zone(spark, zone, tables, max_loads=3, on_step=stop_after(point))
        except Stop:
            pass
    for seconds in (0.5, 2.0, 4.0):
        run_stopped_after(spark, zone, tables, seconds, max_loads=5)
    run_landing_zone(spark, zone, tables)
    run_landing_zone(spark, zone, tables)
    return read_core(spark, tables)


def id_hash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Entity key hash of every raw row over its spec's id fields, sorted by name."""
    return hashed_raw_rows(LandingZone.read(spark, folder)).select(
        "file_id", "line_no", "id", "id_hash")


def sid_hash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Second key hash of every raw row over its spec's sid fields, sorted by name."""
    return hashed_raw_rows(LandingZone.read(spark, folder)).select(
        "file_id", "line_no", "sid_hash")


def diff_hash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Content hash of every raw row: business fields, source system, tenant."""
    return hashed_raw_rows(LandingZone.read(spark, folder)).select(
        "file_id", "line_no", "diff_hash")


def record_hash_query(spark: SparkSession, folder: str) -> DataFrame:
    """Record hash of every raw row: diff_hash's fields, id_hash, diff_hash."""
    return hashed_raw_rows(LandingZone.read(spark, folder)).select(
        "file_id", "line_no", "record_hash")

