"""Writers for Parquet tables kept at a path, and for CSV folders.

Later loads go through dynamic partition overwrite: a load writes only its own
partitions (each load has its own ``process_id``), so writing the same load
again -- after a failure part-way, say -- replaces that load's partitions
instead of duplicating them.

A table of many small loads costs time by its folders, not by its bytes. Folders are
therefore dealt to all tasks however little they hold, and loads that the table does not
have yet are appended, which moves whole folders into place instead of replacing each.
A local file system gets no checksum file beside each file, and folders are listed by a few
tasks instead of one task each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sinks.stored import file_system

#: The partition column that tells loads apart.
LOAD = "process_id"
_MERGE_TASKS = "spark.sql.adaptive.coalescePartitions.enabled"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: Writer options for many small files. On a local file system every file created may start a process that sets its
#: permissions, so checksum files double that cost. Other file systems are not affected.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is no such path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_schema(spark: SparkSession, path: str, kind: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when there is none yet."""
    try:
        return spark.read.format(kind).load(path).schema
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def align_to_table(df: DataFrame, schema: StructType | None,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Order ``df``'s columns as the table's; names and types must match.

    Partition columns are matched by name only: their type on read is
    inferred from folder names, not stored.
    """
    if schema is None:
        return df
    want = {f.name: f.dataType for f in schema.fields}
    have = {f.name: f.dataType for f in df.schema.fields}
    if set(want) != set(have):
        raise ValueError(
            f"columns differ from the table: missing {sorted(set(want) - set(have))}, "
            f"extra {sorted(set(have) - set(want))}")
    wrong = [n for n in want if want[n] != have[n] and n not in partition_by]
    if wrong:
        raise ValueError(f"column types differ from the table: {wrong}")
    return df.select(*schema.names)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def folders_spread(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, adaptive execution splits large shuffle partitions but doesn't merge small ones."""
    return _setting(spark, _MERGE_TASKS, "false")


def folders_listed_together(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a few tasks for each core list the folders of a table, instead of one task for each folder."""
    return _setting(spark, _LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def _adding(df: DataFrame, path: str, partition_by: Sequence[str], replacing: bool) -> DataFrameWriter:
    """Writer of one folder for each partition in ``df``, with AQE splitting one that holds a large share of the rows."""
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).options(**SMALL_FILES)
    if replacing:
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.mode("append")


def _load_folder() -> Column:
    """The value of a load's id in the name of its folder."""
    return F.coalesce(F.col(LOAD).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))


def _with_modes(df: DataFrame, path: str, partition_by: Sequence[str],
                loads: DataFrame | None) -> Callable[[DataFrame], list[tuple[DataFrame, bool]]]:
    """How to write rows to ``path`` as it is now: parts of them, and whether each has folders to replace.

    ``loads`` lists the loads that the rows may belong to. Without it, any folder may have to be replaced. What a
    write that stopped halfway left counts as well. New loads come first: they remove nothing that is still read.
    """
    spark = df.sparkSession
    files, place = file_system(spark, path)
    if not files.exists(place):
        return lambda rows: [(rows, False)]
    if loads is None or LOAD not in partition_by:
        return lambda rows: [(rows, True)]
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    found = files.listStatus(place)
    for _ in range(list(partition_by).index(LOAD)):
        found = files.listStatus(paths(found))
    stored = {folder.getPath().getName().removeprefix(f"{LOAD}=") for folder in found}
    again = [row[0] for row in loads.select(_load_folder()).distinct().collect() if row[0] in stored]
    if not again:
        return lambda rows: [(rows, False)]
    if loads.where(~_load_folder().isin(again)).isEmpty():
        return lambda rows: [(rows, True)]
    return lambda rows: [(rows.where(~_load_folder().isin(again)), False), (rows.where(_load_folder().isin(again)), True)]


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     schema: StructType | None = None, loads: DataFrame | None = None) -> None:
    """Add (or replace) exactly the partitions present in ``df``.

    With ``schema`` (the table's declared schema) columns are aligned to it
    without reading the table; otherwise the table's schema is read. ``loads``
    has the ``process_id`` of every load in ``df``; with it, only loads that the
    table has already are replaced, which is faster.
    """
    target = schema if schema is not None else table_schema(df.sparkSession, path)
    aligned = align_to_table(df, target, partition_by)
    for rows, replacing in _with_modes(df, path, partition_by, loads)(aligned):
        with folders_spread(df.sparkSession):
            _adding(rows, path, partition_by, replacing).parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Plain append, columns aligned by name."""
    aligned = align_to_table(df, table_schema(df.sparkSession, path), partition_by)
    writer = aligned.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` read with a known schema; empty when absent."""
    try:
        with folders_listed_together(spark):
            return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def write_csv_folders(df: DataFrame, path: str, partition_by: Sequence[str],
                      folders: DataFrame) -> None:
    """Headered CSV, one folder for each row of ``folders``, replacing those folders.

    ``folders`` has the partition columns; a folder without rows in ``df``
    gets a file with the header alone, which also replaces an earlier run's rows.
    """
    parts = _with_modes(df, path, partition_by, folders)
    for rows, replacing in parts(df):
        with folders_spread(df.sparkSession):
            _adding(rows, path, partition_by, replacing).option("header", True).option("escape", '"').csv(path)
    header = ",".join(name for name in df.columns if name not in partition_by)
    empty = folders.select(*partition_by).subtract(df.select(*partition_by))
    for rows, replacing in parts(empty.select(F.lit(header).alias("value"), *partition_by)):
        with folders_spread(df.sparkSession):
            _adding(rows, path, partition_by, replacing).text(path)
