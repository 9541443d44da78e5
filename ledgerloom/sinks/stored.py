"""Intermediate results kept as tables for the length of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import work_folder


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


class StoredTable:
    """A frame written once to shared storage, so that a lost executor costs no earlier work."""

    def __init__(self, frame: DataFrame, purpose: str, *partition_by: str):
        self._spark: SparkSession = frame.sparkSession
        self._folder = work_folder(self._spark, purpose)
        self._schema = frame.schema
        frame.write.partitionBy(*partition_by).parquet(self._folder)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def drop(self) -> None:
        """Remove the folder this object made, once nothing reads it any more."""
        files, place = file_system(self._spark, self._folder)
        files.delete(place, True)
