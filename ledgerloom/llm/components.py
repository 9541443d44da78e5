"""Connected components of a graph that Spark keeps in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import work_folder


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``root``.

    ``links`` has bigint columns ``a`` and ``b``. Each round joins every node to
    the smallest neighbour of its neighbourhood and replaces links by links
    between those, so long chains shrink by a constant factor a round. Every
    round is a written table: a lost executor costs one round at most.
    """

    def stored(frame: DataFrame) -> DataFrame:
        folder = work_folder(spark, "components")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours move to a node's smallest neighbour, then smaller ones do.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("m"))
        large = edges.select(F.col("b").alias("node"), F.col("a").alias("other")).join(least, "node") \
            .select(F.col("other").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")) \
            .select("e.*").where("a != b").distinct()
        small = stored(small)
        changed = small.exceptAll(edges).limit(1).count() or edges.exceptAll(small).limit(1).count()
        edges = small
        if not changed:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
