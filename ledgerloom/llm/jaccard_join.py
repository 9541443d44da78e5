"""Documents whose word n-gram sets overlap: an exact Jaccard self-join.

The join is a sparse product of the document by n-gram incidence matrix with
itself, taken in blocks. Two sets of at most ``u`` n-grams with similarity ``t``
differ in at most ``2u(1-t)/(1+t)`` n-grams. Columns are therefore cut into one
group more than that, by n-gram hash: such a pair agrees on a whole group, and
with many groups on about a third of them. Only rows that share that many groups
with others are multiplied, so a passage found in many documents does not make
them candidates. Rows that may be linked form candidate clusters; each cluster's
block product accumulates overlap counts, and pairs below the bound that follows
from their sizes are discarded.

Equal sets are multiplied once. Links are returned as components.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected
from ledgerloom.llm.words import NOT_SPACE, mixed, slices, split_words
from ledgerloom.operators.broadcast import broadcast_checked
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table

#: Sets that one side of a task's product has at most.
TASK_ROWS = 4_000
BLOCK_ROWS = 1000
BLOCK_COLUMNS = 4096
#: A column with more pairs of rows than this is multiplied as part of a dense matrix.
DENSE_PAIRS = 10_000
PAIRS_AT_ONCE = 2_000_000
LEVEL_GROWTH = 1.5
#: The last bits of a group key hold its size level.
LEVEL_BITS = 6
#: Every pass removes rows that share too little with the rows the pass before left.
PASSES = 3
#: Tables of ids up to this many rows (some 5 MB) are broadcast, larger ones shuffled. They grow with the
#: documents, and Spark's driver holds a broadcast table several times over while it builds it.
BROADCAST_ROWS = 100_000
#: Sets cut into few groups are cut twice, in case the group they agree on is empty.
FEW_GROUPS = 8
#: Levels that end by this size have so few groups that their sets are cut four times.
SMALL_SETS = 28


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's set of n-grams as sorted keys; a shorter text is one n-gram."""
    found = split_words(texts, NOT_SPACE, lower=True)
    keys = found.keys()
    grams, at = found.window_keys(keys, words)
    cuts = np.searchsorted(at, found.first)
    for i, count in enumerate(found.counts()):
        if count >= words:
            yield np.unique(grams[cuts[i] : cuts[i + 1]])
        elif count:
            whole = keys[found.first[i] : found.first[i + 1]]
            yield mixed(np.array([hash((int(count), *whole.tolist())) & (2**64 - 1)], np.uint64))
        else:
            yield keys[:0]


def _upper_sizes() -> list[int]:
    """The set size at which each level ends."""
    sizes = [2]
    while len(sizes) < 1 << LEVEL_BITS:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * LEVEL_GROWTH)))
    return sizes


UPPER_SIZES = _upper_sizes()


def _groups(level: int, percent: int) -> int:
    """Column groups of a level: one more than the n-grams in which linked sets may differ."""
    return 2 * (UPPER_SIZES[level] - 1) * (100 - percent) // (100 + percent) + 1


def _levels(size: int, percent: int) -> list[int]:
    """The size levels a set takes part in: its own, and the next if it may have partners there."""
    level = bisect.bisect_right(UPPER_SIZES, size)
    return [level, level + 1] if 100 * size >= percent * UPPER_SIZES[level] else [level]


def _least_shared(groups: int) -> int:
    """Groups that two linked sets agree on, but for a chance of about 1e-9.

    At most ``groups - 1`` n-grams differ. Thrown into the groups, they leave a
    share of 1/e untouched, with a standard deviation of 0.31 times the root of
    ``groups``; six of those are allowed for, and a tenth for groups without n-grams.
    """
    return max(1, math.floor(0.9 * groups / math.e - 6 * 0.32 * math.sqrt(groups)))


def _group_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """A key for each column group of the set: its level, place and n-grams."""
    out = []
    for level in _levels(len(grams), percent):
        groups = _groups(level, percent)
        if groups == 1:
            continue  # only equal sets are within the bound, and those are joined already
        for family in range(4 if UPPER_SIZES[level] <= SMALL_SETS else 2 if groups <= FEW_GROUPS else 1):
            ordered = np.sort(mixed(grams + np.uint64(family))) if family else grams
            place = ((ordered >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(place, prepend=np.uint64(groups)))
            total = np.add.reduceat(mixed(ordered), first)
            label = mixed(place[first] + np.uint64(family << 32))
            out.append(mixed(total ^ label) << np.uint64(LEVEL_BITS) | np.uint64(level))
    return np.concatenate(out) if out else grams[:0]


def _fingerprints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, and its group keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sizes, high, low, keys = [], [], [], []
                for grams in _sets(batch.column("text"), words):
                    sizes.append(len(grams))
                    high.append(np.add.reduce(mixed(grams)).astype(np.uint64).view(np.int64))
                    low.append(np.add.reduce(mixed(~grams)).astype(np.uint64).view(np.int64))
                    keys.append(_group_keys(grams, percent).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                     pa.array(low, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "high", "low", "keys"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, high bigint, low bigint, keys array<bigint>")


def _candidates(spark: SparkSession, keys: DataFrame, percent: int) -> DataFrame:
    """The group keys (``doc_id``, ``key``) of rows that share enough of them to be linked with another row."""
    level = F.col("key").bitwiseAND((1 << LEVEL_BITS) - 1).cast("int")
    least = F.lit([_least_shared(_groups(i, percent)) for i in range(1 << LEVEL_BITS)])
    for _ in range(PASSES):
        folder = work_folder(spark, "shared-groups")
        keys.withColumn("rows", F.count("*").over(Window.partitionBy("key"))).where("rows > 1") \
            .withColumn("level", level) \
            .withColumn("shared", F.count("*").over(Window.partitionBy("doc_id", "level"))) \
            .where(F.col("shared") >= F.get(least, F.col("level"))).select("doc_id", "key").write.parquet(folder)
        keys = spark.read.parquet(folder)
    return keys


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of two blocks of sets: the product of their incidence matrices.

    Columns with few rows add up pair by pair, the others as dense matrices, a
    group of columns at a time. Columns found in one row only are left out.
    """
    every = [*left, *right]
    grams = np.concatenate(every)
    rows = np.repeat(np.arange(len(every)), [len(x) for x in every])
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    rows, column = rows[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    n, size = len(left), int(column[-1]) + 1 if len(column) else 0
    in_left = np.bincount(column[rows < n], minlength=size)
    in_right = np.bincount(column[rows >= n], minlength=size)
    dense = in_left * in_right > DENSE_PAIRS
    counts = np.zeros(n * len(right), np.int64)

    # Rows come in order within a column, so those of the right block follow those of the left.
    entry = np.flatnonzero((rows < n) & ~dense[column])
    partners = in_right[column[entry]]
    first = (np.cumsum(in_left + in_right) - in_right)[column[entry]]
    done = np.concatenate([[0], np.cumsum(partners)])
    at = 0
    while at < len(entry):
        to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
        own = partners[at:to]
        other = np.repeat(first[at:to] - done[at:to], own) + np.arange(done[at], done[to])
        counts += np.bincount(np.repeat(rows[entry[at:to]], own) * len(right) + rows[other] - n, minlength=len(counts))
        at = to

    counts = counts.reshape(n, len(right))
    heavy = dense[column]
    rows, column = rows[heavy], (np.cumsum(dense) - 1)[column[heavy]]
    for at in range(0, int(dense.sum()), BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [at, at + BLOCK_COLUMNS])
        incidence = np.zeros((len(every), BLOCK_COLUMNS), np.float32)
        incidence[rows[a:b], column[a:b] - at] = 1
        counts += (incidence[:n] @ incidence[n:].T).astype(np.int64)
    return counts


def _block_links(ids: list[int], sets: list[np.ndarray], side: list[int], percent: int) -> list[tuple[int, int]]:
    """Links between rows of side 0 and 1 (or among side 0, if there is no other), as a forest."""
    first = [i for i, s in enumerate(side) if s == 0]
    second = [i for i, s in enumerate(side) if s == 1] or first
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    sizes = np.array([len(x) for x in sets])
    for i in range(0, len(first), BLOCK_ROWS):
        for j in range(i if second is first else 0, len(second), BLOCK_ROWS):
            rows, columns = first[i : i + BLOCK_ROWS], second[j : j + BLOCK_ROWS]
            overlap = _overlaps([sets[k] for k in rows], [sets[k] for k in columns])
            union = sizes[rows][:, None] + sizes[columns][None, :] - overlap
            for a, b in zip(*np.nonzero(100 * overlap >= percent * union), strict=True):
                x, y = root(rows[a]), root(columns[b])
                if x != y:
                    parent[x] = y
                    links.append((ids[rows[a]], ids[columns[b]]))
    return links


def _multiply(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found in each block product; ``rows`` has product, side, doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members() -> Iterator[tuple[tuple[int, int, int], int, int, np.ndarray]]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    product = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
                    yield from zip(product, batch.column("side").to_pylist(), batch.column("doc_id").to_pylist(),
                                   _sets(batch.column("text"), words), strict=True)

        for _, group in itertools.groupby(members(), key=lambda row: row[0]):
            _, side, ids, sets = map(list, zip(*group, strict=True))
            links = _block_links(ids, sets, side, percent)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*links, strict=True)], names=["a", "b"])

    product = ("cluster", "block_a", "block_b")
    return rows.repartition(*product).sortWithinPartitions(*product) \
        .select(*product, "side", "doc_id", "text").mapInArrow(run, "a bigint, b bigint")


def jaccard_components(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked if ``100 * overlap >= percent * union`` for their sets
    of ``words``-word n-grams (A-Z lower-cased); a component is named by its
    smallest id. A text of fewer words is one n-gram. Null and empty texts have
    an empty set and are linked with nothing, nor is a row without an id. Other
    columns are not read.
    """
    folder = work_folder(spark, "ngram-sets")
    _fingerprints(docs, words, percent).write.parquet(folder)
    sets = spark.read.parquet(folder)
    same = ("n_shingles", "high", "low")
    classes = work_folder(spark, "ngram-classes")
    sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same) \
        .agg(F.min("doc_id").alias("doc_id")).write.parquet(classes)
    classes = spark.read.parquet(classes)

    first = classes.withColumnRenamed("doc_id", "first")
    copies = sets.select("doc_id", *same).join(first, [*same]).where("doc_id != first").select("doc_id")
    keys = sets.where("size(keys) > 0 and doc_id is not null").select("doc_id", "keys") \
        .join(broadcast_checked(copies, BROADCAST_ROWS), "doc_id", "left_anti") \
        .select("doc_id", F.explode("keys").alias("key"))
    hub = F.min("doc_id").over(Window.partitionBy("key"))
    near = _candidates(spark, keys, percent).select(F.col("doc_id").alias("a"), hub.alias("b")).where("a != b").distinct()
    clusters = connected(spark, near)

    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    placed = members.join(members.groupBy("root").agg(F.count("*").alias("size")), "root").select(
        F.col("node").alias("doc_id"), F.col("root").alias("cluster"),
        F.ceil(F.col("size") / TASK_ROWS).cast("int").alias("blocks")) \
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    products = placed.select("doc_id", "cluster", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("block", other).alias("block_a"), F.greatest("block", other).alias("block_b"),
            (F.col("block") > other).cast("int").alias("side")))).alias("p")).select("doc_id", "cluster", "p.*")
    # While few documents are candidates, the others' texts need not be shuffled.
    texts = docs.select(F.col("doc_id").cast("bigint"), "text") \
        .join(broadcast_checked(products, BROADCAST_ROWS), "doc_id")
    roots = connected(spark, _multiply(texts, words, percent))

    named = classes.join(roots, classes["doc_id"] == roots["node"], "left").select(
        *same, F.coalesce("root", "doc_id").alias("component_id"))
    return sets.select("doc_id", *same).join(named, [*same], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))


def shingle_components_query(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets have a similarity of 0.9 or more."""
    return jaccard_components(spark, read_table(spark, folder, "documents"), words=3, percent=90)


def one_of_each_component(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: of each component, the smallest id stays."""
    copies = jaccard_components(spark, docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
