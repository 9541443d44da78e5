"""Short codes for vectors: a small codebook for each part of a vector.

Vectors are cut into equal parts. Lloyd rounds assign every part to the nearest
entry of its position's codebook and move the entries to the mean of their parts.
All numbers are integers, so results don't depend on how rows are dealt to tasks.

A part keeps the exact distance to its entry from one round to the next. If that
entry stayed where it was, only entries that moved can be nearer (or equally near
with a lower index), and only those are compared; other parts compare all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.broadcast import broadcast_checked
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components up to this size keep all squared distances within 64 bits.
MAX_COMPONENT = 1 << 26
ROWS_AT_ONCE = 4096

_STATE = "vec_id bigint, label string, components array<int>, code binary, distances array<bigint>, sums array<bigint>"


@dataclass
class Codebooks:
    """``entries[part, entry]`` is an integer vector; ``moved`` tells which entries the last round changed."""

    entries: np.ndarray
    moved: np.ndarray

    def sha256(self) -> str:
        """Digest of all components in order, in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``parts`` to every entry."""
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def assign(parts: np.ndarray, books: Codebooks, code: np.ndarray | None = None,
           distance: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and its distance for parts ``[row, part, component]``; ties go to the lower index.

    ``code`` and ``distance`` are the last round's; without them all entries are compared.
    """
    first = code is None
    code = np.zeros(parts.shape[:2], np.int64) if first else code.astype(np.int64)
    distance = np.zeros(parts.shape[:2], np.int64) if first else distance.copy()
    for part, entries in enumerate(books.entries):
        moved = books.moved[part]
        again = np.ones(len(parts), bool) if first else moved[code[:, part]]
        rows = np.flatnonzero(again)
        if len(rows):
            every = _distances(parts[rows, part], entries)
            code[rows, part] = every.argmin(axis=1)
            distance[rows, part] = every.min(axis=1)
        rows, active = np.flatnonzero(~again), np.flatnonzero(moved)
        if len(rows) and len(active):
            some = _distances(parts[rows, part], entries[active])
            index, least = active[some.argmin(axis=1)], some.min(axis=1)
            held, own = distance[rows, part], code[rows, part]
            better = (least < held) | (least == held) & (index < own)
            code[rows[better], part] = index[better]
            distance[rows[better], part] = least[better]
    return code, distance


def _flat(column: pa.ListArray, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def _round(state: DataFrame, books: Codebooks) -> DataFrame:
    """Assign all parts. Each task ends with a row that has only ``sums``: count and components by part and entry."""
    parts, entries, size = books.entries.shape
    names = state.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, 1 + size), np.int64)
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                values = _flat(batch.column("components"), np.int64).reshape(-1, parts, size)
                code = distance = None
                if not batch.column("code").null_count:
                    code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                    distance = _flat(batch.column("distances"), np.int64).reshape(-1, parts)
                code, distance = assign(values, books, code, distance)
                for part in range(parts):
                    np.add.at(total[part, :, 0], code[:, part], 1)
                    np.add.at(total[part, :, 1:], code[:, part], values[:, part])
                ends = np.arange(0, (len(batch) + 1) * parts, parts, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in ("vec_id", "label", "components")),
                     pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary()),
                     pa.ListArray.from_arrays(ends, pa.array(distance.ravel())),
                     pa.nulls(len(batch), pa.list_(pa.int64()))], names=names)
        if total[0, :, 0].any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.nulls(1, pa.list_(pa.int32())),
                 pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(pa.int64())),
                 pa.array([total.ravel().tolist()], pa.list_(pa.int64()))], names=names)

    return state.where("sums is null").mapInArrow(run, _STATE)


def _moved_to_means(state: DataFrame, books: Codebooks) -> Codebooks:
    """Entries at the floored mean of their parts; unused ones stay. Only the tasks' sums are read."""
    parts, entries, size = books.entries.shape
    rows = state.where("sums is not null").select(F.posexplode("sums").alias("at", "value")) \
        .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
    total = np.zeros(parts * entries * (1 + size), object)
    for row in rows:
        total[row["at"]] = int(row["total"])
    total = total.reshape(parts, entries, 1 + size)
    new = books.entries.copy()
    for part, entry in zip(*np.nonzero(total[:, :, 0]), strict=True):
        count, *sums = total[part, entry]
        new[part, entry] = [value // count for value in sums]
    return Codebooks(new, (new != books.entries).any(axis=2))


def _usable(vector: Column) -> Column:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    return vector.isNotNull() & F.forall(vector, finite)


def _scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; one that is too large for exact distances stops the job."""
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(value) <= MAX_COMPONENT, value.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("vector component too large for exact distances: "), x.cast("string"))))

    return F.transform(vector, whole)


def encode_vectors(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                   scale: int = SCALE) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to all vectors and encode them.

    Returns one row per vector (``vec_id``, ``label`` as text, ``code``, one byte a part,
    and ``distances``, the squared distance of each part to its entry) and the codebooks.

    Codebooks start as the parts of the vectors with the smallest ids. Of rows that
    share an id, the smallest vector counts there; rows without an id are encoded, but
    never start an entry. Vectors that are null, have a null, NaN or infinite component,
    or another length than the first vector have no code and are left out. With fewer
    vectors than ``entries``, codebooks are that short; without any, the result is empty.
    """
    usable = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(label).cast("string").alias("label"),
                            F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    ids = [row[0] for row in usable.where("vec_id is not null and size(vector) > 0").select("vec_id").distinct()
           .orderBy("vec_id").limit(entries).collect()]
    seeds = usable.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")) \
        .select(_scaled(F.col("vector"), scale)).orderBy("vec_id").collect() if ids else []
    if not seeds:
        empty = spark.createDataFrame([], _STATE).drop("components", "sums")
        return empty, Codebooks(np.zeros((parts, 0, 0), np.int64), np.zeros((parts, 0), bool))
    length = len(seeds[0][0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = np.array([row[0] for row in seeds if len(row[0]) == length], np.int64)
    start = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], bool))

    state = usable.where(F.size("vector") == length).select(
        "vec_id", "label", _scaled(F.col("vector"), scale).alias("components"),
        F.lit(None).cast("binary").alias("code"), F.lit(None).cast("array<bigint>").alias("distances"),
        F.lit(None).cast("array<bigint>").alias("sums"))
    before = None
    for _ in range(rounds):
        stored = StoredTable(_round(state, books), "vector-codes")
        state = stored.read()
        books = _moved_to_means(state, books)
        if before:
            before.drop()
        before = stored
    final = StoredTable(_round(state, books), "vector-codes")
    if before:
        before.drop()
    return final.read().where("sums is null").select("vec_id", "label", "code", "distances"), books


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, with the error of all vectors of its label."""
    codes, books = encode_vectors(spark, read_table(spark, folder, "embeddings"))
    rows = codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"),
                        F.aggregate("distances", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("error"))
    labels = broadcast_checked(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return rows.join(labels, rows["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
