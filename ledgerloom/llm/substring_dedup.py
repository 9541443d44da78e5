"""Removing passages that an earlier document already has.

Every window of ``words`` words that also starts in a document with a smaller id
is repeated, and the words it covers go. Windows travel as packed arrays dealt
out by key, one for each key and run of documents, so a window that half the
corpus shares costs one entry a run. What a bucket finds goes back packed as
well, one row for each group of texts that it concerns.

Repeats are then measured level by level: only windows repeated at one length
are extended, to twice that length, by joining two neighbours that follow each
other in the same earlier document too; this ends when no window survives.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.words import NOT_SPACE, Words, slices, split_words
from ledgerloom.sources.tables import read_table

WINDOW_WORDS = 13
RUN_WINDOWS = 1_000_000
#: Text whose windows meet in one task.
BUCKET_BYTES = 12 << 20
#: Text that is trimmed together with what was found for it.
GROUP_BYTES = 2 << 20
KEY_BYTES = 7

#: Repeated windows of a group of texts: ``counts`` windows for each of ``docs``, with their first earlier copy.
REPEATS = pa.schema([
    ("part", pa.int32()), ("docs", pa.list_(pa.int64())), ("versions", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())), ("sources", pa.list_(pa.int64())),
    ("places", pa.list_(pa.int32()))])
#: The same where ``part`` is -1 less the group, or windows yet to be compared, where it is a bucket.
PACKED = pa.schema([*REPEATS, ("keys", pa.binary()), ("owners", pa.binary())])

TRIMMED = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
    ("longest_repeat", pa.int64()), ("kept_text", pa.string())])


def _grouped(doc: np.ndarray, version: np.ndarray, start: np.ndarray, source: np.ndarray, place: np.ndarray,
             groups: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Repeated windows as one row for each group of texts: the groups, and the columns after ``part``."""
    group = np.mod(doc ^ version, groups)
    order = np.lexsort((start, version, doc, group))
    group, doc, version = group[order], doc[order], version[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
    first = np.flatnonzero(fresh)
    ends = np.append(first, len(doc))
    texts = np.append(np.flatnonzero(np.diff(group[first], prepend=-1)), len(first))
    by_text, by_window = pa.array(texts, pa.int32()), pa.array(ends[texts], pa.int32())
    return group[first][texts[:-1]], [
        *(pa.ListArray.from_arrays(by_text, pa.array(values, kind)) for values, kind in (
            (doc[first], pa.int64()), (version[first], pa.int64()), (np.diff(ends), pa.int32()))),
        *(pa.ListArray.from_arrays(by_window, pa.array(values[order], kind)) for values, kind in (
            (start, pa.int32()), (source, pa.int64()), (place, pa.int32())))]


def _packed(docs: np.ndarray, versions: np.ndarray, keys: np.ndarray, owner: np.ndarray, start: np.ndarray,
            buckets: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The windows of a run of documents: repeats within the run, and the first of each key by bucket."""
    order = np.argsort(keys, kind="stable")  # documents come by id, so the first of a key has the smallest
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    leader = order[fresh][np.cumsum(fresh) - 1]
    again = docs[owner[order]] > docs[owner[leader]]
    own, source = order[again], leader[again]
    if len(own):
        group, columns = _grouped(docs[owner[own]], versions[owner[own]], start[own], docs[owner[source]],
                                  start[source], groups)
        unused = pa.nulls(len(group), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(-1 - group, pa.int32()), *columns, unused, unused], schema=PACKED)
    sent = np.sort(order[fresh])
    bucket = ((keys[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    sent, bucket = sent[by_bucket], bucket[by_bucket]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    rows = []
    for a, b in zip(edges, edges[1:], strict=False):
        part = sent[a:b]
        used, owners = np.unique(owner[part], return_inverse=True)
        rows.append({
            "part": int(bucket[a]), "docs": docs[used], "versions": versions[used],
            "keys": np.ascontiguousarray(keys[part].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T).tobytes(),
            # Number and place of the document's window, byte by byte: most bytes repeat and compress.
            "owners": np.ascontiguousarray(
                np.stack([owners, start[part]], 1).astype("<u4").view(np.uint8).reshape(-1, 8).T).tobytes()})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, PACKED)


def _windows(docs: DataFrame, words: int, buckets: int, groups: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = n = 0

        def flush() -> Iterator[pa.RecordBatch]:
            parts = [np.concatenate(column) for column in zip(*held, strict=True)]
            yield from _packed(*_by_id(*parts), buckets, groups)

        for whole in batches:
            for batch in slices(whole, "text"):
                texts = split_words(batch.column("text"), NOT_SPACE)
                keys, at = texts.window_keys(texts.keys(), words)
                owner = np.searchsorted(texts.first, at, "right") - 1
                held.append((batch.column("doc_id").to_numpy(), batch.column("version").to_numpy(),
                             keys, owner + n, at - texts.first[owner]))
                size, n = size + len(keys), n + len(batch)
                if size >= RUN_WINDOWS:
                    yield from flush()
                    held.clear()
                    size = n = 0
        if size:
            yield from flush()

    return docs.mapInArrow(run, from_arrow_schema(PACKED))


def _by_id(docs: np.ndarray, versions: np.ndarray, keys: np.ndarray, owner: np.ndarray,
           start: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same windows with documents in order of id."""
    if (np.diff(docs) >= 0).all():
        return docs, versions, keys, owner, start
    order = np.argsort(docs, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    by_doc = np.argsort(place[owner], kind="stable")
    return docs[order], versions[order], keys[by_doc], place[owner][by_doc], start[by_doc]


def _first_elsewhere(table: pa.Table, groups: int) -> pa.Table:
    """Of one bucket's windows, those that a document with a smaller id has as well."""
    keys, doc, version, start = [], [], [], []
    for row in table.select(["keys", "owners", "docs", "versions"]).to_batches():
        for packed, owners, docs, versions in zip(*row.columns, strict=True):
            raw = np.frombuffer(packed.as_py(), np.uint8).reshape(KEY_BYTES, -1)
            key = np.zeros((raw.shape[1], 8), np.uint8)
            key[:, :KEY_BYTES] = raw.T
            keys.append(key.view("<u8")[:, 0])
            place = np.ascontiguousarray(
                np.frombuffer(owners.as_py(), np.uint8).reshape(8, -1).T).view("<u4").astype(np.int64)
            doc.append(docs.values.to_numpy()[place[:, 0]])
            version.append(versions.values.to_numpy()[place[:, 0]])
            start.append(place[:, 1])
    key, doc, version, start = map(np.concatenate, (keys, doc, version, start))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    order = order[shared]
    order = order[np.lexsort((doc[order], key[order]))]
    fresh = np.ones(len(order), bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    leader = order[fresh][np.cumsum(fresh) - 1] if len(order) else order
    again = doc[order] > doc[leader]
    own, source = order[again], leader[again]
    group, columns = _grouped(doc[own], version[own], start[own], doc[source], start[source], groups)
    return pa.Table.from_arrays([pa.array(group, pa.int32()), *columns], schema=REPEATS)


def _handed_on(table: pa.Table) -> pa.Table:
    """Repeats found within runs, under their group's number."""
    group = pc.subtract(pa.scalar(-1, pa.int32()), table["part"])
    return table.select(REPEATS.names).set_column(0, "part", group)


def _longest(start: np.ndarray, source: np.ndarray, place: np.ndarray, words: int) -> int:
    """The longest repeat, in words, as ``words`` times a power of two."""
    length = words
    while True:
        # A window survives if its neighbour follows it in the source document too.
        after = np.searchsorted(start, start + length)
        found = after < len(start)
        after = np.minimum(after, len(start) - 1)
        found &= (start[after] == start + length) & (source[after] == source) & (place[after] == place + length)
        if not found.any():
            return length
        start, source, place = start[found], source[found], place[found]
        length *= 2


def _by_text(repeats: pa.Table) -> dict[tuple[int, int], tuple[np.ndarray, ...]]:
    """Starts, sources and places of each text's repeated windows, in order of start."""
    doc, version, counts, start, source, place = (
        pc.list_flatten(repeats[name]).to_numpy() for name in REPEATS.names[1:])
    doc, version = np.repeat(doc, counts), np.repeat(version, counts)
    order = np.lexsort((start, version, doc))
    doc, version = doc[order], version[order]
    found = start[order].astype(np.int64), source[order], place[order]
    edges = np.flatnonzero((np.diff(doc) != 0) | (np.diff(version) != 0)) + 1
    edges = [0, *edges.tolist(), len(doc)] if len(doc) else []
    return {(int(doc[a]), int(version[a])): tuple(values[a:b] for values in found)
            for a, b in itertools.pairwise(edges)}


def _trimmed(docs: pa.Table, repeats: pa.Table, words: int, with_text: bool) -> pa.Table:
    """Take the repeated windows' words out of each text of a group."""
    found = _by_text(repeats)
    rows = []
    for whole in docs.to_batches():
        for batch in slices(whole, "text"):
            texts = split_words(batch.column("text"), NOT_SPACE)
            keys = None
            for i, (doc, version, text) in enumerate(zip(
                    *(batch.column(name).to_pylist() for name in ("doc_id", "version", "text")), strict=True)):
                kept = (text or "").encode().split()
                count, longest = len(kept), 0
                if (doc, version) in found:
                    start, source, place = found[doc, version]
                    keys = texts.keys() if keys is None else keys
                    longest = _longest(start, source, place, words)
                    own = keys[texts.first[i] : texts.first[i + 1]]
                    kept = list(itertools.compress(kept, ~_covered(own, start, words)))
                text = b" ".join(kept)
                rows.append((doc, count, count - len(kept), hashlib.sha256(text).hexdigest(), longest,
                             text.decode() if with_text else None))
    columns = zip(*rows, strict=True) if rows else [()] * len(TRIMMED)
    return pa.Table.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, TRIMMED, strict=True)], schema=TRIMMED)


def _covered(keys: np.ndarray, start: np.ndarray, words: int) -> np.ndarray:
    """Which words of a text lie in a repeated window, or in a later copy of one in the same text."""
    one = Words(np.zeros(0, np.uint8), np.array([0, 0]), np.array([0, len(keys)]), keys, keys)
    windows, _ = one.window_keys(keys, words)
    at = np.flatnonzero(np.isin(windows, windows[start]))
    change = np.zeros(len(keys) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + words, -1)
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame, words: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns a row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` of the
    kept words joined by blanks, ``longest_repeat`` (``words`` times a power of
    two; 0 without repeats) and, if asked for, ``kept_text``. Null texts have no
    words. A row without an id neither loses words nor makes others lose any;
    rows with the same id don't either, among themselves.
    """
    known = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("version"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets, groups = 1 + size // BUCKET_BYTES, 1 + size // GROUP_BYTES
    packed = _windows(known.where("doc_id is not null and text is not null"), words, buckets, groups)
    # Both kinds of rows pass through one exchange: repeats within a run are only handed on.
    repeats = packed.groupBy("part").applyInArrow(
        lambda table: _handed_on(table) if table["part"][0].as_py() < 0 else _first_elsewhere(table, groups),
        from_arrow_schema(REPEATS))
    mark = F.coalesce(F.col("doc_id").bitwiseXOR(F.col("version")), F.col("version"))
    texts = known.withColumn("part", F.pmod(mark, F.lit(groups)).cast("int"))
    return texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(
        lambda docs, found: _trimmed(docs, found, words, with_text), from_arrow_schema(TRIMMED))


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document less its 13-word windows found in earlier documents."""
    return remove_repeats(read_table(spark, folder, "documents"), with_text=False).drop("kept_text")
