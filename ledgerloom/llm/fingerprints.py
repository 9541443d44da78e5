"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases' names into longer phrases, and so on up
to a single name. Where to cut is decided by deterministic coin tossing over a few
neighbouring names alone, so equal passages are cut alike and get equal names,
wherever in a text they stand; only names near a passage's ends depend on what is
around it. A fingerprint keeps the names of the highest levels, of which a text
has few, and two fingerprints are alike by the share of names they have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import mixed
from ledgerloom.sources.tables import read_table

#: A fingerprint starts at the highest level with at least this many different phrases.
LEAST_PHRASES = 40
#: Texts parsed together have about this many characters.
CHARS_AT_ONCE = 1 << 20
_PLACES = mixed(np.arange(1, 9, dtype=np.uint64) << np.uint64(40))


def _toss(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The place and value of the lowest bit in which each name differs from the one before it.

    Neighbours that differ keep different labels. The first name of a text is
    compared with itself but for the last bit.
    """
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[starts] = names[starts] ^ names.dtype.type(1)
    differ = names ^ before
    low = differ & (~differ + names.dtype.type(1))
    value = (names & low) != 0
    return (np.bitwise_count(low - names.dtype.type(1)) << np.uint8(1)) | value.astype(np.uint8)


def _cuts(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """First names of phrases: every phrase has two or three names, or up to four at the start of a text."""
    labels = _toss(names, starts)
    for _ in range(3):
        labels = _toss(labels, starts)  # at most 128 labels, then 14, 8 and 6
    ends = np.append(starts[1:], len(names)) - 1
    left, right = np.empty_like(labels), np.empty_like(labels)

    def look_around() -> None:
        left[1:], right[:-1] = labels[:-1], labels[1:]
        left[starts] = right[ends] = 9

    for label in (3, 4, 5):
        look_around()
        at = np.flatnonzero(labels == label)
        a, b = left[at], right[at]
        labels[at] = np.where((a != 0) & (b != 0), 0, np.where((a != 1) & (b != 1), 1, 2))
    look_around()
    peak = (labels > left) & (labels > right)
    valley = (labels < left) & (labels < right)
    valley[1:] &= ~peak[:-1]
    valley[:-1] &= ~peak[1:]
    cut = peak | valley
    cut[starts] = False
    second = starts + 1
    cut[second[second < len(cut)]] = False
    cut[starts] = True
    return np.flatnonzero(cut)


def _runs_joined(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run of equal names becomes one name, so that neighbours always differ."""
    fresh = np.ones(len(names), bool)
    fresh[1:] = names[1:] != names[:-1]
    fresh[starts] = True
    first = np.flatnonzero(fresh)
    joined = names[first]
    if len(first) < len(names):
        length = np.diff(first, append=len(names)).astype(np.uint64)
        several = np.flatnonzero(length > 1)
        joined[several] = mixed(joined[several] ^ mixed(length[several]))
    return joined, np.searchsorted(first, starts)


def _phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level and where each text starts among them."""
    names, starts = _runs_joined(names, starts)
    first = _cuts(names, starts)
    place = np.arange(len(names)) - np.repeat(first, np.diff(first, append=len(names)))
    return mixed(np.add.reduceat(mixed(names ^ _PLACES[place]), first)), np.searchsorted(first, starts)


def fingerprints(texts: Sequence[str]) -> list[str]:
    """The fingerprint of every text; equal texts have equal ones, and an empty text has "".

    A fingerprint is the number of its lowest level and the levels' distinct names,
    32 bits each, in base64. Its size is bounded: a level has at most four times as
    many different phrases as the next one.
    """
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    filled = [i for i, text in enumerate(data) if text]
    found = [""] * len(texts)
    if not filled:
        return found
    names = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    starts = np.cumsum([0] + [len(data[i]) for i in filled[:-1]])
    levels: list[list[np.ndarray]] = [[] for _ in filled]
    open_ones = np.arange(len(filled))
    while len(open_ones):
        names, starts = _phrases(names, starts)
        counts = np.diff(starts, append=len(names))
        for i, one, start, count in zip(open_ones.tolist(), range(len(starts)), starts.tolist(), counts.tolist(),
                                        strict=True):
            levels[i].append(names[start : start + count])
        going = counts > 1
        keep = np.repeat(going, counts)
        names, open_ones = names[keep], open_ones[going]
        starts = np.cumsum(counts[going]) - counts[going]
    for i, own in zip(filled, levels, strict=True):
        kept: list[np.ndarray] = []
        while own and (not kept or len(kept[-1]) < LEAST_PHRASES):
            kept.append(np.unique(own.pop().astype("<u4")))
        found[i] = f"{len(own) + 1}:" + ".".join(base64.b64encode(part).decode() for part in reversed(kept))
    return found


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1.

    Phrases are compared on the lowest level that both fingerprints cover. Two
    empty texts are alike, and an empty text is unlike any other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    (low_a, levels_a), (low_b, levels_b) = (part.split(":") for part in (a, b))
    level = max(int(low_a), int(low_b))
    sides = []
    for low, levels in ((low_a, levels_a), (low_b, levels_b)):
        parts, at = levels.split("."), level - int(low)
        sides.append(np.frombuffer(base64.b64decode(parts[at]) if at < len(parts) else b"", "<u4"))
    return 2 * len(np.intersect1d(*sides, assume_unique=True)) / max(1, len(sides[0]) + len(sides[1]))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the first characters of ``following``, as many or all."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt to one task per id range, in order of id and then text.

    Every range ends with a copy of the row that follows it, marked ``ahead``, so
    a task knows what comes after each of its rows. The last range is followed by
    the first row of all. Rows without an id are spread over the ranges and come first.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    own = F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(len(cuts) + 1)).cast("int")).otherwise(
        F.size(F.filter(F.lit(sorted(cuts)).cast("array<double>"), lambda cut: cut < F.col("doc_id"))))
    placed = docs.withColumn("range", own)
    first = dict(placed.where("doc_id is not null").groupBy("range").agg(F.min("doc_id")).collect())
    if not first:
        return placed.withColumn("ahead", F.lit(False))
    filled = sorted(first)
    before = {number: filled[i - 1] for i, number in enumerate(filled)}
    every = range(len(cuts) + 1)
    opens = F.get(F.lit([first.get(i) for i in every]).cast("array<bigint>"), F.col("range")) == F.col("doc_id")
    target = F.get(F.lit([before.get(i) for i in every]).cast("array<int>"), F.col("range"))
    copies = F.when(opens, F.array(
        F.struct("range", F.lit(False).alias("ahead")),
        F.struct(target.alias("range"), F.lit(True).alias("ahead")))).otherwise(
        F.array(F.struct("range", F.lit(False).alias("ahead"))))
    return placed.select("doc_id", "text", F.inline(copies)) \
        .repartitionById(len(cuts) + 1, "range").sortWithinPartitions("ahead", "doc_id", "text")


_RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, with their likeness.

    The edited version has the document's last quarter replaced by the start of the
    next document in order of ``doc_id``; after the last comes the first. One row per
    input row; null texts are empty. Rows with one id follow each other in order of
    their text. A row without an id has no next document, so its last quarter is cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int | None, str]] = []
        size = 0

        def results() -> pa.RecordBatch:
            """Rows for all waiting documents but the last, which may still get a next one."""
            texts = [text for _, text in waiting]
            after = ["" if key is None else following
                     for (key, _), following in zip(waiting[:-1], texts[1:], strict=True)]
            changed = [edited(text, following) for text, following in zip(texts[:-1], after, strict=True)]
            found = fingerprints(texts + changed)
            own, of_changed = found[: len(texts)], found[len(texts) :]
            return pa.RecordBatch.from_arrays([
                pa.array([key for key, _ in waiting[:-1]], pa.int64()),
                pa.array([len(text) for text in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed], pa.string()),
                pa.array(own[:-1], pa.string()), pa.array(of_changed, pa.string()),
                pa.array([likeness(a, b) for a, b in zip(own, of_changed, strict=False)], pa.float64()),
                pa.array([0.0 if key is None else likeness(a, b)
                          for (key, _), a, b in zip(waiting, own, own[1:], strict=False)], pa.float64())],
                names=[part.split()[0] for part in _RESULT.split(", ")])

        ended = False
        for batch in batches:
            for key, text, ahead in zip(*(batch.column(name) for name in ("doc_id", "text", "ahead")), strict=True):
                if ended:
                    break  # of rows that share the following range's first id, one is enough
                waiting.append((key.as_py(), text.as_py() or ""))
                size += len(waiting[-1][1])
                ended = ahead.as_py()
                if size >= CHARS_AT_ONCE and len(waiting) > 1:
                    yield results()
                    del waiting[:-1]
                    size = len(waiting[0][1])
        if waiting and not ended:
            waiting.append((None, ""))
        if len(waiting) > 1:
            yield results()

    ordered = with_next_text(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return ordered.select("doc_id", "text", "ahead").mapInArrow(run, _RESULT)


def fingerprints_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
