"""Collocations: phrases of two to five words that occur together more often than their parts would.

Frequent phrases are found by dynamic itemset counting. The texts are cut into
shards, which are scanned in turn, over and over. Words are counted from the start;
a longer phrase is counted as soon as the phrases it has without its last and without
its first word have both reached the threshold, and for one full cycle, so that every
shard counts once. Lengths are thus counted side by side in one scan.

Which phrases have reached the threshold is kept in a table of fixed size with the step
in which it happened. Phrases share its slots, so a few more than needed are counted, but
none is missed. A phrase that has reached the threshold needs no further counting there:
a last scan gives the exact counts, also of the longest phrases, on which none is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import Words, mixed, slices, split_words
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
SHARDS = 2
#: Slots of the table of reached phrases, a byte each. More slots only save counting.
SLOTS = 1 << 23
SLICE_BYTES = 4 << 20
#: A task merges its counts whenever it holds so many.
KEYS_AT_ONCE = 4_000_000
#: Groups that a language's phrases are ranked in before the final ranking.
RANK_GROUPS = 64

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD_BYTES = ~(_ENDS_PIECE | np.isin(_BYTES, list(b" \t")))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Phrases:
    """The phrases of one slice of texts that are worth counting, length by length.

    ``reached[slot]`` is the step after which a phrase in that slot may be part of longer ones, 0 for never.
    """

    def __init__(self, batch: pa.RecordBatch, reached: np.ndarray):
        self.words: Words = split_words(batch.column("text"), _WORD_BYTES, lower=True)
        self.reached = reached
        language = batch.column("lang_key").to_numpy().view(np.uint64)
        self.keys = mixed(self.words.keys() ^ np.repeat(language, self.words.counts()))
        breaks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[self.words.data], dtype=np.int64)])[self.words.start]
        breaks += np.repeat(np.arange(len(self.words.first) - 1), self.words.counts())
        self.joined = np.zeros(len(breaks), bool)  # whether a word continues the piece of the one before it
        self.joined[1:] = breaks[1:] == breaks[:-1]

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return self.reached[keys.view(np.int64) % len(self.reached)]

    def by_length(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Length, keys, first words, and the step from which each phrase is counted.

        Only phrases whose shorter phrases have all reached the threshold appear. They are counted from the step
        in which the last of those did: a slot may be reached early, by another phrase that shares it.
        """
        at, keys, since = np.arange(len(self.keys)), self.keys, np.zeros(len(self.keys), np.uint8)
        yield 1, keys, at, since
        for length in range(2, longest + 1):
            reached = self.slot(keys)
            alive = np.flatnonzero(reached)
            at, keys, since = at[alive], keys[alive], np.maximum(since, reached)[alive]
            if len(at) < 2:
                return
            last = np.minimum(at[:-1] + length - 1, len(self.joined) - 1)
            follows = np.flatnonzero((at[1:] == at[:-1] + 1) & self.joined[last])
            since = np.maximum(since[follows], since[follows + 1])
            at = at[follows]
            keys = mixed(keys[follows] * _STEP + self.keys[at + length - 1])
            yield length, keys, at, since

    def texts(self, length: int, at: np.ndarray) -> pa.Array:
        """Phrases of ``length`` words that start at the words ``at``, with single spaces."""
        start, end = self.words.start, self.words.end
        size = end - start + 1
        total = np.concatenate([[0], np.cumsum(size)])
        longest = total[at + length] - total[at] - 1
        ends = np.concatenate([[0], np.cumsum(longest)])
        word = np.repeat(at, length) + np.tile(np.arange(length), len(at))
        own = size[word]
        own[length - 1 :: length] -= 1
        first = np.cumsum(own) - own
        source = np.arange(ends[-1]) + np.repeat(start[word] - first, own)
        data = self.words.data[np.minimum(source, len(self.words.data) - 1)].copy()
        data[source == np.repeat(end[word], own)] = 0x20
        return pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _count_step(shard: DataFrame, reached, step: int, shards: int, longest: int) -> DataFrame:
    """``key`` and ``n`` of phrases counted in this step: below the threshold and active for less than a full cycle."""

    def merged(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], names=["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                phrases = _Phrases(batch, reached.value)
                for _, keys, _, since in phrases.by_length(longest):
                    active = np.flatnonzero((since <= step) & (step < since.astype(np.int64) + shards))
                    keys = keys[active]
                    parts.append(keys[phrases.slot(keys) == 0])
                if sum(map(len, parts)) >= KEYS_AT_ONCE:
                    yield merged(parts)
                    parts = []
        if parts:
            yield merged(parts)

    return shard.mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


class _Tally:
    """Counts of phrases by key over all slices of a task, each with its language, length and text."""

    def __init__(self):
        self.keys, self.n, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.named: list[pa.RecordBatch] = []

    def add(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Add counts of sorted keys; returns the places of those that are new and must be named."""
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        self.n[place[known]] += n[known]
        new = np.flatnonzero(~known)
        rows = np.arange(len(self.keys), len(self.keys) + len(new))
        self.keys = np.insert(self.keys, place[new], keys[new])
        self.n = np.insert(self.n, place[new], n[new])
        self.row = np.insert(self.row, place[new], rows)
        return new

    def batches(self) -> Iterator[pa.RecordBatch]:
        n = np.empty_like(self.n)
        n[self.row] = self.n
        at = 0
        for names in self.named:
            yield pa.RecordBatch.from_arrays([*names.columns, pa.array(n[at : at + len(names)])],
                                             names=["lang", "words", "phrase", "n"])
            at += len(names)


def _exact_counts(docs: DataFrame, reached, longest: int) -> DataFrame:
    """``lang``, ``words``, ``phrase``, ``n`` of all phrases that may have reached the threshold; words in all as length 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                phrases = _Phrases(batch, reached.value)
                counts, languages = phrases.words.counts(), batch.column("lang").cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [languages, pa.array(np.zeros(len(batch), np.int32)), pa.array([""] * len(batch), pa.string()),
                     pa.array(counts.astype(np.int64))], names=["lang", "words", "phrase", "n"])
                text = np.repeat(np.arange(len(batch)), counts)
                for length, keys, at, _ in phrases.by_length(longest):
                    if length < longest:
                        alive = np.flatnonzero(phrases.slot(keys))
                        keys, at = keys[alive], at[alive]
                    found, first, n = np.unique(keys, return_index=True, return_counts=True)
                    at = at[first[tally.add(found, n)]]
                    if len(at):
                        tally.named.append(pa.RecordBatch.from_arrays(
                            [languages.take(pa.array(text[at])), pa.array(np.full(len(at), length, np.int32)),
                             phrases.texts(length, at)], names=["lang", "words", "phrase"]))
                if len(tally.keys) >= KEYS_AT_ONCE:
                    yield from tally.batches()
                    tally = _Tally()
        yield from tally.batches()

    return docs.select("lang", "lang_key", "text").mapInArrow(run, "lang string, words int, phrase string, n bigint") \
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS,
                     shards: int = SHARDS, slots: int = SLOTS, text: str = "text", lang: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words found ``min_count`` times or more in their language.

    Returns ``lang``, ``words`` (the phrase's length), ``phrase`` and ``n``, and for each language a
    row of length 0 with the number of all its words. A-Z are lower-cased, phrases don't cross any of
    ``.,;:!?`` or a line's end, and a language that is null is ``und``. Null and empty texts have no
    words. ``shards`` and ``slots`` change the cost alone.
    """
    language = F.coalesce(F.col(lang), F.lit("und"))
    sharded = StoredTable(docs.where(F.length(text) > 0).select(
        language.alias("lang"), F.xxhash64(language).alias("lang_key"), F.col(text).alias("text"),
        F.pmod(F.xxhash64(text), F.lit(shards)).cast("int").alias("shard")), "phrase-shards", "shard")
    texts = sharded.read()
    table = np.zeros(slots, np.uint8)
    steps: list[StoredTable] = []
    step = 0
    while step < shards or table.max() and step < int(table.max()) + shards:
        reached = spark.sparkContext.broadcast(table)
        counts = _count_step(texts.where(F.col("shard") == step % shards), reached, step, shards, longest - 1)
        steps.append(StoredTable(counts, "phrase-counts"))
        if len(steps) > shards:
            steps.pop(0).drop()
        # Slots of phrases that reached the threshold within their cycle: at most one row a slot.
        cycle = steps[0].read()
        for other in steps[1:]:
            cycle = cycle.unionByName(other.read())
        full = cycle.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count) \
            .select(F.expr(f"cast(pmod(key, {slots}) as int)").alias("slot")).distinct().toArrow()
        found = full.column("slot").to_numpy()
        reached.destroy()
        table = table.copy()
        table[found[table[found] == 0]] = step + 1
        step += 1
    for stored in steps:
        stored.drop()
    reached = spark.sparkContext.broadcast(table)
    exact = StoredTable(_exact_counts(texts, reached, longest).where((F.col("n") >= min_count) | (F.col("words") == 0)),
                        "frequent-phrases")
    reached.destroy()
    sharded.drop()
    return exact.read()


def collocations(frequent: DataFrame, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts would by chance.

    A phrase is cut in two where that scores lowest: ``floor(1000 * a * n / (l * r))`` for its count ``a``, its
    parts' counts ``l`` and ``r``, and ``n`` words in all; the first such cut counts. Phrases that always occur inside
    a longer one are left out. Ties go to the higher count, then to the phrase that sorts first.
    """
    phrases = frequent.where("words > 0")
    parts = phrases.select("lang", "phrase", "n")
    long = phrases.where("words > 1")
    # If a phrase always occurs in one that is longer by several words, it also does in one longer by a single word.
    around = long.where("words > 2").withColumn("w", F.split("phrase", " ")).select(
        "lang", F.col("n").alias("around"), F.explode(F.array(
            F.array_join(F.slice("w", F.lit(1), F.col("words") - 1), " "),
            F.array_join(F.slice("w", F.lit(2), F.col("words") - 1), " "))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = long.join(around, ["lang", "phrase"], "left").where("around is null or around < n")
    cuts = kept.withColumn("w", F.split("phrase", " ")).select(
        "lang", "phrase", F.col("n").alias("a"), "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    totals = frequent.where("words = 0").select("lang", F.col("n").alias("total"))
    counted = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]) \
        .join(totals, "lang")
    wide = "cast({} as decimal(17,0))".format
    score = F.expr(f"(1000 * ({wide('a')} * {wide('total')})) div ({wide('l')} * {wide('r')})")
    scored = counted.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n")) \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))) \
        .where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))) \
        .where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The leading collocations of every language."""
    return collocations(frequent_phrases(spark, read_table(spark, folder, "documents").select("text", "lang")))
