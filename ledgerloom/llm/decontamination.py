"""Benchmark decontamination with an FM-index per shard of the corpus.

Phrases of the benchmark items are searched in the corpus, not the other way
round: every task indexes its texts in shards (suffix order, last column as a
wavelet matrix, sampled suffix positions), finds all phrases by backward
search, locates them and merges the spans they cover. Words that no phrase has
can't be part of a match, so a shard keeps only stretches of phrase words that
are long enough; everything else becomes a gap.

Phrases reach the tasks in blocks of bounded size, one pass each, so a
benchmark of any size is searched in full. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import ALPHANUMERIC, Words, slices, split_words
from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table

PHRASE_WORDS = 10
#: Benchmark text in a block. Its phrases take about 15 times that in each worker.
BLOCK_BYTES = 8 << 20
SAMPLED_EVERY = 8


class FMIndex:
    """Finds phrases in a sequence of symbols; symbol 0 is a gap and never matches."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64) + 1, 0)  # an end that sorts first
        order = _suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 2))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit) & 1
            rank = np.concatenate([[0], np.cumsum(ones)])
            zeros = self.size - int(rank[-1])
            self.levels.append((bit, rank, zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = order % SAMPLED_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows before ``row`` that have ``symbol`` last, moved to where those suffixes begin."""
        low, at = np.zeros_like(row), row
        for bit, rank, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + rank[low], low - rank[low])
            at = np.where(one, zeros + rank[at], at - rank[at])
        return self.before[symbol] + at - low

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one symbol earlier."""
        at, symbol = row, np.zeros_like(row)
        for bit, rank, zeros in self.levels:
            one = rank[at + 1] - rank[at] == 1
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + rank[at], at - rank[at])
        return self._step(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of equally long phrases (one a row): phrase number and position."""
        number = np.flatnonzero(phrases.max(axis=1) + 2 < len(self.before))  # others have a symbol not indexed
        low, high = np.zeros(len(number), np.int64), np.full(len(number), self.size)
        for place in reversed(range(phrases.shape[1])):
            symbol = phrases[number, place] + 1
            low, high = self._step(symbol, low), self._step(symbol, high)
            found = low < high
            number, low, high = number[found], low[found], high[found]
        counts = high - low
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        steps = np.zeros(len(row), np.int64)
        while (open_ := ~self.sampled[row]).any():
            row[open_] = self._previous(row[open_])
            steps[open_] += 1
        return np.repeat(number, counts), self.samples[self.sample_rank[row]] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length they are compared on."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.concatenate([rank[length:] + 1, np.zeros(min(length, len(text)), np.int64)])
        pair = rank * (len(text) + 1) + after
        order = np.argsort(pair, kind="stable")
        fresh = np.diff(pair[order], prepend=-1) != 0
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return order
        length *= 2


@dataclass
class Phrases:
    """A block of benchmark items: word keys, and phrases by length with their items."""

    vocabulary: np.ndarray
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]

    @classmethod
    def of(cls, items: list[tuple[str, str]], words: int) -> Phrases:
        """Every window of ``words`` words; an item with fewer is one phrase."""
        found = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        vocabulary, symbols = np.unique(found.keys(), return_inverse=True)
        windows: dict[tuple[int, ...], set[str]] = {}
        for i, (item, _) in enumerate(items):
            own = (symbols[found.first[i] : found.first[i + 1]] + 1).tolist()
            for at in range(max(1, len(own) - words + 1)) if own else ():
                windows.setdefault(tuple(own[at : at + words]), set()).add(item)
        by_length = {}
        for length in {len(window) for window in windows}:
            own = [window for window in windows if len(window) == length]
            by_length[length] = (np.array(own, np.int64), [sorted(windows[window]) for window in own])
        return cls(vocabulary, by_length)

    def search(self, texts: Words) -> Iterator[tuple[int, int, list[str]]]:
        """Matches in a shard: first word, length, and the items with that phrase."""
        if not self.by_length or not len(texts.start):
            return
        keys = texts.keys()
        place = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == keys
        begins = np.zeros(len(keys) + 1, bool)
        begins[texts.first] = True
        stretch = np.cumsum(begins[:-1] | ~known | ~np.concatenate([[False], known[:-1]]))
        long_enough = known & (np.bincount(stretch, weights=known)[stretch] >= min(self.by_length))
        word = np.flatnonzero(long_enough)
        if not len(word):
            return
        gap = np.flatnonzero(np.diff(stretch[word])) + 1
        symbols, origin = np.insert(place[word] + 1, gap, 0), np.insert(word, gap, -1)
        index = FMIndex(symbols)
        for length, (phrases, items) in self.by_length.items():
            for number, at in zip(*index.find(phrases), strict=True):
                yield int(origin[at]), length, items[number]


def _without(text: str, texts: Words, i: int, hit: np.ndarray) -> str:
    """The text less the stretches from the first to the last of neighbouring hit words."""
    first, content = texts.first[i], text.encode()
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    out, at = [], 0
    for a, b in zip(edge[::2], edge[1::2], strict=True):
        out.append(content[at : texts.start[first + a] - texts.edges[i]])
        at = texts.end[first + b - 1] - texts.edges[i]
    return b"".join([*out, content[at:]]).decode()


def _pass(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add a block's matches to ``hits`` (covered words as start, end, ...) and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
                change = np.zeros(len(texts.start) + 1, np.int64)
                for i, spans in enumerate(batch.column("hits").to_pylist()):
                    np.add.at(change, texts.first[i] + np.array(spans[::2], np.int64), 1)
                    np.add.at(change, texts.first[i] + np.array(spans[1::2], np.int64), -1)
                items = [set(known) for known in batch.column("items").to_pylist()]
                for at, length, own in shared.value.search(texts):
                    change[at] += 1
                    change[at + length] -= 1
                    items[np.searchsorted(texts.first, at, "right") - 1].update(own)
                hit = (np.cumsum(change)[:-1] > 0).astype(np.int8)
                hits, kept = [], batch.column("text").to_pylist()
                for i, (a, b) in enumerate(zip(texts.first, texts.first[1:], strict=False)):
                    own = hit[a:b]
                    hits.append(np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]))).astype(np.int32))
                    if len(hits[-1]):
                        kept[i] = _without(kept[i], texts, i, own)
                new = {"n_words": pa.array(texts.counts(), pa.int64()), "hits": pa.array(hits, pa.list_(pa.int32())),
                       "items": pa.array(map(sorted, items), pa.list_(pa.string())),
                       "clean_text": pa.array(kept, pa.string())}
                yield pa.RecordBatch.from_arrays(
                    [new.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)],
                    names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def find_benchmark_text(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, words: int = PHRASE_WORDS,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with what they share with benchmark items.

    Adds ``n_words``; ``hits``, the covered words as start and end positions;
    ``items``, the ids of items with a phrase in the text, as sorted strings;
    and ``clean_text`` without the covered stretches. Columns of these names in
    ``docs`` are replaced. Words are digits, letters a-z after lower-casing and
    all characters beyond ASCII. Null and empty texts have no words; items
    without words or without an id match nothing; repeated rows stay.
    """
    own = benchmark.where("item_id is not null and text is not null") \
        .select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    added = ("n_words", "hits", "items", "clean_text")
    found = docs.select(
        *[F.col(f"`{name}`") for name in docs.columns if name not in added], F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"),
        F.lit(None).cast("string").alias("clean_text"))
    for block in range(blocks):
        items = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _pass(found, Phrases.of([tuple(item) for item in items], words))
        if blocks > 1:
            folder = work_folder(spark, "benchmark-matches")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
    return found


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words covered by benchmark phrases, and the items they come from."""
    found = find_benchmark_text(spark, read_table(spark, folder, "documents").select("doc_id", "text"),
                                read_table(spark, folder, "benchmark"))
    covered = F.aggregate("hits", F.lit(0), lambda total, at: at - total)
    return found.select(
        "doc_id", "n_words", covered.cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with benchmark passages cut out; the same columns.

    A document of which no word is left goes, unless it had none before.
    """
    found = find_benchmark_text(spark, docs, read_table(spark, folder, "benchmark"))
    left = found.where((F.size("hits") == 0) | F.col("clean_text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    return left.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}) \
        .select(*docs.columns)
