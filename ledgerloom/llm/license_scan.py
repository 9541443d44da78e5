"""Licence notices in texts, found by MinHash and confirmed by containment.

Every window of a few words has a MinHash signature over its word pairs, cut
into bands. A text window that shares a band with a template's window names
that template as a candidate; the template is then laid over the text there,
and counts if enough of its word pairs are present. With the default bands, a
pair of windows with a similarity of 0.6 meets in a band with a probability of
over 0.97, and a template has many windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.license_texts import NOTICES
from ledgerloom.llm.words import ALPHANUMERIC, mixed, slices, split_words
from ledgerloom.sources.tables import read_table

WINDOW_WORDS = 5
BANDS = 8
ROWS = 2
MIN_CONTAINMENT = 0.8


def collision_probability(similarity: float, bands: int = BANDS, rows: int = ROWS) -> float:
    """The chance that two windows of this similarity share a band."""
    return 1 - (1 - similarity**rows) ** bands


def _pairs(keys: np.ndarray) -> np.ndarray:
    """Keys of neighbouring words, as many as there are words but one."""
    return mixed(keys[:-1] * np.uint64(0xD6E8FEB86659FD93) + keys[1:])


def _bands(pairs: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """For each band, the key of every window of ``window`` words."""
    n = len(pairs) - window + 2
    for band in range(BANDS):
        key = np.full(n, band, np.uint64)
        for row in range(ROWS):
            hashed = mixed(pairs ^ np.uint64((band * ROWS + row + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
            least = hashed[:n].copy()
            for i in range(1, window - 1):
                np.minimum(least, hashed[i : n + i], out=least)
            key = mixed(key ^ least)
        yield key


class Templates:
    """Licence notices with their windows by band key."""

    def __init__(self, notices: dict[str, list[str]], window: int = WINDOW_WORDS):
        self.window = window
        self.names: list[str] = []
        self.pairs: list[np.ndarray] = []
        sequences, places, size = [], [], 0
        for name, texts in sorted(notices.items()):
            for text in texts:
                pairs = _pairs(split_words(pa.array([text]), ALPHANUMERIC, lower=True).keys())
                if len(pairs) < window - 1:
                    raise ValueError(f"a notice of {name} has fewer than {window} words")
                for keys in _bands(pairs, window):
                    places += zip(keys.tolist(), range(size, size + len(keys)), strict=True)
                self.names.append(name)
                self.pairs.append(np.unique(pairs))
                sequences.append(pairs)
                size += len(pairs)
        self.sequence = np.concatenate(sequences)
        self.begins = np.cumsum([0, *map(len, sequences)])
        self.lengths = np.diff(self.begins) + 1
        keys, at = zip(*sorted(set(places)), strict=True)
        self.keys, self.places = np.array(keys, np.uint64), np.array(at, np.int64)

    def _candidates(self, pairs: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        """Templates, where each would begin, and the end of the text that holds the matching window.

        A notice that lacks its first words would begin before its text.
        """
        found = []
        for band in _bands(pairs, self.window):
            low = np.searchsorted(self.keys, band)
            at = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == band)
            at = at[at + self.window <= ends[at]]
            counts = np.searchsorted(self.keys, band[at], "right") - low[at]
            entry = np.repeat(low[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append(np.stack([np.repeat(at, counts), self.places[entry]]))
        at, place = np.concatenate(found, axis=1)
        # A notice with MIN_CONTAINMENT of its pairs has a window with at least this part of its own.
        steps = range(self.window - 1)
        shared = sum((pairs[at + i] == self.sequence[place + i]).astype(int) for i in steps)
        near = shared >= int(MIN_CONTAINMENT * len(steps))
        at, place = at[near], place[near]
        template = np.searchsorted(self.begins, place, "right") - 1
        begin = at - place + self.begins[template]
        return sorted({*zip(template.tolist(), begin.tolist(), ends[at].tolist(), strict=True)})

    def scan(self, keys: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Notices in a run of texts: first word, word after, licence, share of it found.

        ``ends`` has each word's end of text. Where notices overlap, the one
        found most completely stays; of equals the longest, then the first by name.
        """
        if len(keys) < self.window:
            return []
        pairs = _pairs(keys)
        found = []
        for template, begin, own in self._candidates(pairs, ends):
            a, b = max(begin, int(np.searchsorted(ends, own))), min(begin + self.lengths[template], own)
            share = np.isin(self.pairs[template], pairs[a : max(a, b - 1)]).mean()
            if share >= MIN_CONTAINMENT:
                found.append((-share, -int(self.lengths[template]), self.names[template], a, int(b)))
        kept: list[tuple[int, int, str, float]] = []
        for share, _, name, a, b in sorted(found):
            if all(b <= x or a >= y for x, y, _, _ in kept):
                kept.append((a, b, name, float(-share)))
        return sorted(kept)


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per licence notice in the whole texts.

    Returns ``key``, ``license``, ``containment`` (share of the notice's word
    pairs found), and ``first_word`` and ``end_word``, counted in runs of letters
    and digits. Null, empty and licence-free texts give no row; repeated rows
    give repeated findings. ``notices`` maps a licence to its notices.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices or NOTICES)
        for whole in batches:
            for batch in slices(whole, text):
                texts = split_words(batch.column(text), ALPHANUMERIC, lower=True)
                found = templates.scan(texts.keys(), np.repeat(texts.first[1:], texts.counts()))
                if found:
                    first, end, names, shares = map(np.array, zip(*found, strict=True))
                    row = np.searchsorted(texts.first, first, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(key).take(pa.array(row)), pa.array(names.tolist(), pa.string()), pa.array(shares),
                         pa.array(first - texts.first[row], pa.int64()), pa.array(end - texts.first[row], pa.int64())],
                        names=[key, "license", "containment", "first_word", "end_word"])

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, license string, containment double, first_word bigint, end_word bigint")


def license_notices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(read_table(spark, folder, "documents"))
