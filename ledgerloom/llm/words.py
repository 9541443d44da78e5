"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Word boundaries are ASCII characters in every pattern used here, so bytes can
be classified without decoding: a word is a maximal run of word bytes inside
one text. Each word gets a 64-bit key; a window of words gets a key computed
from the keys of its words. Equal words have equal keys, and two different
words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Word bytes of ``[^\x20\x09-\x0D]+``.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Word bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``: digits, a-z, all beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
#: Maps A-Z to a-z and leaves the other bytes alone.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BYTE_VALUES = np.random.default_rng(20260101).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """The words of a run of texts, in text order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``, the texts' bytes end to end, of
    which ``edges[i]:edges[i + 1]`` are those of text ``i``.
    """

    data: np.ndarray
    edges: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def keys(self) -> np.ndarray:
        """A 64-bit key for each word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        size = len(self.data)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(_BASE, size), out=total[1:])
        key = (total[self.end] - total[self.start]) * _power(_BASE_INVERSE, size)[self.start]
        return mixed(key + (self.end - self.start).astype(np.uint64))

    def window_keys(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all windows of ``length`` words, and the first word of each."""
        n = len(keys) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = keys[:n].copy()
        for i in range(1, length):
            total *= np.uint64(_STEP)
            total += keys[i : n + i]
        at = np.flatnonzero(self.left()[:n] >= length)
        return mixed(total[at]), at

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.start))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, size: int) -> np.ndarray:
    """base**0 .. base**size modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) <= size:
        known = np.full(max(size + 1, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if len(known) <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:size] if len(known) > size else known


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Find the words of ``texts``; a null text has none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8)[edges[0] : edges[-1]] if content else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = edges[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    opens[cuts] = True
    closes[cuts] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, edges, np.searchsorted(start, edges), start, end)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    texts = batch.column(column)
    sizes = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
