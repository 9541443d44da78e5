"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

Encoding runs as a transducer with bounded lookahead. For a merge list there is
a number of symbols after which earlier tokens can no longer change, whatever
follows; :func:`sufficient_lookahead` computes it from the merges. The encoder
holds a window of that many undecided symbols and emits a token as soon as it
is settled, so a word of any length needs constant memory. Decoding feeds token
ids to a small state machine that turns bytes into text piece by piece.

The vocabulary is a ``tokenizers`` JSON file with NFC, lower-casing and one
split pattern; its path is an argument.
"""

from __future__ import annotations

import bisect
import codecs
import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 300_000
DECODE_TOKENS = 1 << 16


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str = "") -> int:
    """Symbols after which a token is final, for merges in order of priority.

    Text added on the right can undo a token boundary only through a chain of
    merges: the first takes the last token that was certain as its left part,
    and each later one takes the token before that, joined to something that
    begins with the previous left part. Priorities fall along a chain, so the
    longest one is found in a single pass over the merges.
    """
    reach: dict[str, int] = {}
    most = longest = 1

    def size(token: str) -> int:
        return len(token) - len(word_end) * (bool(word_end) and token.endswith(word_end))

    for left, right in merges:
        before = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + size(left))
        most = max(most, reach[left])
        longest = max(longest, size(left) + size(right))
    return most + longest


class Vocabulary:
    """Merges, ids and split rules of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        model = definition["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.results = [self.ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges, self.word_end)
        self.added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, self.added)) or r"(?!)")
        self.pattern = regex.compile(next(
            step["pattern"]["Regex"] for step in definition["pre_tokenizer"]["pretokenizers"]
            if step["type"] == "Split"))
        characters = byte_characters()
        self.inner = [self.ids.get(c) for c in characters]
        self.last = [self.ids.get(c + self.word_end) for c in characters]
        self.tokens = {i: token for token, i in {**self.ids, **self.added}.items()}
        self.byte_level = (definition.get("decoder") or {}).get("type") == "ByteLevel"


class Encoder(dict):
    """Token ids of stretches of text without blanks, as little-endian bytes.

    Results are kept for a bounded number of stretches.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.words: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null and empty texts have none."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids: list[int] = []
        at = 0
        for special in self.vocabulary.added_pattern.finditer(stretch):
            self._plain(stretch[at : special.start()], ids)
            ids.append(self.vocabulary.added[special[0]])
            at = special.end()
        self._plain(stretch[at:], ids)
        out = np.array(ids, "<u4").tobytes()
        if len(stretch) <= 64:
            self[stretch] = out
        return out

    def _plain(self, stretch: str, ids: list[int]) -> None:
        # Characters are lower-cased one by one: a final sigma is not special.
        lowered = unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
        for word in self.vocabulary.pattern.findall(lowered):
            tokens = self.words.get(word)
            if tokens is None:
                tokens = list(self.transduce(word.encode()))
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                if len(word) <= 64:
                    self.words[word] = tokens
            ids += tokens

    def transduce(self, word: bytes) -> Iterator[int]:
        """Emit the tokens of one word, each once nothing ahead can change it."""
        known, lookahead = self.vocabulary, self.vocabulary.lookahead
        window: list[int] = []
        read = 0
        while True:
            to = min(len(word), read + 2 * lookahead)
            window += [known.inner[byte] for byte in word[read:to]]
            read = to
            if read == len(word):
                window[-1] = known.last[word[-1]]
                yield from self._merge(window)[0]
                return
            tokens, starts = self._merge(window)
            settled = bisect.bisect_right(starts, len(window) - lookahead) - 1
            yield from tokens[:settled]
            window = window[starts[settled]:]

    def _merge(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Apply the merges to a window; the tokens, and the symbol each starts at."""
        rank_of, results = self.vocabulary.ranks.get, self.vocabulary.results
        none = len(results)
        tokens, starts = symbols.copy(), list(range(len(symbols)))
        ranks = [rank_of(pair, none) for pair in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i] = results[best]
            del tokens[i + 1], starts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), none)
        return tokens, starts


class Decoder:
    """Turns token ids into text bit by bit; holds at most one unfinished character."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_level = vocabulary.byte_level
        values = {c: byte for byte, c in enumerate(byte_characters())}
        self.pieces = [b""] * (max(vocabulary.tokens) + 1)
        for i, token in vocabulary.tokens.items():
            as_bytes = self.byte_level and token not in vocabulary.added
            self.pieces[i] = bytes(values[c] for c in token) if as_bytes else token.encode()

    def decode(self, runs: Iterable[list[int]]) -> Iterator[str]:
        """The text of consecutive runs of ids; tokens are set apart by blanks
        unless the vocabulary decodes to bytes."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        between, first = (b"" if self.byte_level else b" "), True
        for ids in runs:
            if ids:
                yield state.decode((b"" if first else between) + between.join(map(self.pieces.__getitem__, ids)))
                first = False
        yield state.decode(b"", True)


@functools.lru_cache(maxsize=2)
def _coders(path: str) -> tuple[Encoder, Decoder]:
    """Kept between the tasks of a worker."""
    known = Vocabulary(path)
    return Encoder(known), Decoder(known)


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: ``key``, ``n_tokens``, ``ids_sha256``,
    ``decoded_sha256`` and, if asked for, the ids themselves (``token_ids``).
    Null and empty texts have no tokens and decode to an empty text. Repeated
    rows stay; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(vocabulary)
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                counts, hashes, decoded, lists = [], [], [], []
                for value in batch.column(1):
                    ids = encoder.encode(value.as_py())
                    numbers = np.frombuffer(ids, "<u4")
                    back = hashlib.sha256()
                    for piece in decoder.decode(
                            numbers[i : i + DECODE_TOKENS].tolist() for i in range(0, len(numbers), DECODE_TOKENS)):
                        back.update(piece.encode())
                    counts.append(len(numbers))
                    hashes.append(hashlib.sha256(ids).hexdigest())
                    decoded.append(back.hexdigest())
                    lists.append(numbers.astype(np.int32))
                out = [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()),
                       pa.array(decoded, pa.string())]
                names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    out.append(pa.array(lists, pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(out, names=names)

    return docs.select(key, text).mapInArrow(run, columns + (", token_ids array<int>" if with_ids else ""))


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_texts(read_table(spark, folder, "documents"), vocabulary_path(), with_ids=False)


def tokenized_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, vocabulary_path())
