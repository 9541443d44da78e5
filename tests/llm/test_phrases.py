"""Collocations against a plain count of all phrases. The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm.phrases import collocations, frequent_phrases

SCHEMA = "lang string, text string, words int, phrase string, n int, key int, shard int"


def table(spark, rows):
    """Texts with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(lang, text, 1, "x", None, 2, 9) for lang, text in rows], SCHEMA)


def plain(rows, least, top):
    found, total, result = defaultdict(Counter), Counter(), set()
    lower = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    found[lang][tuple(words[at : at + size])] += 1
    for lang, count in found.items():
        candidates = [phrase for phrase in count if len(phrase) > 1 and count[phrase] >= least]
        inside = {phrase[at : at + size] for phrase in candidates for size in range(2, len(phrase))
                  for at in range(len(phrase) - size + 1) if count[phrase] >= count[phrase[at : at + size]]}
        rows = []
        for phrase in set(candidates) - inside:
            score, k = min((1000 * count[phrase] * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            rows.append((-score, -count[phrase], " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result |= {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = ["Ka", "ka", "lo", "é", "İ", "mi", "nu", "x-1", "再", "so"]
    marks = [" ", " ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]
    texts = ["".join(pick.choice(words) + pick.choice(marks) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    rows = [(pick.choice(["en", "en", None, "", "fr"]), text) for text in texts]
    return rows + [("en", "one set phrase of five words")] * 40 + [("en", None), ("en", ""), (None, " . "), ("de", "a")]


@pytest.mark.parametrize("shards, slots", [(1, 1 << 16), (3, 1 << 16), (4, 8)])
def test_collocations_equal_a_plain_count(spark, rows, shards, slots):
    found = frequent_phrases(spark, table(spark, rows), min_count=6, shards=shards, slots=slots)
    got = [tuple(row) for row in collocations(found, top=50).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows, 6, 50)


@pytest.mark.parametrize("seed, shards, slots", [(49, 2, 64), (57, 3, 256), (49, 2, 100)])
def test_phrases_that_share_a_slot_are_all_found(spark, seed, shards, slots):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    sayings = [" ".join(pick.choices(words, k=pick.randint(1, 7))) for _ in range(24)]
    texts = [" ".join(pick.choices(sayings, k=3)) for _ in range(300)]
    count = Counter(" ".join(text.split()[at : at + size]) for text in texts for size in range(1, 6)
                    for at in range(len(text.split()) - size + 1))
    found = frequent_phrases(spark, table(spark, [("en", text) for text in texts]), min_count=8, shards=shards, slots=slots)
    got = {row["phrase"]: row["n"] for row in found.where("words > 0").collect()}
    assert got == {phrase: n for phrase, n in count.items() if n >= 8}


def test_no_texts_and_a_very_long_one(spark):
    assert collocations(frequent_phrases(spark, table(spark, []))).count() == 0
    assert collocations(frequent_phrases(spark, table(spark, [("en", None), (None, "")]))).count() == 0
    rows = [("en", "tick tock " * 300_000)]
    assert {tuple(row) for row in collocations(frequent_phrases(spark, table(spark, rows))).collect()} == plain(rows, 100, 9)
