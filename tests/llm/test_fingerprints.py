"""Document fingerprints on texts made up for the tests."""

import hashlib
import random

import pytest

from ledgerloom.llm.fingerprints import edited, fingerprint_documents, fingerprints, likeness

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ba", "do", "fe", "gu", "hy", "ji")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", True) for row in rows],
                                 "doc_id bigint, text string, range int, fingerprint string, ahead boolean")


def test_shared_passages_keep_their_names_at_any_offset():
    shared = prose(3000, 1)
    for before in ("", "x", "some other words ", prose(500, 2)):
        own, moved = fingerprints([shared, before + shared])
        assert likeness(own, moved) > (0.9 if len(before) < 100 else 0.75)
    one, other = fingerprints([prose(3000, 3), prose(3000, 4)])
    assert likeness(one, other) < 0.1


def test_texts_parsed_together_or_alone_are_equal():
    texts = ["", "a", "ab", "aa", "a" * 5000, "ab" * 3000, "abc", prose(40, 5), "é再" * 90, prose(2000, 6), "a", "\x00\x01"]
    together = fingerprints(texts)
    assert together == [fingerprints([text])[0] for text in texts]
    assert len(set(together)) == len(set(texts))
    assert together[0] == "" and likeness("", together[1]) == 0 and likeness("", "") == 1
    assert max(map(len, together)) < 1500


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_edited_texts_take_the_next_documents_start(spark, partitions):
    texts = [prose(random.Random(i).randint(0, 90), i) for i in range(60)] + [None, "", "é", "再再再再再", prose(20_000, 7)]
    rows = [(i * 7 - 50, text) for i, text in enumerate(texts)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {row.doc_id: row for row in fingerprint_documents(table(spark, reversed(rows))).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(rows)
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = edited(text or "", following or "")
        own, next_one, of_changed = fingerprints([text or "", following or "", changed])
        row = found[key]
        assert row.n_chars == len(text or "") and row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == (own, of_changed)
        assert (row.near_edited, row.near_next) == (likeness(own, of_changed), likeness(own, next_one))


def test_repeated_and_missing_ids(spark):
    assert fingerprint_documents(table(spark, [])).count() == 0
    rows = [(None, "abcdefgh"), (None, None), (3, "first one"), (3, "second one"), (3, "first one"), (9, "tail text")]
    found = fingerprint_documents(table(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.n_chars) for row in found) == [(0, 0), (0, 8), (3, 9), (3, 9), (3, 10), (9, 9)]
    cut = next(row for row in found if row.doc_id is None and row.n_chars)
    assert cut.edited_sha256 == hashlib.sha256(b"abcdef").hexdigest() and cut.near_next == 0
    last = next(row for row in found if row.doc_id == 9)
    assert last.edited_sha256 == hashlib.sha256(b"tail tefi").hexdigest()
