"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import math

import numpy as np
import pytest

from ledgerloom.llm.vector_codes import Codebooks, assign, encode_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, sums int"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def plain(rows, parts, entries, rounds):
    rows = sorted((row for row in rows if row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])),
                  key=lambda row: row[0])
    vectors = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 4096).astype(np.int64)
    vectors = vectors.reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        distance = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        if last < rounds:
            for part, entry in np.ndindex(books.shape[:2]):
                own = vectors[code[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    return {row[0]: (bytes(code[i].tolist()), distance[i].min(axis=1).tolist()) for i, row in enumerate(rows)}, books


def test_codes_equal_plain_rounds(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.integers(-3, 4, (400, 8)) / 4).tolist()  # few values, so many distances are equal
    rows = [(i * 3, vector, i % 4 or None) for i, vector in enumerate(vectors)]
    rows += [(5000, None, 1), (1, [None] * 8, 1), (2, [math.nan] * 8, 1), (4, [math.inf] + [0.0] * 7, None)]
    codes, books = encode_vectors(spark, table(spark, rows), parts=4, entries=7)
    want, entries = plain(rows, 4, 7, 6)
    assert {row.vec_id: (bytes(row.code), row.distances) for row in codes.collect()} == want
    assert (books.entries == entries).all()


def test_comparing_moved_entries_equals_comparing_all():
    pick = np.random.default_rng(3)
    parts = pick.integers(-4, 5, (3000, 2, 3))
    entries = pick.integers(-4, 5, (2, 9, 3))
    code, distance = assign(parts, Codebooks(entries, np.ones((2, 9), bool)))
    for _ in range(20):
        moved = pick.random((2, 9)) < 0.3
        entries = np.where(moved[..., None], pick.integers(-4, 5, entries.shape), entries)
        code, distance = assign(parts, Codebooks(entries, moved), code, distance)
        every = assign(parts, Codebooks(entries, np.ones((2, 9), bool)))
        assert (code == every[0]).all() and (distance == every[1]).all()


def test_odd_vectors(spark):
    assert encode_vectors(spark, table(spark, []))[0].count() == 0
    assert encode_vectors(spark, table(spark, [(1, None, 1), (2, [], 1)]))[0].count() == 0
    rows = [(3, [0.5] * 8, 1), (3, [0.5] * 8, 1), (None, [0.25] * 8, None), (4, [0.5] * 16, 1)]
    found = encode_vectors(spark, table(spark, rows))[0].collect()
    # All share one entry a part, which moves to the floored mean of 2048, 2048 and 1024.
    assert sorted((row.vec_id or 0, sum(row.distances)) for row in found) == [
        (0, 8 * (1706 - 1024) ** 2), (3, 8 * (2048 - 1706) ** 2), (3, 8 * (2048 - 1706) ** 2)]
    with pytest.raises(Exception, match="too large"):
        encode_vectors(spark, table(spark, [(1, [1e30] * 8, 1)]))
