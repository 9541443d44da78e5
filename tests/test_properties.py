"""Property checks: fingerprint encoding and the reject partition law."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.fingerprint import fingerprint
from ledgerloom.sources.landing import parse_account_lines

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FFF),
                                     max_size=6))


def _encode(values):
    return "".join("N" if v is None else f"{len(v)}:{v}" for v in values)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=60))
def test_fingerprint_matches_encoding_and_separates_tuples(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = df.select("a", "b", "c", fingerprint([F.col("a"), F.col("b"), F.col("c")]).alias("h"))
    seen = {}
    for r in got.collect():
        values = (r["a"], r["b"], r["c"])
        assert r["h"] == hashlib.md5(_encode(values).encode("utf-8")).hexdigest()
        assert seen.setdefault(r["h"], values) == values


FIELD = st.sampled_from(["", "1", "x4", "ann", '"a, b"', "10.50", "oops", "2020-01-31",
                         "2020-02-30", "-3", '"say ""hi"""'])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=0, max_size=9), min_size=1, max_size=80))
def test_every_line_is_accepted_rejected_or_empty(spark, lines):
    text = [",".join(fields) for fields in lines]
    df = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(text)],
                               "file_id bigint, line_no int, text string")
    parsed = parse_account_lines(df).collect()
    assert len(parsed) == sum(1 for t in text if t != "")
    cols = ["id", "name", "email", "country", "amount", "opened_on", "status"]
    for r in parsed:
        empty = all(r[c] is None for c in cols)
        accepted = not r["malformed"] and r["id"] is not None
        rejected = not accepted and not empty
        assert [accepted, rejected, empty].count(True) == 1
        assert not (accepted and empty)
