"""Web archives (WARC): writing, reading back, and an ordered capture index.

Pages become WARC 1.1 records: a payload that an equal, larger-numbered page
already carries is written as a ``revisit`` of it. Reading an archive yields its
captures as a run sorted by URL key and time. Runs are dealt out by key range,
and each range merges its runs with a loser tree, so the ranges in order hold
every URL's captures in time order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.session import work_folder
from ledgerloom.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
CAPTURES = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64()), ("archive", pa.string()), ("run", pa.int64())])
SORT_KEY = ("url_key", "captured_at", "page_id")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def as_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One WARC record per page, as ``value``.

    ``pages`` has ``page_id``, ``url``, ``html`` and, if known, ``captured_at``
    (else the time of writing). Of equal payloads of at least
    ``min_revisit_bytes``, the page with the largest id is the response. A null
    payload is empty; a null url is left out; repeated rows are written as often.
    """
    time = F.col("captured_at") if "captured_at" in pages.columns else F.current_timestamp()
    payload = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", payload.alias("html"), time.alias("captured_at"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    shared = full.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.coalesce(F.col("page_id") < F.col("first_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.col("bytes")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    refers = F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))
    return full.join(shared, "digest", "left").select("*", block.alias("block")).select(F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(
            F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", url), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", refers),
        _header("WARC-Profile", F.when(
            revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length("block")), F.lit("\r\n"), "block").alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write the pages' records as gzipped WARC files below ``folder``."""
    as_records(pages).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def url_key(url: str | None) -> str:
    """A URL's sort key: host labels from the top domain down, then path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty line, names in lower case."""
    found: dict[str, str] = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def captures_in(content: bytes) -> Iterator[dict[str, Any]]:
    """The captures in one WARC file, gzipped or plain, record by record."""
    plain = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=plain)) if content[:2] == b"\x1f\x8b" else plain
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            if version.strip():
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            continue
        record = _headers(file)
        block = io.BytesIO(file.read(int(record["content-length"])))
        if record.get("warc-type") not in ("response", "revisit"):
            continue
        block.readline()
        http = _headers(block)
        payload = block.read()
        whole = record["warc-type"] == "response"
        url = record.get("warc-target-uri")
        yield {
            "url_key": url_key(url), "captured_at": record["warc-date"], "page_id": _page(record["warc-record-id"]),
            "url": url, "record_type": record["warc-type"],
            "payload_bytes": len(payload) if whole else int(http["content-length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole
            else record["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": _page(record.get("warc-refers-to"))}


def _order(row: dict[str, Any]) -> tuple[str, str, bool, int]:
    return row["url_key"], row["captured_at"], row["page_id"] is not None, row["page_id"] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures below ``folder``; each archive is one run, sorted by :data:`SORT_KEY`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = sorted(captures_in(content.as_py()), key=_order)
                own = {"archive": path.as_py(), "run": int.from_bytes(
                    hashlib.sha1(path.as_py().encode()).digest()[:4], "big", signed=True)}
                for at in range(0, len(rows), 10_000):
                    part = [row | own for row in rows[at : at + 10_000]]
                    yield pa.RecordBatch.from_pylist(part, CAPTURES)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, from_arrow_schema(CAPTURES))


def merge_sorted(runs: list[Iterator[tuple[Any, Any]]]) -> Iterator[Any]:
    """Merge sorted runs of (key, value) with a loser tree; values in key order.

    Every inner node remembers the run that lost there, so the next value costs
    one comparison per level. Equal keys come in the order of the runs.
    """
    n = len(runs)
    heads = [next(run, None) for run in runs]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a][0], a) < (heads[b][0], b)

    winners = [0] * n + list(range(n))
    losers = [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best][1]
        heads[best] = next(runs[best], None)
        node = (best + n) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(captures: DataFrame, ranges: int | None = None) -> DataFrame:
    """Captures in one global order of URL key, time and page.

    Spark cuts the keys into ranges by sampling; a URL with very many captures
    is cut by time. Each range merges the sorted runs that reach it.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list[dict[str, Any]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                runs.setdefault(row["run"], []).append(row)
        # A run cut by Spark into several blocks may arrive out of order; sorting a sorted run is one pass.
        merged = merge_sorted([iter([(_order(row), row) for row in sorted(rows, key=_order)])
                               for _, rows in sorted(runs.items())])
        part: list[dict[str, Any]] = []
        for row in merged:
            part.append(row)
            if len(part) == 10_000:
                yield pa.RecordBatch.from_pylist(part, CAPTURES)
                part = []
        if part:
            yield pa.RecordBatch.from_pylist(part, CAPTURES)

    n = ranges or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.repartitionByRange(n, *SORT_KEY).mapInArrow(merge, captures.schema)


def archive_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back and return the ordered captures."""
    archives = work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return capture_index(read_archives(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "url")
