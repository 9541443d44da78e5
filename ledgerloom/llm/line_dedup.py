"""Line deduplication by a line's frequency within its site.

For each site, the pages that contain a line are divided by the site's pages.
Lines above a ratio are boilerplate there and are dropped from its texts; the
same line stays on sites where it is rare. Pages with the same text are one page.

An article is not boilerplate because it was copied with small changes, so near copies
count once for a line. A page may be a copy if at least 80 % of its text are lines above
the ratio. Such pages are told apart by a marker: the line that comes first in an order by
hash, in which long lines tend to be early. Copies share it unless just that line was
changed; of several orders, the one with the fewest markers counts. Lines on more than half
of a site's pages are left out of all this, so pages with a common menu are told apart by
what else they have. A menu on fewer pages is not: where a section's pages consist of
little else, they count as copies and the menu stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import bind
from ledgerloom.operators.broadcast import broadcast_checked
from ledgerloom.sinks.stored import StoredTable
from ledgerloom.sources.tables import read_table

MAX_SHARE = 0.02
MIN_PAGES = 5
#: Share of a page's text in frequent lines from which it may be a copy.
COPIED_SHARE = 0.8
#: Orders in which pages look for their marker.
ORDERS = 3
BROADCAST_LINES = 200_000


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _place(order: int) -> Column:
    """A line's place in an order by hash; a line twice as long is twice as likely to be first."""
    share = (F.pmod(F.xxhash64("digest", F.lit(order)), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    return -F.log(share) / F.col("length")


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the digests of lines found on more than ``max_share`` of its pages.

    A line counts once a page, and once for all near copies of a page. Lines without
    a word never count. A site has at most (mean lines per page) / ``max_share`` such
    lines, so its array is small. ``min_pages`` is the least number of pages a line
    must be on. Pages without a site form one site.
    """
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    distinct = F.transform(F.array_distinct(with_words), lambda line: F.struct(
        _digest(line).alias("digest"), F.length(line).alias("length")))
    stored = StoredTable(docs.select(F.col(site).alias("site"), F.xxhash64(site, text).alias("page"),
                                     F.explode_outer(distinct).alias("line"))
                         .select("site", "page", "line.*").distinct(), "site-lines")
    lines = stored.read()
    pages = broadcast_checked(lines.select("site", "page").distinct().groupBy(F.col("site").alias("of"))
                              .agg(F.count("*").alias("pages")))
    counts = lines.where("digest is not null").groupBy("site", "digest").agg(F.count("*").alias("on_pages"))
    frequent = StoredTable(counts.join(pages, counts["site"].eqNullSafe(pages["of"]))
                           .where((F.col("on_pages") >= min_pages) & (F.col("on_pages") > max_share * F.col("pages")))
                           .select("of", F.col("digest").alias("frequent"), "on_pages", "pages"), "frequent-lines")
    few = broadcast_checked(frequent.read(), BROADCAST_LINES)
    known = lines.join(few, lines["site"].eqNullSafe(few["of"]) & (lines["digest"] == few["frequent"]), "left")

    counts_for_copies = F.coalesce(2 * F.col("on_pages") <= F.col("pages"), F.lit(True))
    size = F.sum(F.when(counts_for_copies, F.col("length")))
    copied = F.sum(F.when(counts_for_copies & F.col("frequent").isNotNull(), F.col("length")))
    markers = known.groupBy(F.col("page").alias("marked")).agg(
        (copied >= COPIED_SHARE * size).alias("copied"),
        *[F.min_by("digest", F.when(counts_for_copies, _place(order))).alias(f"marker_{order}") for order in range(ORDERS)])
    itself = F.col("page").cast("string").cast("binary")
    different = [F.count_distinct(F.when(F.col("copied"), F.col(f"marker_{order}")).otherwise(itself))
                 for order in range(ORDERS)]
    found = known.where("frequent is not null").join(markers, F.col("page") == F.col("marked")) \
        .groupBy("site", "digest", "pages").agg(F.least(*different).alias("on_pages")) \
        .where((F.col("on_pages") >= min_pages) & (F.col("on_pages") > max_share * F.col("pages")))
    boilerplate = StoredTable(found.groupBy("site").agg(F.collect_list("digest").alias("digests")), "boilerplate-lines")
    stored.drop()
    frequent.drop()
    return boilerplate.read()


def drop_boilerplate(spark: SparkSession, docs: DataFrame, site: str = "source", text: str = "text",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_lines_dropped``.

    All rows and columns stay; the other lines keep their order. A text made of
    boilerplate alone becomes empty; a null text stays null and drops nothing.
    """
    common = boilerplate_lines(docs, site, text, max_share, min_pages).select(F.col("site").alias("_site"), F.col("digests").alias("_digests"))
    size = common.agg(F.coalesce(F.sum(F.size("_digests")), F.lit(0))).first()[0]
    if size <= BROADCAST_LINES:
        common = F.broadcast(common)
    joined = docs.join(common, docs[site].eqNullSafe(common["_site"]), "left")
    split = bind(F.split(text, "\n"), lambda lines: bind(
        F.filter(lines, lambda line: ~F.array_contains("_digests", _digest(line))),
        lambda kept: F.struct(F.array_join(kept, "\n").alias("text"),
                              (F.size(lines) - F.size(kept)).alias("dropped"))))
    changed = F.when(F.col("_digests").isNotNull() & F.col(text).isNotNull(), split)
    kept = [name for name in docs.columns if name not in (text, "n_lines_dropped")]
    return joined.select(*[docs[name] for name in kept], docs[text].alias("_text"), changed.alias("_changed")) \
        .select(*[F.coalesce("_changed.text", "_text").alias(text) if name == text else F.col(f"`{name}`")
                  for name in docs.columns if name != "n_lines_dropped"],
                F.coalesce("_changed.dropped", F.lit(0)).alias("n_lines_dropped"))


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its site's boilerplate lines dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(spark, docs)


def without_site_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the boilerplate lines of their source; the same columns."""
    return drop_boilerplate(spark, docs).withColumn("n_chars", F.length("text").cast("bigint")) \
        .select(*docs.columns)
