"""Corpus operations on small rows that each test builds, odd ones included.

All texts, pages, benchmark items and credentials here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (
    bpe, decontamination, html_text, jaccard_join, license_scan, line_dedup, quality_rules, secret_scan,
    substring_dedup, warc)
from ledgerloom.llm.components import connected
from ledgerloom.operators.broadcast import broadcast_checked

random.seed(5)
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ba", "do", "fe", "gu", "hy", "ji")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents 0, 1, ... with clashing extra columns."""
    rows = [(i, text, "s", i, None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words int, value string, key int")


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(120, 1)
    near = base.split()
    near[60] = "changed"
    return [base, None, "", "  \n\t ", base, " ".join(near), "one", "one", "two words", prose(3000, 2),
            prose(40, 3) + " " + " ".join(base.split()[20:50]), "é ñ x y " * 20, "a a a a a a a a " * 10]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)}
    assert connected(spark, spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_the_groups_asked_for(percent):
    random = np.random.default_rng(7)
    for size in (40, 300, 2_000):
        differing = size * (100 - percent) // (100 + percent)  # on each side, right at the bound
        for _ in range(50):
            grams = random.integers(0, 1 << 64, size + differing, dtype=np.uint64)
            keys = [jaccard_join._group_keys(np.sort(part), percent) for part in (grams[:size], grams[differing:])]
            shared = np.intersect1d(*keys)
            levels = np.bincount((shared & np.uint64((1 << jaccard_join.LEVEL_BITS) - 1)).astype(int))
            assert any(count >= jaccard_join._least_shared(jaccard_join._groups(level, percent))
                       for level, count in enumerate(levels) if count)


def test_small_linked_sets_share_a_group():
    random = np.random.default_rng(3)
    for size, first, second in ((10, slice(0, 9), slice(1, 10)), (6, slice(0, 6), slice(0, 5))):
        for _ in range(8_000):
            grams = random.integers(0, 1 << 64, size, dtype=np.uint64)
            a, b = (jaccard_join._group_keys(np.sort(grams[part]), 80) for part in (first, second))
            assert set(a.tolist()) & set(b.tolist())


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_jaccard_components_against_all_pairs(spark, odd_texts, words, percent):
    texts = list(odd_texts)
    for size in (8, 12, 25, 60):  # short and middling texts with one word changed
        for seed in range(12):
            own = prose(size, 100 * size + seed).split()
            texts += [" ".join(own), " ".join([*own[:-1], "end"]), " ".join(own[1:])]
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root):
            break
    found = jaccard_join.jaccard_components(spark, table(spark, texts), words, percent).collect()
    assert {tuple(r) for r in found} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def test_a_cluster_larger_than_a_block_is_multiplied_in_full(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_ROWS", 4)
    texts = table(spark, [prose(60, 4) + f" w{i}" for i in range(25)])
    found = jaccard_join.jaccard_components(spark, texts, 3, 90)
    assert {r.component_id for r in found.collect()} == {0}


def test_only_small_tables_of_ids_are_broadcast(spark, monkeypatch):
    limits = []

    def shuffled(rows, most):
        limits.append(most)
        return broadcast_checked(rows, 0)

    monkeypatch.setattr(jaccard_join, "broadcast_checked", shuffled)
    near = [prose(60, seed) + end for seed in (7, 8) for end in (" one", " two", " two")]
    found = jaccard_join.jaccard_components(spark, table(spark, near), 3, 90).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i // 3 * 3) for i in range(6)}
    assert len(limits) == 2 and max(limits) <= 100_000


@pytest.mark.parametrize("dense_pairs", [0, 3, 10_000])
def test_overlap_counts_by_pairs_and_by_matrices(monkeypatch, dense_pairs):
    monkeypatch.setattr(jaccard_join, "DENSE_PAIRS", dense_pairs)
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 5)
    sets = [np.unique(np.array(random.choices(range(30), k=k), np.uint64)) for k in range(1, 16)]
    counts = jaccard_join._overlaps(sets[:7], sets[7:])
    assert counts.tolist() == [[len(np.intersect1d(a, b)) for b in sets[7:]] for a in sets[:7]]


def test_repeats_against_every_window(spark, odd_texts):
    first, expected = {}, collections.Counter()
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in odd_texts]
    for i, own in enumerate(split):
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    for i, own in enumerate(split):
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        expected[i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    found = substring_dedup.remove_repeats(table(spark, odd_texts)).collect()
    assert collections.Counter((*r[:4], r.kept_text) for r in found) == expected
    assert {r.doc_id: r.longest_repeat for r in found}[4] == 104
    assert substring_dedup.remove_repeats(table(spark, ["x"]).where("false")).count() == 0


def test_benchmark_text_is_found_and_cut(spark, odd_texts):
    items = spark.createDataFrame(
        [("b", " ".join(odd_texts[0].split()[30:45]).upper()), ("a", "Two, WORDS!"), ("c", None), (None, "one"), ("d", "")],
        "item_id string, text string")
    docs = table(spark, [*odd_texts, "before; two... words after"])
    whole = decontamination.find_benchmark_text(spark, docs, items).collect()
    blocks = decontamination.find_benchmark_text(spark, docs, items, block_bytes=20).collect()
    assert sorted(map(str, whole)) == sorted(map(str, blocks))
    found = {r.doc_id: (r["items"], r.hits, r.clean_text) for r in whole}
    assert found[0][:2] == (["b"], [30, 45]) and len(found[0][2].split()) == 105
    assert found[8] == (["a"], [0, 2], "") and found[13] == (["a"], [1, 3], "before;  after")
    assert found[1] == ([], [], None) and found[6][0] == [] and found[9][0] == []
    assert decontamination.find_benchmark_text(spark, docs, items.where("false")).where("size(hits) > 0").count() == 0


def test_index_finds_every_occurrence():
    text = np.array(random.Random(1).choices([0, 1, 2, 3], k=400))
    index = decontamination.FMIndex(text)
    phrases = np.array([(a, b, c) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 9)])
    found = sorted(zip(*map(np.ndarray.tolist, index.find(phrases)), strict=True))
    assert found == sorted((n, i) for n, p in enumerate(phrases.tolist()) for i in range(398)
                           if text[i:i + 3].tolist() == p)


def test_encoding_equals_the_published_tokenizer(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    theirs = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    texts = [*odd_texts, "It's <|endoftext|>ΣΑΣ 漢字😂😂 don'T 12ab", "ha" * 3000, "x<|startoftext|>"]
    for r in bpe.encode_texts(table(spark, texts), bpe.vocabulary_path()).collect():
        ids = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        back = theirs.decode(ids, skip_special_tokens=False)
        assert (r.token_ids, r.n_tokens) == (ids, len(ids))
        assert r.decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_lines_common_on_a_site_go(spark):
    rows = [(i, "a" if i < 30 else None, f"menu\nown {i}\n\nlast {i}", 1) for i in range(40)] + [(99, "b", "menu\nx", 1), (98, "a", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, site int")
    found = {r.doc_id: (r.text, r.n_lines_dropped) for r in line_dedup.drop_boilerplate(spark, docs).collect()}
    assert found[3] == ("own 3\n\nlast 3", 1) and found[35] == ("own 35\n\nlast 35", 1)
    assert found[99] == ("menu\nx", 0) and found[98] == (None, 0) and len(found) == 42


def test_copies_of_an_article_are_one_page(spark):
    article = [prose(12, i) for i in range(900, 915)]
    near = ["\n".join([*article[:14], f"edited {i}"]) for i in range(15)]
    texts = ["menu\n" + text for text in ["\n".join(article)] * 15 + near + [prose(40, i) for i in range(1000, 1070)]]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark, table(spark, texts)).collect()}
    assert found == {i: text.removeprefix("menu\n") for i, text in enumerate(texts)}
    same_id = table(spark, texts).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert line_dedup.drop_boilerplate(spark, same_id.where("key < 15 or key >= 30")).where("text = ''").count() == 0


def test_pages_with_a_long_menu_keep_their_own_lines(spark):
    menu = "\n".join(prose(8, i) for i in range(2000, 2020))
    own = [prose(20, i) for i in range(3000, 3100)]
    docs = table(spark, [f"{menu}\n{text}" for text in own])
    kept = line_dedup.without_site_boilerplate(spark, docs.withColumn("n_chars", F.lit(0).cast("bigint")), "")
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(own))
    assert jaccard_join.one_of_each_component(spark, kept, "").count() == 100


def test_boilerplate_equals_a_plain_count(spark):
    pick = random.Random(12)
    lines = ["", " ", *(f"line {i} " + prose(6, i) for i in range(60))]
    weights = [9, 9, *(60 // (i + 1) + 1 for i in range(60))]
    rows = [(i, pick.choice(["a", "a", "a", None, "b"]),
             "\n".join([*pick.choices(lines, weights, k=pick.randint(0, 5)), prose(80, 5000 + i)])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark, docs, max_share=0.1).collect()}
    pages = collections.Counter(site for _, site, _ in rows)
    counts = collections.Counter((site, line) for _, site, text in rows for line in set(text.split("\n")) if line.strip())
    common = {key for key, n in counts.items() if n >= 5 and n > 0.1 * pages[key[0]]}
    assert len(common) > 5
    assert found == {i: "\n".join(line for line in text.split("\n") if (site, line) not in common) for i, site, text in rows}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é WARC/1.1\r\n\r\n</p>" * 60
    pages = spark.createDataFrame(
        [(1, "http://b.example/x?q=1", long), (2, "http://a.example/", long), (3, None, None), (4, "x\r\ny", "short"),
         (5, "http://www.a.example/", "short"), (6, "http://[bad", long + "!")], "page_id bigint, url string, html string")
    folder = os.path.join(tmp_path, "archives")
    warc.write_archives(pages, folder)
    found = warc.capture_index(warc.read_archives(spark, folder), 3).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    rows = {r.page_id: r for r in found}
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type) == ("revisit", 2, "response")
    for page in pages.collect():
        payload = (page.html or "").encode()
        assert rows[page.page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert rows[page.page_id].payload_bytes == len(payload)


def test_merging_sorted_runs():
    runs = [sorted(random.choices(range(50), k=random.randrange(9))) for _ in range(7)]
    merged = warc.merge_sorted([iter([(x, x) for x in run]) for run in runs])
    assert list(merged) == sorted(x for run in runs for x in run)


TEXT = [f"Paragraph {i} has a good number of plain words in it, so it is text." for i in range(8)]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><body>{}",  # the head is never closed
    '<body><form action="/"><nav><a href="/">Home</a><a href="/x">Other</a></nav><div>{}</div></form>',
    "<body><main><form>{}</form></main>",
    '<body><nav><a href="/">Home</a><main>{}</main>',  # the menu is never closed
    '<body><nav><ul><li><a href="/">Home</a><li><a href="/x">Other</a></ul><div>{}</div>'])
def test_valid_pages_give_their_whole_article(page):
    assert html_text.main_text(page.format("".join(f"<p>{text}" for text in TEXT))) == "\n\n".join(TEXT)


def test_headings_and_linked_paragraphs_stay():
    body = "".join(f"<p>{text}</p>" for text in TEXT)
    found = html_text.main_text(
        f'<div><div class="post-header"><h1>A title</h1></div>{body}<p><a href="/x">A linked line</a></p>{body}</div>')
    assert found == "\n\n".join(["A title", *TEXT, "A linked line", *TEXT])


@pytest.mark.parametrize("element", ["div", "article", "nav", 'div class="ad"'])
def test_deep_pages_take_no_longer_than_flat_ones(element):
    begin = time.process_time()
    html_text.main_text(f"<{element}>a" * 8000)
    assert time.process_time() - begin < 1


def test_no_documents_have_no_secrets(spark):
    labelled = spark.createDataFrame([], "text string, is_secret int")
    model = secret_scan.train(labelled)
    # A made-up credential.
    docs = table(spark, ['token = "0123456789abcdef0123456789abcdef"', None])
    assert secret_scan.find_secrets(docs, model).count() == 0
    assert secret_scan.find_secrets(docs.limit(0), model).count() == 0


def test_main_text_without_the_rest():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies to make this page better for you and for us.</div>
      <article><h1>Caf&eacute;</h1><p>First   long paragraph of the <b>article</b>,<br>with a break in it.<p>Short.
      <div class="advert">Buy this now, it is very good and cheap.</div><ul><li>A point</ul></article>
      <section id="comments"><p>I liked this article very much indeed, thank you.</p></section><footer>&copy;</footer>"""
    assert html_text.main_text(page) == (
        "Café\n\nFirst long paragraph of the article, with a break in it.\n\nShort.\n\nA point")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just text")] == ["", "", "", "just text"]


def test_names_of_elements_around_the_article_do_not_count():
    body = "<p>The first long paragraph of this page.<p>And the second long paragraph of it."
    menu = '<div class="menu">Some menu</div>'
    comments = '<div id="comments"><article><p>A comment that is quite a bit longer than the page, word for word, is it not?</article></div>'
    text = "The first long paragraph of this page.\n\nAnd the second long paragraph of it."
    assert html_text.main_text(f'<div class="content-sidebar-wrap">{menu}<main>{body}</main>{comments}</div>') == text
    assert html_text.main_text(f'<div class="social"><article>{body}</article></div>{menu}') == text
    assert html_text.main_text(f'<div id="page" class="has-sidebar">{menu}<div>{body}</div></div>') == text
    assert html_text.main_text(f"<article>{body}</article>{comments}") == text


def test_linked_blocks_of_an_article_and_leads_beside_the_text_stay():
    long = " ".join(["A sentence of the long text."] * 30)
    assert html_text.main_text(f'<article><h1><a href="/x">Headline</a></h1><p>{long}<ul><li><a href="/y">Source</a></ul></article>') \
        == f"Headline\n\n{long}\n\nSource"
    lead = "The lead of this text stands in an element of its own."
    assert html_text.main_text(f"<div><div><p>{lead}</div><div><p>{long}</div></div>") == f"{lead}\n\n{long}"


def test_page_table_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<p>one  two</p>", "old"), (1, "u", "<p>one  two</p>", "old"), (None, None, None, None)],
        "page_id bigint, url string, html string, text string")
    found = html_text.extract_text(pages)
    assert found.dtypes == [("page_id", "bigint"), ("url", "string"), ("text", "string"), ("n_chars", "bigint")]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", "one two", 7)] * 2 + [(None, None, "", 0)]


def test_quality_counts_and_rules(spark, odd_texts):
    good = [prose(80, i) for i in range(200)]
    bad = [" ".join(f"{w}***" for w in prose(80, i + 500).split()) for i in range(100)]
    docs = table(spark, [*good, *bad, *odd_texts])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(300) if i % 3], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality_rules.judge(spark, docs, labels).collect()}
    held_out = [found[i].kept == (i < 200) for i in range(0, 300, 3)]
    assert sum(held_out) >= 0.97 * len(held_out)
    last = found[300 + len(odd_texts) - 1]
    assert (last.n_words, last.n_repeat_words, last.base_failed) == (80, 80, True)
    assert found[301].n_words == 0 and found[301].base_failed and not found[301].kept
    assert quality_rules.judge(spark, docs, labels.where("false")).where("kept and base_failed").count() == 0


def test_rare_bad_texts_are_told_by_a_statistic_that_good_ones_share(spark):
    rows = [(i, int(i >= 30), *[0.5 if i < 30 and name == "symbols_per_word" else 0.0 for name in quality_rules.STATISTICS])
            for i in range(3000)]
    labelled = spark.createDataFrame(rows, ["doc_id", "quality", *quality_rules.STATISTICS])
    rules = quality_rules.learn_rules(labelled)
    assert [[c.statistic for c in rule.conditions] for rule in rules] == [["symbols_per_word"]]


def test_a_rejected_text_takes_no_other_with_it(spark, tmp_path):
    rows = [(None, prose(80, 1)), (None, "too short"), (7, prose(80, 2)), (7, "short too"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    kept = quality_rules.keep_good_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2]], key=str)


def test_licence_notices(spark, odd_texts):
    texts = [*odd_texts, prose(30, 8) + ". Released under the MIT License. " + prose(30, 9),
             "LICENSED under the Apache license version 2.0", "the license of the software"]
    found = license_scan.find_notices(table(spark, texts)).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(13, "MIT", 30), (14, "Apache-2.0", 0)}
    assert license_scan.collision_probability(0.6) > 0.97


def test_every_key_like_run_of_a_word_is_a_candidate(spark):
    key, other = (hashlib.sha1(x).hexdigest() for x in (b"made up", b"for this test"))
    texts = [f"export AWS_SECRET_ACCESS_KEY={key}", f"see https://host.example/team/project/download?token={key} now",
             f'{{"first_one":"{key}","second":"{other}=="}}']
    found = collections.defaultdict(list)
    for r in secret_scan.candidates(table(spark, texts), "doc_id").orderBy("doc_id", "word", "run").collect():
        found[r.doc_id].append(r.secret)
    assert found == {0: ["AWS_SECRET_ACCESS_KEY=", key], 1: ["example/team/project/download", key], 2: [key, other + "=="]}


def test_a_notice_without_its_first_word_in_a_later_row(spark):
    notice = license_scan.NOTICES["GPL-3.0"][1].replace("This program", "Foobar")
    found = license_scan.find_notices(table(spark, [prose(50, 8), notice, prose(50, 9)]).coalesce(1)).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in found] == [(1, "GPL-3.0", 0)]


def test_secrets_are_told_from_look_alikes(spark):
    def finding(i):
        digest = hashlib.sha1(str(i).encode()).hexdigest()
        made = f'token = "{digest}"' if i % 2 else f"commit {digest}"
        return f"{prose(5, i)} {made} {prose(5, -i)}", i % 2

    labelled = spark.createDataFrame([finding(i) for i in range(300)], "text string, is_secret int")
    held_out = table(spark, [finding(i)[0] for i in range(1000, 1100)] + [None, ""])
    found = {r.doc_id for r in secret_scan.find_secrets(held_out, secret_scan.train(labelled)).collect()}
    assert len(found ^ set(range(1, 100, 2))) <= 5
