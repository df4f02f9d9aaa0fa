"""Corpus operators against brute-force versions on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from trendstream.llm import near_duplicates
from trendstream.llm.decontamination import benchmark_hits
from trendstream.llm.licenses import NOTICES, Scanner, license_notices
from trendstream.llm.main_text import blocks, extract_main_text, main_container, text_in
from trendstream.llm.mixing import earliest_deadline_first, interleave, schedule
from trendstream.llm.near_duplicates import near_duplicate_groups
from trendstream.llm.outliers import quality
from trendstream.llm.repeated_passages import remove_repeated_passages
from trendstream.llm.toxicity import score, train
from trendstream.llm.warc import read_archive, write_archive
from trendstream.operators.components import connected_components
from trendstream.session import new_run_dir


def _words(seed: int, n: int) -> list[str]:
    return [hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:1 + (i * 7 + seed) % 6]
            for i in range(n)]


LONG = " ".join(_words(1, 300))
NEAR = " ".join(w if i % 97 else "changed" for i, w in enumerate(_words(1, 300)))
PASSAGE = " ".join(_words(2, 80))

# Odd rows: null, empty, blank, one word, repeated rows, a null source, non-Latin text.
TEXTS = [
    (1, LONG, "en", "a"), (2, LONG, "en", "a"), (3, NEAR, "en", None), (3, NEAR, "en", None),
    (4, " ".join(_words(5, 60)) + " " + PASSAGE + " " + " ".join(_words(6, 60)), "de", "b"),
    (5, " ".join(_words(7, 50)) + "\n" + PASSAGE + " " + " ".join(_words(8, 50)), "de", "b"),
    (6, None, None, "b"), (7, "", "fr", ""), (8, " \n\t", "fr", "c"), (9, "word", "fr", "c"),
    (None, PASSAGE, "en", "c"), (10, "語 言 " * 40, "zh", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """With extra columns whose names clash with those of results."""
    rows = [(*t, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, slot int, removed string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + \
        [(200, 200), (None, 5), (301, 300), (300, 301)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == \
        {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)} | {(300, 300), (301, 300)}


def _linked_groups(texts):
    """Shingle sets by id, and the smallest id that links of 80 percent reach."""
    def shingles(text):
        w = re.findall(r"[^ \t\n\v\f\r]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sets, label


def test_near_duplicates_match_set_similarity(docs, empty):
    sets, label = _linked_groups([t[:2] for t in TEXTS])
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == \
                (len(sets[r.doc_id]), label[r.doc_id], r.doc_id == label[r.doc_id])
    assert label[2] == 1 and label[3] == 1
    assert near_duplicate_groups(empty).count() == 0


def test_a_large_family_near_the_threshold_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 40)
    monkeypatch.setattr(near_duplicates, "PER_COPY", 7)
    base, rows = _words(1, 200), []
    for i in range(150):
        # One to seven changed words: many pairs lie just above or below 80 percent.
        changed = {(i * 31 + k * (17 + i % 5)) % 200 for k in range(1 + i % 7)}
        rows.append((i, " ".join(f"new{i % 40}x{j}" if j in changed else w
                                 for j, w in enumerate(base))))
    _, label = _linked_groups(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == label
    assert 1 < len(set(label.values())) < 150


def test_passages_are_cut_with_their_offsets(docs, empty):
    original = {i: t for i, t, *_ in TEXTS}
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        if r.text is not None and r.doc_id is not None:
            rest, at = "", 0
            for span in r.removed:
                rest, at = rest + original[r.doc_id][at:span.start], span.end
            assert rest + original[r.doc_id][at:] == r.text
    by_id = {r.doc_id: r for r in rows}
    assert PASSAGE in by_id[4].text and by_id[1].text == LONG
    kept = set(by_id[5].text.split())
    assert len(set(PASSAGE.split()) & kept) < 35 and set(_words(7, 40)) <= kept
    assert by_id[6].text is None and by_id[2].text == ""
    assert remove_repeated_passages(empty).count() == 0


def test_exactly_the_shared_words_of_long_enough_passages_go(spark):
    rows, expected = [], {}
    for i, n in enumerate([40, 49, 50, 51, 52, 60] * 8):
        shared, place = [f"s{i}x{j}" for j in range(n)], i // 6 % 4
        own = [[f"{side}{i}x{j}" for j in range(30)] for side in "abcd"]
        before, after = own[2] * (place in (1, 2)), own[3] * (place in (2, 3))
        rows += [(i, " ".join(own[0] + shared + own[1])), (1000 + i, " ".join(before + shared + after))]
        expected[1000 + i] = before + shared * (n < 50) + after
    # Two halves from different earlier documents are no passage of either.
    halves = [[f"h{k}x{j}" for j in range(30)] for k in range(2)]
    rows += [(500, " ".join(halves[0])), (501, " ".join(halves[1])), (2000, " ".join(sum(halves, [])))]
    expected[2000] = sum(halves, [])
    # An earlier, shorter quotation does not hide the longer passage around it.
    long = [f"q{j}" for j in range(100)]
    rows += [(600, " ".join(long[35:65])), (601, " ".join(long)), (2001, " ".join(["x", *long, "y"]))]
    expected[2001] = ["x", "y"]
    rows.append((2002, "la " * 200))
    expected[2002] = ["la"] * 50
    found = {r.doc_id: r.text.split() for r in remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i] for i in expected} == expected
    assert all(found[i] == t.split() for i, t in rows if i < 1000)


def test_repeated_lines_go_whatever_stands_around_them(spark):
    """Against plain counting of lines, in the order of documents and lines."""
    rng = random.Random(8)
    # Lines of 3 to 30 words, too short for a passage; blank lines and other spacing and case between.
    lines = [" ".join(_words(100 + i, rng.choice([3, 9, 10, 11, 30]))) for i in range(40)]
    rows = [(i, "\n".join(rng.choice([str.upper, str, lambda x: f"  {x}\t"])(rng.choice(lines))
                          if rng.random() < 0.4 else f"own {i} {j} " + "x " * 12 + str(rng.random())
                          for j in range(6))) for i in range(150)]
    seen, expected = set(), {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            words = tuple(line.lower().split())
            if len(words) < 10 or words not in seen:
                kept += words
            seen.add(words)
        expected[i] = kept
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")
                                     .repartition(4), min_words=1000, line_words=10).collect()
    assert {r.doc_id: r.text.lower().split() for r in found} == expected


def test_benchmark_hits_match_a_direct_search(spark, docs, empty):
    items = [(1, " ".join(_words(2, 80)[10:40])), (2, "word"), (3, None), (4, "..."),
             (5, " ".join(_words(9, 30)))]
    table = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    def expected(text):
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for i in range(max(1, len(w) - 9) if w else 0):
                for at in range(len(own)):
                    if own[at:at + len(w[i:i + 10])] == w[i:i + 10]:
                        hit |= set(range(at, at + len(w[i:i + 10])))
                        found.add(str(item))
        return len(own), len(hit), sorted(found)

    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"])
                 for r in benchmark_hits(docs, table).collect())
    assert got == sorted((i or 0, *expected(t)) for i, t, *_ in TEXTS)
    assert benchmark_hits(empty, table).count() == 0
    assert not benchmark_hits(docs, table.limit(0)).filter("contaminated").count()


def test_quality_rejects_what_differs_from_its_source(spark, empty):
    clean = [(i, " ".join(_words(i, 80 + i % 40)), "en", "a") for i in range(300)]
    odd = [(1000, " ".join(w + "$$$ ###" for w in _words(1, 80)), "en", "a"),
           (1001, "again and again " * 40, "en", "a"), (1002, None, None, None), (1003, "", "", "a")]
    found = {r.doc_id: r for r in quality(spark.createDataFrame(
        clean + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept for i in range(300))
    assert not any(found[i].kept for i in (1000, 1001, 1002, 1003))
    assert not found[1000].base_failed and found[1001].base_failed
    assert quality(empty).count() == 0


def test_a_small_source_leans_on_its_language(spark):
    rows = [(i, " ".join(_words(i, 90)), "en", "large" if i < 300 else f"small{i % 3}") for i in range(309)]
    # Made-up junk that makes up a source of its own, and half of another one.
    rows += [(i, " ".join(w + "$$$ ###" for w in _words(i, 90)), "en", source)
             for i, source in ((400, "alone"), (401, "pair"))] + [(402, " ".join(_words(402, 90)), "en", "pair")]
    found = quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.filter("NOT kept").collect()} == {400, 401}


def test_small_languages_are_not_judged_by_other_scripts(spark):
    cyrillic = str.maketrans("0123456789abcdef", "абвгдежзиклмнопр")
    rows = []
    for k, lang in enumerate(["en", "de", "fr", "it", "ru"]):
        for i in range(15 if lang == "ru" else 60):
            words = [w.translate(cyrillic) if lang == "ru" else w.capitalize() if j % 3 else "Word"
                     for j, w in enumerate(_words(100 * k + i, 90))]
            rows.append((1000 * k + i, " ".join(words), lang, "a"))
    found = quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.filter("NOT kept").count() == 0


@pytest.mark.parametrize("weights", [[5, 3, 1], [1, 1, 1], [1000, 1, 1, 1], [7], [1] * 5000,
                                     [10 ** 6 // (i + 1) for i in range(300)]])
def test_no_source_is_ever_a_block_off_its_weight(weights):
    total, turns = sum(weights), 20_000
    served = [0] * len(weights)
    blocks = [turns * w // total + 1 for w in weights]
    for source, block, release, deadline, slot in earliest_deadline_first(weights, blocks):
        assert release <= slot < deadline and block == served[source]
        assert abs(block - slot * weights[source] / total) < 1
        served[source] += 1
        assert abs(served[source] - (slot + 1) * weights[source] / total) < 1
    assert served == blocks


@pytest.mark.parametrize("explicit", [False, True])
def test_thousands_of_sources_are_mixed(spark, explicit):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 99).alias("text"),
                                      (F.col("id") % 5000).cast("string").alias("source"))
    weights = {str(i): 1.0 for i in range(5000)} if explicit else None
    turns = schedule(docs, weights, block_chars=100).collect()
    # Each source has five blocks, one in every 5,000 turns.
    assert {(r.source, r.slot // 5000) for r in turns} == {(str(i), k) for i in range(5000) for k in range(5)}
    assert sorted(r.slot for r in turns) == list(range(25_000))


def test_mixing_keeps_every_row(docs, empty):
    turns = schedule(docs, block_chars=200).collect()
    assert all(r.release <= r.slot < r.deadline for r in turns)
    rows = interleave(docs, weights={"a": 2.0, "b": 1.0}, block_chars=200).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == \
        sorted((i or 0, t or "") for i, t, *_ in TEXTS)
    assert interleave(empty).count() == 0


def test_archives_give_back_what_was_written(spark):
    pages = [(3, "http://a.example/x y", "same"), (1, None, "same"), (2, "http://b.example/", None),
             (4, "http://b.example/", ""), (None, "http://c.example/", "é\r\n\r\nx"), (5, "u", "own")]
    folder = new_run_dir(spark, "warc")
    index = write_archive(spark.createDataFrame(pages, "id long, url string, payload string"), folder)
    rows = read_archive(index, folder).collect()
    got = {r.record_id: r for r in rows}
    assert len(rows) == len(pages)
    for i, _, text in pages:
        data = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        r = got[f"urn:record:{i}"] if i else next(
            r for r in rows if r.record_id.startswith("urn:uuid:"))
        assert (r.digest, r.payload_bytes) == (digest, len(data))
        assert r.payload == (None if i in (3, 4) else data)
    assert got["urn:record:3"].refers_to == "urn:record:1"
    assert got["urn:record:4"].refers_to == "urn:record:2"
    assert write_archive(spark.createDataFrame([], "id long, url string, payload string"),
                         new_run_dir(spark, "warc")).count() == 0


def test_hosts_agree_on_the_article(spark):
    page = ("<html><head><title>t</title></head><body><div class='menu'><a href=/>Home</a></div>"
            "<div class='post n{0}'><h1>Title {0}</h1><p>First &amp; <b>best</b>\n paragraph of the "
            "article<p>Second paragraph, quite long too</div><div class=comments><p>Nice!</div>"
            "<script>'</p>'</script></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + \
        [(7, None, None), (8, "http://h.example/8", ""), (9, "//", "<p>only <i>text")]
    found = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Title 3\n\nFirst & best paragraph of the article\n\n" \
                            "Second paragraph, quite long too"
    assert found[3].n_chars == len(found[3].text)
    assert (found[7].text, found[8].text, found[9].text) == ("", "", "only text")


def test_headline_and_lead_outside_the_body_text_stay():
    body = "<p>" + "A sentence of the article. " * 20 + "</p>"
    whole = ["Title", "The lead.", "A sentence"]
    for page in (f"<article><h1>Title</h1><p>The lead.</p><div class=entry-content>{body}</div></article>",
                 f"<div class=post><div class=top><h1>Title</h1></div><p>The lead.</p><div>{body}</div></div>"):
        found = blocks(f"<body><div class=page>{page}<div class=blurb><p>Other</p></div></div></body>")
        path, _ = main_container(found)
        assert [t[:10].strip() for t in text_in(found, path).split("\n\n")] == whole
    # One teaser under the host's usual path does not replace the article of another template.
    found = blocks(f"<body><div class=story><h1>Title</h1>{body}</div><div class=post><p>Teaser</p></div>")
    assert text_in(found, ">body>div.post").startswith("Title")


def test_a_wrapper_of_the_article_is_not_beside_it():
    text = "<h1>Title</h1><p>" + "A sentence of the article. " * 20 + "</p>"
    side = "<div class=sidebar><p>Beside</p></div><div class=comments><p>Nice!</p></div>"
    for page in (f"<body><form action=x.aspx>{text}{side}</form></body>",
                 f"<body><div class='site has-sidebar'><article>{text}</article>{side}</div></body>"):
        assert [b.text[:10] for b in blocks(page) if not b.aside] == ["Title", "A sentence"]
    # A long discussion does not become the article.
    page = f"<body><h1>Short</h1><p>News</p><div class=comments>{text[14:] * 5}</div></body>"
    assert [b.text for b in blocks(page) if not b.aside] == ["Short", "News"]


def test_license_notices_are_told_apart_by_their_wording(spark):
    rows = [(1, "Intro. Licensed under CC BY-NC 4.0. More."), (2, "Licensed under CC BY-SA 4.0."),
            (3, "This work is licensed under the GNU General Public License, version 2."),
            (4, "A driving licence is needed."), (5, None), (6, "")]
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == \
        [(1, "CC-BY-NC-4.0"), (2, "CC-BY-SA-4.0"), (3, "GPL-2.0")]
    first = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][first.start:first.end] == "Licensed under CC BY-NC 4.0"


def test_every_license_of_a_sentence_or_list_is_found():
    scanner = Scanner(NOTICES, 0.1)
    for text, expected in {
        "Licensed under the MIT License or the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "Licensed under the MIT License\nLicensed under CC BY-SA 3.0\nAll rights reserved":
            ["MIT", "CC-BY-SA-3.0", "All-rights-reserved"],
        "Released under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        "Distributed under the Eclipse Public License v2.0.": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\nPreamble": ["AGPL-3.0"],
        "I prefer the MIT License to others.": [],
    }.items():
        assert [x["license"] for x in scanner.scan(text)] == expected, text


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, " ".join(_words(i % 50, 30)) + (" vile nasty" if i % 5 == 0 else ""))
            for i in range(600)] + [(9999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.filter("doc_id < 400").select(
        "doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("other"),
        (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    names = ["other", "toxic"]
    scored = score(docs, train(docs, labels, names), names).filter("doc_id >= 400").collect()
    assert all((r.toxic >= 0.5) == (r.doc_id % 5 == 0) for r in scored if r.doc_id < 9999)
    assert len(scored) == 201
    assert score(docs, train(docs, labels.limit(0), names), names).count() == len(rows)


def test_benchmark_hits_among_very_repetitive_texts(spark):
    # Two words only, so that runs repeat inside most windows.
    rng = random.Random(12)

    def text(n):
        return " ".join(rng.choice(["a", "b"]) for _ in range(n))

    items = [(i, text(rng.choice([4, 9, 10, 12, 20]))) for i in range(8)]
    rows = [(i, text(rng.randrange(60))) for i in range(120)]
    found = benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string")).collect()
    for r in found:
        own, hit, names = dict(rows)[r["doc_id"]].split(), set(), set()
        for item, t in items:
            w = t.split()
            for i in range(max(1, len(w) - 9)):
                window = w[i:i + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        assert (r["n_hit"], r["items"]) == (len(hit), sorted(names))
    assert len(found) == len(rows)


def test_short_forms_and_texts_without_sentences():
    scanner = Scanner(NOTICES, 0.1)

    def found(text):
        return [(x["license"], text[x["start"]:x["end"]]) for x in scanner.scan(text)]

    assert found("# SPDX-License-Identifier: Apache-2.0\nimport x") == \
        [("Apache-2.0", "SPDX-License-Identifier: Apache-2.0")]
    assert found("This project is MIT licensed") == [("MIT", "MIT licensed")]
    assert found("a licensed plumber and 2 licensed drivers") == []
    # Notices at any distance in one endless sentence, also where stretches meet.
    notice = "licensed under the MIT License"
    for gap in (10, 900, 985, 1990, 30_000):
        assert found(("word " * gap + notice + " ") * 3) == [("MIT", notice)] * 3


def test_the_notice_that_saves_most_is_confirmed_first():
    words = [w.translate(str.maketrans("0123456789", "ghijklmnop")) for w in _words(77, 40)]
    near, exact = " ".join([*words[:5], "other", *words[6:]]), " ".join(words) + " license"
    scanner = Scanner({"A-near": [near + " license"], "B-exact": [exact]}, 0.2)
    assert [x["license"] for x in scanner.scan(exact)] == ["B-exact"]
    # With savings turned around, the other would come first: both pass the comparison.
    plain = scanner.packer
    scanner.packer = lambda text: plain(exact if text != exact else near)
    scanner.best.cache_clear()
    assert [x["license"] for x in scanner.scan(exact)] == ["A-near"]
