"""Main texts and languages of web pages.  All pages and sentences are made up for the tests."""

from __future__ import annotations

import html
import random
import time

import pytest

from trendstream.llm.languages import page_language
from trendstream.llm.main_text import blocks, extract_main_text, main_container, text_in

SENTENCE = "A sentence of the article that is long enough to count. "


def _text(page):
    found = blocks(page)
    own = main_container(found)
    return text_in(found, own and own[0]).split("\n\n")


@pytest.mark.parametrize("name", ["search", "side-by-side", "related", "menu", "discussion", "social"])
def test_a_name_alone_does_not_take_a_section_out(name):
    page = f"<body><article><h1>Title</h1><p>{SENTENCE * 9}</p><div class={name}><p>{SENTENCE}</p></div>" \
           "</article></body>"
    assert _text(page)[2:] == [SENTENCE.strip()]


@pytest.mark.parametrize("extra", [
    "<div class=related><p>See <a href=x>this other article</a></div>",
    "<div class=search><p>Find <input name=q></div>",
    "<section class=discussion><div class=entry><b class=author>Ann</b><p>I agree.</div></section>",
    "<div class='user-feedback'><p><time>Monday</time> Nice text!</div>",
    "<div class=comments><p>Nice!</div>", "<div class='ad box'>Buy now</div>", "<form>Your name</form>"])
def test_what_stands_beside_the_article_goes(extra):
    page = f"<body><article><h1>Title</h1><p>{SENTENCE * 9}</p>{extra}<p>The end.</p></article></body>"
    assert _text(page) == ["Title", (SENTENCE * 9).strip(), "The end."]


def test_white_space_and_character_references():
    page = "<p>super<wbr>cali&shy;fragi <b>lis</b>tic&nbsp;&#x41;\n\t&amp;amp; a<br>b &lt;p&gt;</p>"
    assert _text(page) == ["supercali­fragi listic A &amp; a b <p>"]


def test_articles_come_back_whole(spark):
    """Pages are made from known texts, so the result is known to the letter."""
    rng = random.Random(6)
    letters = "abc éß語&<>\"' "

    def words(n):
        return " ".join("".join(rng.choices(letters, k=30)).split() or ["x"]) + " " + "word " * n

    rows, expected = [], {}
    for i in range(120):
        texts = [" ".join(words(rng.randrange(3, 40)).split()) for _ in range(rng.randrange(1, 9))]
        body = "".join(f"<{t}>{html.escape(x)}" + rng.choice(["", f"</{t}>"]) if t == "p" else
                       f"<{t}>{html.escape(x)}</{t}>"
                       for t, x in ((rng.choice(["p", "div", "h2", "blockquote"]), x) for x in texts))
        site = ["<div class=box><article>{}</article></div>", "<main>{}</main>", "<div class='post p{1}'>{0}</div>"]
        page = f"<body><nav><a href=/>Home</a></nav><div class=ad>Buy {i}</div>" \
               f"{site[i % 3].format(body, i)}<footer>The end of {i}</footer></body>"
        rows.append((i, f"http://host{i % 3}.example/{i}", page, "x"))
        expected[i] = "\n\n".join(texts)
    found = extract_main_text(spark.createDataFrame(
        rows, "page_id long, url string, html string, text string").repartition(5)).collect()
    assert {r["page_id"]: r["text"] for r in found} == expected
    assert all(r["n_chars"] == len(r["text"]) for r in found)


@pytest.mark.parametrize("page", ["<div>" * 200_000 + "x", "<b>" * 50_000 + "<p>x" * 50_000,
                                  "<div class=ad>" * 100_000 + "x", "<div>" * 50_000 + "<td>x" * 50_000,
                                  "<a>" * 50_000 + "</i>" * 50_000])
def test_deep_pages_take_seconds(page):
    began = time.monotonic()
    _text(page)
    assert time.monotonic() - began < 30


LETTERS = {"aa": "abcde", "bb": "uvxyz"}


def _sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(n))


def test_languages_from_every_kind_of_evidence(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame(
        [(_sentence(rng, lang), code) for lang, code in (("aa", "aa"), ("aa", "AA-xx"), ("bb", "bb")) * 20]
        + [(None, "aa"), ("text", None), ("text", "no language at all")], "text string, lang string")
    rows = [(i, f"http://{lang}.example.{lang}/{i}", f"<html lang={lang}><p>{_sentence(rng, lang)}</p>")
            for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, "http://bb.example.bb/x", None),                       # only its host
             (101, None, "<html lang=bb><p></p>"),                        # only its declaration
             (102, "http://new.example.bb/", "<p>1 2 3</p>"),             # only its suffix
             (103, "http://bb.example.bb/y", f"<html lang=bb><p>{_sentence(rng, 'aa', 300)}</p>"),
             (104, None, None), (105, "", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows],
                                  "page_id long, url string, html string, lang string")
    found = {r["page_id"]: r for r in page_language(pages.repartition(4), docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["lang"] == ("aa", "bb")[i % 2] for i in range(60))
    assert [found[i]["lang"] for i in (100, 101, 102, 103)] == ["bb", "bb", "bb", "aa"]
    assert all(r["lang"] in LETTERS and 0 < r["probability"] <= 1 for r in found.values())


def test_no_pages_and_no_documents(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>x")], "page_id long, url string, html string")
    docs = spark.createDataFrame([("some text", "en")], "text string, lang string")
    assert page_language(pages.limit(0), docs).collect() == []
    assert page_language(pages, docs.limit(0)).first()["lang"] is None
    assert extract_main_text(pages.limit(0)).collect() == []
