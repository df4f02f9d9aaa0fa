"""Main text of web pages by consensus of their hosts.

On each page, the container that holds most of the readable text, with its headline and lead, is a candidate.  Its path
of tags and classes, without the numbers that differ between pages, is a vote for its host.
Pages are then extracted again from the container that their host's pages agree on.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.session import stored
from trendstream.sources.tables import read_table

# Share of a page's readable text that its main container must hold.
MOST = 0.8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|xmp)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?",
                        re.IGNORECASE)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu
    nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split())
# An opening tag ends an open element of the second set, unless one of the third lies between.
_ENDS = {
    **dict.fromkeys(_BLOCK - {"option", "legend"}, ({"p"}, _BLOCK - {"p"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"table", "tr"}),
    "th": ({"td", "th", "p"}, {"table", "tr"}),
}
# Elements that are never part of an article.
_ASIDE_TAGS = set("head nav aside footer form button select dialog menu".split())


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[\s_-])(?:{'|'.join(words)})(?:$|[\s_-])", re.IGNORECASE)


# Class, id or role words of what stands beside an article.
_ASIDE_WORDS = _words(
    r"ads?|advert\w*|adsense|sponsor\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|"
    r"subscribe|subscription|signup|sidebar|navbar|navigation|breadcrumbs?|pagination|pager|footer|masthead|"
    r"comments?|commentlist|disqus|complementary|contentinfo|disclaimer")
# Words that an article's own sections can have too: there, links or form fields must bear them out.
_LIKELY_WORDS = _words(
    r"promo\w*|banner|widget\w*|nav|menu|topbar|toolbar|share|sharing|social|related|recommended|search|login")
# Words of discussions, which signs of single contributions must bear out.
_TALK_WORDS = _words(
    r"discussions?|feedback|respond|responses?|replies|reviews|reactions?|talkback|opinions?|thread|forum")
_TALK_SIGNS = _words(r"author|avatar|user\w*|nickname|posted|timestamp|date|reply|rating|votes?|likes?")
_CONTROLS = set("input textarea select button".split())

SHOWN, ASIDE, LIKELY, TALK, HIDDEN = range(5)


class Block(NamedTuple):
    """One block of text, the element it stands in, and whether it is aside."""

    text: str
    element: int
    aside: bool
    link_chars: int


class Page:
    """A page's blocks of text in order, and its elements, each with a link to the one around it.

    Element 0 stands for the whole page.  ``steps`` are the elements' parts of a path, empty for those inside a line of text.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.parents, self.tags, self.steps, self.marks = [0], [""], [""], [SHOWN]
        self.signs: list[int] = []       # elements that look like parts of a discussion
        self.controls: list[int] = []    # elements that hold form fields

    def __iter__(self) -> Iterator[Block]:
        return iter(self.blocks)

    def sums(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """For each element, the sum of the values of the elements in it, itself included."""
        total = [0] * len(self.parents)
        for element, value in values:
            total[element] += value
        # An element is numbered after the one around it.
        for element in range(len(total) - 1, 0, -1):
            if total[element]:
                total[self.parents[element]] += total[element]
        return total

    def holders(self, but: frozenset[str] = frozenset()) -> list[int]:
        """For each element, the block element that it is or lies in; not one with a tag in ``but``."""
        found = [0] * len(self.parents)
        for element in range(1, len(found)):
            own = self.steps[element] and self.tags[element] not in but
            found[element] = element if own else found[self.parents[element]]
        return found

    def headlines(self, found: Iterable[Block]) -> list[Block]:
        """The blocks with text outside links that are headlines."""
        holders = self.holders()
        return [b for b in found if _size(b) and self.tags[holders[b.element]] == "h1"]

    def path(self, element: int) -> str:
        """The steps from the page down to an element."""
        steps = []
        while element:
            if self.steps[element]:
                steps.append(self.steps[element])
            element = self.parents[element]
        return "".join(f">{step}" for step in reversed(steps))

    def within(self, path: str) -> list[bool]:
        """For each element, whether it is or lies in one with this path."""
        steps = path.split(">")[1:]
        # How many steps of the path lead to the element; -1 once another way is taken.
        depth, inside = [0] * len(self.parents), [False] * len(self.parents)
        for element in range(1, len(depth)):
            above = self.parents[element]
            at, step = depth[above], self.steps[element]
            if step and at >= 0:
                at = at + 1 if at < len(steps) and steps[at] == step else -1
            depth[element] = at
            inside[element] = inside[above] or bool(step) and at == len(steps)
        return inside


def _size(block: Block) -> int:
    """Length outside links."""
    return max(0, len(block.text) - block.link_chars)


@lru_cache(10_000)
def _element(tag: str, attributes: str) -> tuple[str, int, bool]:
    """An element's step in a path, what its name says about it, and whether it is a sign of talk."""
    found = {k.lower(): (v or "").strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} \
        if attributes else {}
    words = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}"
    classes = ".".join(sorted({re.sub(r"[\d>]+", "", c).lower() for c in found.get("class", "").split()}
                              - {""}))
    mark = SHOWN
    if tag == "head" or "hidden" in found or found.get("aria-hidden") == "true":
        mark = HIDDEN
    elif tag in _ASIDE_TAGS:
        mark = ASIDE
    elif tag not in ("html", "body", "main", "article") and not words.isspace():
        mark = ASIDE if _ASIDE_WORDS.search(words) else TALK if _TALK_WORDS.search(words) \
            else LIKELY if _LIKELY_WORDS.search(words) else SHOWN
    step = (f"{tag}.{classes}" if classes else tag) if tag in _BLOCK else ""
    return step, mark, tag == "time" or bool(_TALK_SIGNS.search(words))


def _settle(page: Page) -> None:
    """Decide which blocks are aside, once all sizes are known.

    An element marked as aside is not when it wraps the article: when it holds the main element, or the article
    element with most of the page's text outside links, or, where no such element stands elsewhere, most of that text and
    a headline, if any.  Inside an article, doubtful names need a second sign.
    """
    marks, parents = page.marks, page.parents
    marked = [e for e in range(1, len(marks)) if marks[e]]
    if not marked:
        return
    size = page.sums((b.element, _size(b)) for b in page.blocks)
    total = size[0]
    articles = [e for e, tag in enumerate(page.tags) if tag in ("main", "article")
                and not _ASIDE_WORDS.search(page.steps[e].replace(".", " "))]
    inside = page.sums((e, 1) for e in articles)
    strong = page.sums((e, 1) for e in articles if page.tags[e] == "main" or 2 * size[e] > total)
    headlines = page.sums((b.element, 1) for b in page.headlines(page.blocks))
    around = [0] * len(marks)
    for e in articles:
        around[e] = 1
    for e in range(1, len(marks)):
        around[e] += around[parents[e]]
    doubtful = any(marks[e] in (LIKELY, TALK) for e in marked)
    links = page.sums((b.element, b.link_chars) for b in page.blocks) if doubtful else []
    fields = page.sums((e, 1) for e in page.controls) if doubtful else []
    signs = page.sums((e, 1) for e in page.signs) if doubtful else []

    def is_aside(e: int) -> bool:
        mark = marks[e]
        if mark in (SHOWN, HIDDEN):
            return mark == HIDDEN
        elsewhere = inside[0] - inside[e] - around[e] > 0
        if strong[e] or (page.tags[e] not in _ASIDE_TAGS - {"form"} and not elsewhere and total
                         and size[e] >= MOST * total and (not headlines[0] or headlines[e])):
            return False
        if mark == ASIDE or (inside[0] and not around[e]):
            return True
        return signs[e] > 0 if mark == TALK else links[e] >= size[e] or fields[e] > 0

    aside = [False] * len(marks)
    for e in range(1, len(marks)):
        aside[e] = aside[parents[e]] or is_aside(e)
    page.blocks = [b._replace(aside=aside[b.element]) for b in page.blocks]


def blocks(text: str) -> Page:
    """A page's blocks of text in order, with character references decoded and white space joined."""
    page = Page()
    # Open elements, where each tag is open in them, and for each the last open block around that isn't a paragraph.
    stack, open_at, limits = [0], defaultdict(list), [0]
    parts: list[str] = []
    links = at = 0

    def flush():
        nonlocal links
        found = " ".join(html.unescape("".join(parts)).split())
        if found:
            page.blocks.append(Block(found, stack[-1], False, links))
        parts.clear()
        links = 0

    def close(depth):
        if any(page.tags[e] in _BLOCK for e in stack[depth:]):
            flush()
        for e in reversed(stack[depth:]):
            open_at[page.tags[e]].pop()
        del stack[depth:], limits[depth:]

    for m in _TOKEN.finditer(text):
        if m.start() > at:
            piece = text[at:m.start()]
            parts.append(piece)
            if open_at["a"]:
                links += len(piece)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            if (m[1] or "").lower() == "textarea":
                page.controls.append(stack[-1])
            continue
        if m[2]:
            if open_at[tag]:
                close(open_at[tag][-1])
            continue
        if tag in _ENDS:
            ends, within = _ENDS[tag]
            if any(open_at[t] for t in ends):
                limit = limits[-1] if "p" in ends and len(ends) == 1 else \
                    max((open_at[t][-1] for t in within if open_at[t]), default=0)
                ended = [open_at[t][i] for t in ends
                         if (i := bisect_right(open_at[t], limit)) < len(open_at[t])]
                if ended:
                    close(min(ended))
        if tag in _BLOCK:
            flush()
        if tag in _CONTROLS:
            page.controls.append(stack[-1])
        if tag in _VOID:
            parts.append(" " if tag in ("br", "img") else "")
            continue
        name = _element if len(m[4]) < 500 else _element.__wrapped__
        step, mark, sign = name(tag, m[4])
        if tag == "header" and page.tags[stack[-1]] in ("", "html", "body"):
            mark = mark or ASIDE  # of the site, not of the article
        element = len(page.tags)
        page.parents.append(stack[-1])
        page.tags.append(tag)
        page.steps.append(step)
        page.marks.append(mark)
        if sign:
            page.signs.append(element)
        open_at[tag].append(len(stack))
        limits.append(len(stack) if tag in _BLOCK and tag != "p" else limits[-1])
        stack.append(element)
    parts.append(text[at:])
    flush()
    _settle(page)
    return page


# Elements of text inside a container, never the main container itself.
_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li td th blockquote pre dd dt".split())


def main_container(page: Page) -> tuple[str, int] | None:
    """Path of the container of the article, and the text's length there.

    The deepest container with most of the readable text often leaves out the headline and the lead.  So the
    outermost container around it counts that is an article or main element, or has a headline or text
    of its own; the page's body only if it has a headline of its own.
    """
    readable = [b for b in page.blocks if not b.aside and _size(b)]
    sizes = page.sums((b.element, _size(b)) for b in readable)
    if not sizes[0]:
        return None
    titles = page.headlines(readable)
    headlines = page.sums((b.element, 1) for b in titles)
    # Elements with most of the text lie in each other, outermost first.
    enough = [e for e in range(1, len(sizes)) if sizes[e] >= MOST * sizes[0]
              and page.steps[e] and page.tags[e] not in _PARTS]
    holders = page.holders(_PARTS)
    with_text = {holders[b.element] for b in readable}
    with_headline = {holders[b.element] for b in titles}
    for element, inner in pairwise(enough):
        tag = page.tags[element]
        if element in with_headline or tag not in ("html", "body") and (
                tag in ("article", "main") or element in with_text
                or headlines[element] > headlines[inner]):
            return page.path(element), sizes[element]
    return (page.path(enough[-1]), sizes[enough[-1]]) if enough else None


def text_in(page: Page, path: str | None) -> str:
    """Readable blocks inside containers with the path, or inside the page's own main container
    when they hold less than half of the readable text; without one, all readable blocks."""
    shown = [b for b in page.blocks if not b.aside]

    def kept(where: str) -> list[Block]:
        inside = page.within(where)
        return [b for b in shown if inside[b.element]]

    found = kept(path) if path else []
    if not found or 2 * sum(map(_size, found)) < sum(map(_size, shown)):
        own = main_container(page)
        found = kept(own[0]) if own else shown
    return "\n\n".join(b.text for b in found)


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty when there is none."""
    return F.lower(F.coalesce(F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every page without menus, notices and the like.

    Blocks are joined by an empty line.  A null or empty page has an empty text.  Pages without a
    host vote together.  Hosts whose votes are tied take the path with more text, then the first in
    order.  Other columns of ``pages`` are ignored, and repeated rows are extracted each.
    """
    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), "html")

    def vote(batches):
        for batch in batches:
            hosts, paths, sizes = [], [], []
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                best = main_container(blocks(page.as_py() or ""))
                if best:
                    hosts.append(name)
                    paths.append(best[0])
                    sizes.append(best[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                 pa.array(sizes, pa.int64())], ["host", "path", "size"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, size long")
    winners = stored(
        votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.sum("size").alias("size"))
        .groupBy("host").agg(F.max_by("path", F.struct("pages", "size", "path")).alias("path")),
        "host-paths")

    def extract(batches):
        for batch in batches:
            texts = [text_in(blocks(page.as_py() or ""), path) for page, path in
                     zip(batch.column(2), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
