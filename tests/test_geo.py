"""Country resolution: the precedence rule, by joins and for one location at a time."""

from __future__ import annotations

import pytest
import regex

from trendstream.operators.geo import COUNTRY_KIND, UNKNOWN, attach_country, resolve_locations

_TOKEN_RE = regex.compile(r"[\p{L}\p{N}]+")


class LocationResolver:
    """The resolution rule over an in-memory gazetteer, for one location at a time."""

    def __init__(self, entries):
        self.index: dict[str, list[tuple[int, int, str]]] = {}
        self.max_tokens = 0
        for name, kind, country, priority in entries:
            if name is None:
                continue
            rank = 0 if kind == COUNTRY_KIND else 1
            self.index.setdefault(name, []).append((rank, priority, country))
            self.max_tokens = max(self.max_tokens, len(name.split(" ")))

    def __call__(self, location: str | None) -> str:
        if location is None:
            return UNKNOWN
        toks = _TOKEN_RE.findall(location.lower())
        matches = []
        for start in range(len(toks)):
            for n in range(1, min(self.max_tokens, len(toks) - start) + 1):
                found = self.index.get(" ".join(toks[start:start + n]))
                if found:
                    matches.append((start, start + n, found))
        # A span lies inside a longer one when an earlier start reaches at least
        # as far, or the same start reaches further.
        by_start: dict[int, int] = {}
        for start, end, _ in matches:
            by_start[start] = max(by_start.get(start, -1), end)
        reach_before: dict[int, int] = {}
        running = -1
        for start in sorted(by_start):
            reach_before[start] = running
            running = max(running, by_start[start])
        best = None
        for start, end, found in matches:
            if reach_before[start] >= end or by_start[start] > end:
                continue
            for rank, priority, country in found:
                key = (rank, start, priority, country)
                if best is None or key < best:
                    best = key
        return best[3] if best else UNKNOWN


# A small gazetteer built for the test; one row is repeated on purpose.
GAZETTEER = [
    ("ukraine", "country", "Ukraine", 1), ("україна", "country", "Ukraine", 1),
    ("germany", "country", "Germany", 1), ("poland", "country", "Poland", 1),
    ("france", "country", "France", 1), ("mexico", "country", "Mexico", 1),
    ("united states", "country", "United States", 1), ("georgia", "country", "Georgia", 1),
    ("texas", "region", "United States", 1), ("new mexico", "region", "United States", 1),
    ("georgia", "region", "United States", 1), ("kyiv", "city", "Ukraine", 1),
    ("lviv", "city", "Ukraine", 1), ("berlin", "city", "Germany", 1),
    ("paris", "city", "France", 1), ("paris", "city", "United States", 2),
    ("mexico city", "city", "Mexico", 1), ("atlanta", "city", "United States", 1),
    ("kyiv", "city", "Ukraine", 1),
]

CASES = [
    (None, "Unknown"),
    ("Kyiv, Ukraine", "Ukraine"),
    ("Lviv", "Ukraine"),
    ("Berlin", "Germany"),
    ("Texas", "United States"),
    ("Berlin / Ukraine", "Ukraine"),
    ("Poland and Germany", "Poland"),
    ("the moon", "Unknown"),
    ("", "Unknown"),
    ("   ", "Unknown"),
    ("New Mexico", "United States"),
    ("Mexico City", "Mexico"),
    ("Paris", "France"),
    ("Україна", "Ukraine"),
    ("  kYIV  ", "Ukraine"),
    ("Atlanta, Georgia", "Georgia"),
    ("UKRAINE 🇺🇦", "Ukraine"),
    ("United  States", "United States"),
    ("ukrainian", "Unknown"),
    ("new", "Unknown"),
]


@pytest.fixture(scope="module")
def gazetteer(spark):
    return spark.createDataFrame(GAZETTEER, "name string, kind string, country string, priority int")


def test_row_form_cases():
    resolve = LocationResolver(GAZETTEER)
    assert [resolve(loc) for loc, _ in CASES] == [want for _, want in CASES]


def test_table_form_cases(spark, gazetteer):
    locs = spark.createDataFrame([(loc,) for loc, _ in CASES], "location string")
    got = {r.location: r.country for r in resolve_locations(locs, gazetteer).collect()}
    assert got == {loc: want for loc, want in CASES}


def test_attach_country_keeps_every_row(spark, gazetteer):
    rows = [(i, loc) for i, (loc, _) in enumerate(CASES)] * 3
    posts = spark.createDataFrame(rows, "id long, location string")
    out = attach_country(posts, gazetteer).collect()
    assert len(out) == len(rows)
    want = {i: c for i, (_, c) in enumerate(CASES)}
    assert all(r.country == want[r.id] for r in out)


def test_long_location_is_resolved_whole(spark, gazetteer):
    # A made-up very long location: the only place name is at the very end.
    text = " ".join(["somewhere"] * 3000) + " Lviv"
    resolve = LocationResolver(GAZETTEER)
    assert resolve(text) == "Ukraine"
    locs = spark.createDataFrame([(text,)], "location string")
    assert resolve_locations(locs, gazetteer).first().country == "Ukraine"
