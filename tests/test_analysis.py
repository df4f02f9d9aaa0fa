"""Mention influence and author histories against plain versions, on stored posts and rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from conftest import data_dir
from trendstream.operators.author_countries import CountryHistory
from trendstream.operators.influence import mention_influence
from trendstream.session import new_run_dir
from trendstream.sources.tables import read_table

MENTIONS = "User struct<Id: long>, UserMentionEntities array<struct<Id: long>>"


def _solved(posts):
    """Influence by solving the linear equations."""
    links, ids = set(), set()
    for author, mentioned in posts:
        ids |= {author, *mentioned} - {None}
        links |= {(author, m) for m in mentioned if author is not None and m not in (None, author)}
    place = {u: i for i, u in enumerate(sorted(ids))}
    n = len(place)
    passes = np.zeros((n, n))
    for a, b in links:
        passes[place[b], place[a]] = 1
    mentioned_by, out = passes.sum(axis=1), passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    return {u: (int(mentioned_by[i]), exact[i]) for u, i in place.items()}


def _agrees(table, posts):
    found = {r.user_id: r for r in mention_influence(table).collect()}
    expected = _solved(posts)
    assert found.keys() == expected.keys()
    for user, (mentioned_by, influence) in expected.items():
        assert found[user].mentioned_by == mentioned_by
        assert found[user].influence == pytest.approx(influence, rel=1e-3)
    assert sum(r.influence for r in found.values()) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, folder):
    table = read_table(spark, data_dir(folder), "posts")
    _agrees(table, [(r.author, r.mentioned or []) for r in table.selectExpr(
        "User.Id AS author", "transform(UserMentionEntities, m -> m.Id) AS mentioned").collect()])


def test_influence_of_loops_chains_and_nobody(spark):
    rows = [((1,), [(2,)]), ((2,), [(1,)]), ((3,), [(3,)]), ((4,), [(1,), None, (None,)]), ((5,), None),
            (None, [(6,)]), ((7,), [(8,)]), ((8,), [(9,)]), ((7,), [(8,)])]
    _agrees(spark.createDataFrame(rows, MENTIONS), [
        (u and u[0], [m and m[0] for m in mentioned or []]) for u, mentioned in rows])
    assert mention_influence(spark.createDataFrame([], MENTIONS)).collect() == []


def test_late_posts_correct_a_history_whatever_their_order(spark):
    gazetteer = spark.createDataFrame([("a", "country", "A", 1), ("b", "country", "B", 1)],
                                      "name string, kind string, country string, priority int")
    # Days apart and seconds apart; the second with two posts belongs to the higher id.
    seen = [(1, 10, "a"), (2, 20, "b"), (3, 20, "a"), (4, 30, "b"), (5, 90_000, "b"), (6, 200_000, "a"),
            (7, 300_000, "a"), (8, 400_000, None), (9, 400_001, "a")]
    rows = [(i, sec * 1000 + 7, (user, place)) for i, sec, place in seen for user in (1, 2)]
    random.Random(3).shuffle(rows)
    schema = "Id long, CreatedAt long, User struct<Id: long, Location: string>"
    history = CountryHistory(spark, new_run_dir(spark, "history"))
    assert history.read().collect() == []
    for batch, part in enumerate((rows[:5], rows[5:6], rows[6:] + rows[:2], [])):
        for _ in range(2):      # a batch given again changes nothing
            history.add(spark.createDataFrame(part, schema), gazetteer, "posts", batch)
    found = sorted((r.user_id, r.start, r.end, r.country) for r in history.read().selectExpr(
        "user_id", "unix_seconds(valid_from) AS start", "unix_seconds(valid_to) AS end", "country").collect())
    own = [(10, 30, "A"), (30, 200_000, "B"), (200_000, 400_000, "A"), (400_000, 400_001, "Unknown"),
           (400_001, None, "A")]
    assert found == [(user, *period) for user in (1, 2) for period in own]
