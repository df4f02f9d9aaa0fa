"""Reply threads and running totals on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from trendstream.operators.running import latest_at, running
from trendstream.operators.threads import reply_threads

SCHEMA = "Id long, User struct<Id: long>, CreatedAt long, InReplyToStatusId long"


def test_long_chains_and_crowded_threads(spark):
    chain = [(i, (i % 7,), i * 1000, i - 1) for i in range(10_001, 20_001)]   # 10,000 is missing
    crowd = [(i, (i % 3 or None,), None, 50_000) for i in range(50_001, 80_000)]
    single = [(1, (1,), 5, None), (2, (1,), 5, -1), (3, (1,), 5, 3)]
    pair = [(101, (9,), 61_000, 102), (102, (8,), 3_000, 101), (102, (8,), 3_000, 101)]
    rows = chain + crowd + single + pair
    random.Random(1).shuffle(rows)
    found = {r["thread_id"]: (r["posts"], r["authors"], r["first_at"] and r["first_at"].second,
                              r["last_at"] and r["last_at"].minute)
             for r in reply_threads(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {10_000: (10_000, 7, 41, 20_000 // 60 % 60), 50_000: (29_999, 2, None, None),
                     101: (2, 2, 3, 1)}


def test_no_replies(spark):
    assert reply_threads(spark.createDataFrame([(1, (1,), 5, None)], SCHEMA)).collect() == []


@pytest.mark.parametrize("how", ["max", "sum"])
def test_running_totals(spark, how):
    rng = random.Random(7)
    # One time holds most rows, and one key is missing.
    rows = [(rng.choice(["a", "b", None]), rng.choice([5, 5, 5, rng.randrange(40)]),
             rng.choice([None, rng.randrange(100)])) for _ in range(600)]
    total = {"max": max, "sum": sum}[how]

    def expected(key, until):
        values = [v for k, t, v in rows if k == key and t < until and v is not None]
        return total(values) if values else None

    table = spark.createDataFrame(rows, "key string, time long, value long")
    found = running(table, "time", "value", ["key"], how).collect()
    assert len(found) == len({(k, t) for k, t, _ in rows})
    for r in found:
        assert (r["before"], r["upto"]) == (expected(r["key"], r["time"]),
                                            expected(r["key"], r["time"] + 1))


def test_latest_at(spark):
    points = spark.createDataFrame([(10, 3), (10, 1), (30, 2)], "time long, value long")
    probes = spark.createDataFrame([(i, t) for i, t in enumerate([9, 10, 29, 30, 10])], "id int, time long")
    assert {r["id"]: r["upto"] for r in latest_at(probes, points, "time", "value").collect()} == \
        {1: 3, 2: 3, 3: 3, 4: 3}
