"""Panels served from result tables: one window, ties by key, newest value."""

from __future__ import annotations

import datetime as dt
import os
import time

from trendstream.streaming.serve import latest_value, minute_series, window_ranking

T = dt.datetime(2025, 11, 3, 12, 0)


def test_rankings_use_the_newest_window_only(spark):
    m = dt.timedelta(minutes=1)
    rows = [(5, T, "a"), (9, T, "b"), (3, T + m, "b"), (3, T + m, "a"), (7, T + m, "c"),
            (2, T + m, None)]
    table = spark.createDataFrame(rows, "num long, start timestamp, hashtag string")
    got = [tuple(r) for r in window_ranking(table, "hashtag").orderBy("rank").collect()]
    assert got == [(1, "c", 7), (2, "a", 3), (3, "b", 3), (4, None, 2)]
    top = [tuple(r) for r in window_ranking(table, "hashtag", k=2).orderBy("rank").collect()]
    assert top == [(1, "c", 7), (2, "a", 3)]


def test_latest_value_and_series(spark):
    m = dt.timedelta(minutes=1)
    table = spark.createDataFrame([(4, T, T + 10 * m), (None, T + m, T + 11 * m),
                                   (6, T - m, T + 9 * m)],
                                  "num long, window_start timestamp, window_end timestamp")
    assert latest_value(table, as_of=T).first().value == 4
    series = [r.value for r in minute_series(table, T - m, T).collect()]
    assert series == [6, 4]


def test_newest_window_in_the_repeated_hour_of_summer_time(spark):
    # 05:30 and 06:30 UTC are both 01:30 in New York on the day summer time ends.
    rows = [(1, 1762061400, "older"), (2, 1762065000, "newer")]
    table = spark.createDataFrame(rows, "num long, s long, hashtag string") \
        .selectExpr("num", "timestamp_seconds(s) AS start", "hashtag")
    zone = spark.conf.get("spark.sql.session.timeZone")
    machine_zone = os.environ.get("TZ")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        assert [r.value for r in window_ranking(table, "hashtag").collect()] == ["newer"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        os.environ.pop("TZ") if machine_zone is None else os.environ.update(TZ=machine_zone)
        time.tzset()
