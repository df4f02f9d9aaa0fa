"""Event time, keyword tokens, hashtag explosion and message parsing edge cases."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from trendstream.functions.text import mentions_keyword
from trendstream.functions.time import event_time
from trendstream.schema import TOPIC_RECORD_DDL
from trendstream.sources import topic

UTC = dt.timezone.utc


def test_event_time_truncates_toward_zero_and_never_fails(spark):
    df = spark.createDataFrame([(1704067259999,), (-1500,), (None,), (9223372036854775807,),
                                (0,), (-9223372036854775808,)], "c long")
    got = [r.t for r in df.select(F.unix_seconds(event_time("c")).alias("t")).collect()]
    assert got == [1704067259, -1, None, None, 0, None]


def test_keyword_is_a_whole_token_in_any_case(spark):
    texts = ["News from Ukraine", "#UKRAINE today", "ukrainian food", "Ukraine's border",
             "Україна", None, "ukraine-based", "nothing here"]
    df = spark.createDataFrame([(t,) for t in texts], "Text string")
    got = [r.m for r in df.select(mentions_keyword("Text").alias("m")).collect()]
    assert got == [True, True, False, True, False, False, True, False]


def _records(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), "tweets", 0, i, dt.datetime(2025, 1, 1, tzinfo=UTC), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        [(None, v, t, p, o, ts, tt) for v, t, p, o, ts, tt in rows], TOPIC_RECORD_DDL)


# Made-up messages for the test, each with one known defect.
MESSAGES = [
    json.dumps({"Id": 1, "CreatedAt": 5000, "User": {"Location": "Kyiv"},
                "HashtagEntities": [{"Text": "a"}, None, {"Text": None}, {"Text": "a"}]}),
    '{"Id": 2, "CreatedAt": 5000, "Us',                                 # cut off
    "[1, 2]",                                                            # not an object
    None,                                                                # no payload
    "",                                                                  # empty payload
    json.dumps({"Id": 6, "CreatedAt": "2025-11-03T12:15:00Z"}),          # text for a number
    json.dumps({"Id": 7, "CreatedAt": 7000, "HashtagEntities": "tag"}),  # string for an array
    json.dumps({"Id": 8, "createdAt": 8000}),                            # wrong-case key
    json.dumps({"Id": 9, "CreatedAt": 9000, "Place": {"name": "x"}, "Extra": 1}),
]


def test_parse_flags_and_keeps_fields(spark):
    rows = {r.offset: r for r in topic.parse_posts(_records(spark, MESSAGES)).collect()}
    assert rows[0].hashtags == ["a", None, None, "a"] and rows[0].location == "Kyiv"
    assert rows[0].corrupt is False
    assert rows[1].corrupt and rows[1].id is None
    assert rows[2].corrupt and rows[2].id is None
    assert rows[3].corrupt is False and rows[3].id is None
    assert rows[4].corrupt is False and rows[4].id is None
    assert rows[5].corrupt and rows[5].id == 6 and rows[5].created_at is None
    assert rows[6].corrupt and rows[6].created_at == 7000 and rows[6].hashtags is None
    assert rows[7].corrupt is False and rows[7].created_at is None
    assert rows[8].corrupt is False and rows[8].created_at == 9000


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in topic.judged_posts(_records(spark, MESSAGES)).collect()}
    assert got == {0: None, 1: "not_object", 2: "not_object", 3: "empty", 4: "empty",
                   5: "wrong_type", 6: "wrong_type", 7: "no_event_time", 8: None}
    kept = {r.offset for r in topic.judged_posts(_records(spark, MESSAGES))
            .filter("reason IS NULL").collect()}
    assert kept == {0, 8}


def test_nested_wrong_type_keeps_siblings_and_counts_match_narrow_parse(spark):
    # Made-up messages with a mistyped field inside a struct and inside an array element.
    messages = [json.dumps({"Id": 1, "CreatedAt": 5000,
                            "User": {"Location": "Kyiv", "FollowersCount": "many"}}),
                json.dumps({"Id": 2, "CreatedAt": 6000, "User": {"Location": "Lviv"},
                            "HashtagEntities": [{"Text": "a", "Start": "first"}]})]
    records = _records(spark, messages)
    full = {r.offset: r for r in topic.parse_posts(records).collect()}
    narrow = {r.offset: r for r in topic.counted_fields(records, keep=("offset",)).collect()}
    assert full[0].location == "Kyiv" and full[0].corrupt
    assert full[1].hashtags == ["a"] and full[1].corrupt
    for offset in (0, 1):
        assert (full[offset].location, full[offset].hashtags) == \
            (narrow[offset].location, narrow[offset].hashtags)


def test_a_message_cut_anywhere_has_no_fields(spark):
    whole = json.dumps({"Id": 1, "CreatedAt": 5000, "HashtagEntities": [{"Text": "a", "Start": 1}],
                        "Text": "x", "User": {"Id": 3, "Location": "Kyiv"}})
    # Made-up defects: every cut, text after the end, and single quotes.
    broken = [whole[:i] for i in range(1, len(whole))] + [whole + " x", "{'Id': 1, 'CreatedAt': 5}"]
    # Brackets that seem to close what stands around a message.
    broken += [whole + after for after in ("]", "],", "],[", '],[{"Id": 2}', "],2", ",2", ',{"Id": 2}',
                                           "}", "],[2],[", "]]", "],[[")]
    records = _records(spark, broken)
    for r in topic.parse_posts(records).collect():
        assert r.corrupt and (r.id, r.created_at, r.text, r.location, r.hashtags) == (None,) * 5
    assert topic.counted_fields(records).filter(
        "sec IS NOT NULL OR location IS NOT NULL OR hashtags IS NOT NULL").isEmpty()
