"""Schema drift, and lateness where many posts share a delivery time.  All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from trendstream.operators.delivery import lateness
from trendstream.schema import TOPIC_RECORD_DDL, ddl_to_struct, post_schema, read_schema
from trendstream.sources.drift import schema_drift
from trendstream.sources.topic import parse_posts

NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "Id BIGINT, Good BOOLEAN, Score DOUBLE, Text STRING, Names ARRAY<STRING>, " \
         "Sizes ARRAY<ARRAY<BIGINT>>, Tags ARRAY<STRUCT<Text: STRING, End: BIGINT>>, " \
         "User STRUCT<Id: BIGINT, Home: STRUCT<Town: STRING>>"


def _records(spark, values):
    rows = [(None, v if v is None else v.encode("utf-8", "surrogatepass"), "tweets", 0, i,
             NOON + dt.timedelta(minutes=-i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_DDL).repartition(3)


def _minutes(df):
    return {r["path"]: (r["declared"], r["messages"], r["mistyped"],
                        round((NOON.replace(tzinfo=None) - r["first_seen"]).total_seconds() / 60))
            for r in df.collect()}


def test_drift_of_every_kind(spark):
    messages = [
        {"Id": 1, "Good": True, "Score": 1, "Text": {"any": 1}, "Names": ["a", None, 5], "Sizes": [[1], None]},
        {"Id": 1.0, "Good": 0, "Score": "1", "Text": None, "Names": "a", "Sizes": [[1], ["x"]]},
        {"id": 3, "Id": 2 ** 63, "Tags": [{"Text": "a", "End": "x", "Extra": {"deep": 1}}, {"Text": "b"}, None]},
        {"Tags": [{"Text": "a"}, "b"], "User": {"Id": True, "Home": {"Town": "x", "town": []}}},
        {"User": ["x"], "Tags": [], "Id": -2 ** 63, "More": [{"x": 1}]},
    ]
    texts = [json.dumps(m) for m in messages]
    texts += ["[1]", "5", "null", None, "", '{"Id": NaN}', '{"Id": 1', "{" * 5, '{"a":' * 200_000,
              '{"Id": 1e3}', '{"Id": 5}]']
    found = _minutes(schema_drift(_records(spark, texts), ddl_to_struct(SCHEMA)))
    assert found == {
        "Id": (True, 5, 3, 14), "Good": (True, 2, 1, 1), "Score": (True, 2, 1, 1),
        "Text": (True, 1, 0, 0), "Names": (True, 2, 1, 1), "Sizes": (True, 2, 1, 1),
        "id": (False, 1, 0, 2), "Tags": (True, 3, 1, 4), "Tags.Text": (True, 1, 0, 2),
        "Tags.End": (True, 1, 1, 2), "Tags.Extra": (False, 1, 0, 2), "User": (True, 2, 1, 4),
        "User.Id": (True, 1, 1, 3), "User.Home": (True, 1, 0, 3), "User.Home.Town": (True, 1, 0, 3),
        "User.Home.town": (False, 1, 0, 3), "More": (False, 1, 0, 4)}


def test_the_schema_can_come_from_a_file(spark, tmp_path):
    (tmp_path / "schema.json").write_text(post_schema().json())
    (tmp_path / "schema.ddl").write_text("Id BIGINT,\n  CreatedAt STRING, Text STRING, "
                                         "User STRUCT<Id: BIGINT, Location: STRING>, "
                                         "HashtagEntities ARRAY<STRUCT<Text: STRING>>")
    assert read_schema(spark, str(tmp_path / "schema.json")) == post_schema()
    other = read_schema(spark, str(tmp_path / "schema.ddl"))
    row = parse_posts(_records(spark, ['{"Id": 1, "CreatedAt": "noon"}']), other).first()
    assert row["created_at"] == "noon" and not row["corrupt"]


def test_lateness_leaves_out_posts_of_the_same_moment(spark):
    rng = random.Random(3)
    posts = [(rng.choice([50, 50, 50, rng.randrange(100)]), rng.randrange(2000)) for _ in range(800)]
    late = [max(0, max((s for a, s in posts if a < at), default=sec) - sec) // 60 for at, sec in posts]
    found = lateness(spark.createDataFrame(posts, "at long, sec long")).collect()
    assert {r["late_minutes"]: r["posts"] for r in found} == {m: late.count(m) for m in set(late)}
    for r in found:
        assert abs(r["covered"] - sum(m <= r["late_minutes"] for m in late) / len(late)) < 1e-12
