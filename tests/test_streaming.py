"""Streaming behaviour with scripted micro-batches: lateness, output modes, clocks, restart."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendstream.operators.replay import replay_window_counts
from trendstream.schema import TOPIC_RECORD_DDL
from trendstream.sources.topic import counted_fields, stored_topic_stream
from trendstream.streaming import aggregates
from trendstream.streaming.landing import Landing, landed_stream
from trendstream.streaming.processor import start
from trendstream.streaming.sinks import AppendTable, read_table

T0 = 1704067200  # 2024-01-01T00:00:00Z
UTC = dt.timezone.utc


def _post(sec, tags=None, location=None):
    # A made-up status message carrying only the fields the counts read.
    return json.dumps({"CreatedAt": (T0 + sec) * 1000, "User": {"Location": location},
                       "HashtagEntities": [{"Text": t} for t in (tags or [])]})


def _drop(spark, folder, step, posts):
    broker = dt.datetime.fromtimestamp(T0 + 60 * step, UTC)
    rows = [(None, p.encode(), "tweets", 0, step * 100 + i, broker, 0) for i, p in enumerate(posts)]
    spark.createDataFrame(rows, TOPIC_RECORD_DDL).coalesce(1).write.parquet(
        os.path.join(folder, f"step={step:03d}"))


class Collector:
    def __init__(self):
        self.batches = []

    def __call__(self, df, batch_id):
        self.batches.append([tuple(r) for r in df.collect()])


def _minutes(ts):
    return (int(ts.replace(tzinfo=UTC).timestamp()) - T0) // 60


def _run_steps(spark, tmp_path, steps, plan_of, mode):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _drop(spark, src, 0, [])
    stream = stored_topic_stream(spark, src, "*.parquet")
    sink = Collector()
    query = start(plan_of(stream), sink, str(tmp_path / "ck"), mode, None,
                  {"processingTime": "0 seconds"})
    emitted = []
    try:
        for i, posts in enumerate(steps, start=1):
            before = len(sink.batches)
            _drop(spark, src, i, posts)
            query.processAllAvailable()
            query.processAllAvailable()
            emitted.append([r for b in sink.batches[before:] for r in b])
    finally:
        query.stop()
    return emitted, sink


LATE_STEPS = [[_post(0), _post(59), _post(60)], [_post(720)], [_post(30)], [_post(1320)],
              [_post(45)]]


def test_append_emits_closed_windows_and_drops_late_rows(spark, tmp_path):
    def plan(stream):
        return aggregates.total_count(counted_fields(stream), keep_bounds=True)
    emitted, _ = _run_steps(spark, tmp_path, LATE_STEPS, plan, "append")
    got = [{_minutes(r[1]): r[0] for r in step} for step in emitted]
    assert got[0] == {}
    assert got[1] == {-9: 2, -8: 3}
    assert got[2] == {}
    assert got[3] == {-7: 4, -6: 4, -5: 4, -4: 4, -3: 4, -2: 4, -1: 4, 0: 4, 1: 1}
    assert got[4] == {}


def test_complete_mode_never_drops_late_rows(spark, tmp_path):
    def plan(stream):
        return aggregates.minute_counts(counted_fields(stream))
    _, sink = _run_steps(spark, tmp_path, LATE_STEPS, plan, "complete")
    final = {_minutes(r[1]): r[0] for r in sink.batches[-1]}
    assert final == {0: 4, 1: 1, 12: 1, 22: 1}


def test_replay_computation_equals_a_real_replay(spark, tmp_path):
    def plan(stream):
        return aggregates.total_count(counted_fields(stream), keep_bounds=True)
    emitted, _ = _run_steps(spark, tmp_path, LATE_STEPS, plan, "append")
    streamed = sorted((_minutes(r[1]), r[0]) for step in emitted for r in step)
    events = spark.createDataFrame(
        [(T0 + json.loads(p)["CreatedAt"] // 1000 - T0, T0 + 60 * i)
         for i, posts in enumerate(LATE_STEPS, start=1) for p in posts], "sec long, broker_sec long")
    computed = sorted((_minutes(r.window_start), r.num)
                      for r in replay_window_counts(events).collect())
    assert computed == streamed


def test_country_filter_sets_its_own_clock(spark, tmp_path):
    def plan(stream):
        posts = counted_fields(stream)
        in_kyiv = F.when(F.col("location") == "Kyiv", "Ukraine").otherwise("Germany")
        return aggregates.country_hashtag_counts(posts.withColumn("country", in_kyiv))
    steps = [[_post(0, ["a"], "Kyiv")], [_post(3600, ["b"], "Berlin")]]
    emitted, _ = _run_steps(spark, tmp_path, steps, plan, "append")
    assert emitted == [[], []]


def test_posts_land_with_countries_once(spark, tmp_path):
    gazetteer = spark.createDataFrame([("kyiv", "city", "Ukraine", 1)],
                                      "name string, kind string, country string, priority int")
    path = str(tmp_path / "landed")
    sink = Landing(path, gazetteer)
    schema = "id INT, location STRING"

    def landed():
        seen = Collector()
        rows = landed_stream(spark, path, StructType.fromDDL(schema + ", country STRING"))
        start(rows, seen, str(tmp_path / "ck"), "append", None, {"availableNow": True}).awaitTermination()
        return sorted(r for b in seen.batches for r in b)

    first = spark.createDataFrame([(1, "in Kyiv"), (2, None), (3, "in Kyiv")], schema)
    sink(first, 0)
    assert landed() == [(1, "in Kyiv", "Ukraine"), (2, None, "Unknown"), (3, "in Kyiv", "Ukraine")]
    sink(first, 0)
    sink(spark.createDataFrame([(4, "Lviv")], schema), 1)
    assert landed() == [(4, "Lviv", "Unknown")]


def test_tagless_posts_advance_the_clock(spark, tmp_path):
    def plan(stream):
        return aggregates.hashtag_counts(counted_fields(stream))
    steps = [[_post(0, ["a"])], [_post(3600)]]
    emitted, _ = _run_steps(spark, tmp_path, steps, plan, "append")
    assert len(emitted[1]) == 10 and {r[4] for r in emitted[1]} == {"a"}


def test_restart_resumes_without_loss_or_repeats(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    table = str(tmp_path / "table")
    sink = AppendTable(table)

    def run():
        plan = aggregates.hashtag_counts(counted_fields(stored_topic_stream(spark, src, "*.parquet")))
        q = start(plan, sink, str(tmp_path / "ck"), "append", "restart_test", {"availableNow": True})
        q.awaitTermination()

    _drop(spark, src, 1, [_post(0, ["a", "a"]), _post(30, ["b"])])
    run()
    run()
    _drop(spark, src, 2, [_post(1300, ["c"])])
    run()
    schema = "num BIGINT, start TIMESTAMP, end TIMESTAMP, min_start TIMESTAMP, hashtag STRING"
    rows = read_table(spark, table, StructType.fromDDL(schema)).collect()
    keys = [(r.start, r.hashtag) for r in rows]
    assert len(keys) == len(set(keys))
    counts = {}
    for r in rows:
        counts[r.hashtag] = counts.get(r.hashtag, 0) + r.num
    assert counts == {"a": 20, "b": 10}


def _message(sec, post_id):
    return json.dumps({"Id": post_id, "CreatedAt": (T0 + sec) * 1000})


def test_redeliveries_count_once_even_after_a_restart(spark, tmp_path):
    src, sink = str(tmp_path / "src"), Collector()
    os.makedirs(src)
    steps = [[_message(0, 1), _message(0, 1), _message(0, 2), _message(5, None), _message(5, None)],
             [_message(0, 1), _message(661, 3)],       # again, after a restart
             [_message(0, 4), _message(0, 2)],         # late, but nine windows are still open
             [_message(4000, 5), _message(4000, 5)]]
    for i, messages in enumerate(steps, start=1):
        _drop(spark, src, i, messages)
        posts = counted_fields(stored_topic_stream(spark, src, "*.parquet"),
                               keep=("partition", "offset", "id"))
        start(aggregates.distinct_total_count(posts), sink, str(tmp_path / "ck"), "append", "distinct",
              {"availableNow": True}).awaitTermination()
    counts = {_minutes(r[1]): r[0] for batch in sink.batches for r in batch}
    assert counts == {-9: 4} | {m: 5 for m in range(-8, 1)} | {m: 1 for m in range(2, 12)}
