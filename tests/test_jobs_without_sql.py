"""Jobs whose result SQL cannot state, checked by round trips and by other jobs."""

from __future__ import annotations

import sys
from pyspark.sql import functions as F

from conftest import data_dir
from trendstream.plans import serving, streams
from trendstream.sources.tables import read_table

ODD = "odd"


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_processor_tables_equal_the_standalone_streams(spark):
    d = data_dir(ODD)
    report = {r.table: (r.rows, r.num) for r in streams.trend_stream_fanout(spark, d).collect()}

    def summary(df):
        r = df.agg(F.count(F.lit(1)), F.coalesce(F.sum("num"), F.lit(0))).first()
        return (r[0], r[1])
    assert report["total_tweet_count"] == summary(streams.stream_total_count(spark, d))
    assert report["tweet_counts_per_minute"] == summary(streams.stream_minute_counts(spark, d))
    assert report["hashtag_counts"] == summary(streams.stream_hashtag_counts(spark, d))
    assert report["nationality_counts"] == summary(streams.stream_country_counts(spark, d))
    assert report["ukrainian_hashtag_counts"] == \
        summary(streams.stream_country_hashtag_counts(spark, d))


def test_row_log_matches_rows_written(spark):
    d = data_dir(ODD)
    log = streams.batch_row_counts(spark, d)
    per_table = {r.table.rsplit("/", 1)[-1]: r.rows
                 for r in log.groupBy("table").agg(F.sum("rows").alias("rows")).collect()}
    assert per_table["hashtag_counts"] == streams.stream_hashtag_counts(spark, d).count()
    assert per_table["total_tweet_count"] == streams.stream_total_count(spark, d).count()


def _floor60(x):
    return x - x % 60


def test_dashboard_answers_match_a_brute_force_replay(spark):
    d = data_dir(ODD)
    answers = serving.dashboard_refresh_panels(spark, d)
    per_minute = answers.filter(F.col("panel") == "per_minute").select("refresh_id", "time", "value")
    _same(per_minute, serving.refresh_minute_series(spark, d))

    posts = [(int(r.c / 1000) if r.c is not None else None, r.tags)
             for r in read_table(spark, d, "posts").select(
                 F.col("CreatedAt").alias("c"),
                 F.transform("HashtagEntities", lambda e: e.Text).alias("tags")).collect()]
    posts = [(s, t) for s, t in posts if s is not None]
    refreshes = read_table(spark, d, "panel_refreshes").collect()

    def chosen(t, qualifies):
        seen = [s for s, _ in posts if s <= t]
        if not seen:
            return None
        e0 = _floor60(max(seen) - 600)
        before = [s for s, tags in posts if s < e0 and qualifies(tags)]
        if not before:
            return None
        end = min(e0, _floor60(max(before)) + 600)
        return end - 600, end

    expected, got = {}, {}
    for r in refreshes:
        t = int(r.issued_at.timestamp())
        if r.panel == "total":
            w = chosen(t, lambda tags: True)
            if w:
                expected[(r.refresh_id, 1)] = (None, sum(1 for s, _ in posts if w[0] <= s < w[1]))
        if r.panel == "hashtags":
            w = chosen(t, lambda tags: bool(tags))
            if w:
                counts = {}
                for s, tags in posts:
                    if w[0] <= s < w[1]:
                        for tag in tags or []:
                            counts[tag] = counts.get(tag, 0) + 1
                order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None,
                                                               (kv[0] or "").encode()))
                for rank, (tag, n) in enumerate(order, start=1):
                    expected[(r.refresh_id, rank)] = (tag, n)
    for row in answers.filter(F.col("panel").isin("total", "hashtags")).collect():
        got[(row.refresh_id, row["rank"] or 1)] = (row.label, row.value)
    assert got == expected


def test_dry_run_prints_instead_of_writing(spark, tmp_path, capfd):
    from trendstream.plans.streams import topic_stream
    from trendstream.streaming.processor import Processor
    d = data_dir("sf0.001")
    processor = Processor(spark, topic_stream(spark, d), read_table(spark, d, "gazetteer"),
                          str(tmp_path / "tables"), str(tmp_path / "checkpoints"), dry_run=True)
    processor.run_until_caught_up()
    assert not (tmp_path / "tables").exists()
    sys.stdout.flush()
    capfd.readouterr()
    preview = streams.console_preview(spark, d).collect()
    lines = [x for x in capfd.readouterr().out.splitlines() if "\t" in x]
    assert len(preview) >= 1 and len(lines) == sum(r.rows for r in preview) > 20


def test_shared_parse_gives_the_same_tables(spark, tmp_path):
    from trendstream.plans.streams import topic_stream
    from trendstream.streaming.processor import Processor
    from trendstream.streaming.sinks import read_merged, read_table as read_result
    from pyspark.sql.types import StructType
    d = data_dir(ODD)
    gazetteer = read_table(spark, d, "gazetteer")
    direct = Processor(spark, topic_stream(spark, d), gazetteer, str(tmp_path / "a"),
                       str(tmp_path / "ca"))
    shared = Processor(spark, topic_stream(spark, d), gazetteer, str(tmp_path / "b"),
                       str(tmp_path / "cb"), landed_path=str(tmp_path / "landed"))
    direct.run_until_caught_up()
    shared.run_until_caught_up()
    schema = StructType.fromDDL("num BIGINT, start TIMESTAMP, end TIMESTAMP, hashtag STRING")
    for table in ["hashtag_counts", "ukrainian_hashtag_counts"]:
        _same(read_result(spark, direct.table_path(table), schema),
              read_result(spark, shared.table_path(table), schema))
    keys = ["start", "nationality"]
    schema = StructType.fromDDL("num BIGINT, start TIMESTAMP, nationality STRING")
    _same(read_merged(spark, direct.table_path("nationality_counts"), keys, schema),
          read_merged(spark, shared.table_path("nationality_counts"), keys, schema))


def test_rocksdb_state_gives_the_same_counts(spark, tmp_path):
    from pyspark.sql.types import StructType
    from trendstream.plans.streams import topic_stream
    from trendstream.streaming.processor import Processor
    from trendstream.streaming.sinks import read_table as read_result
    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    try:
        processor = Processor(spark, topic_stream(spark, d), read_table(spark, d, "gazetteer"),
                              str(tmp_path / "t"), str(tmp_path / "c"), rocksdb_state=True)
        processor.run_until_caught_up()
    finally:
        if before:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
        else:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    schema = StructType.fromDDL("num BIGINT, start TIMESTAMP, end TIMESTAMP, hashtag STRING")
    got = read_result(spark, processor.table_path("hashtag_counts"), schema)
    _same(got, streams.stream_hashtag_counts(spark, d).select(*schema.fieldNames()))


def test_per_minute_panel_range_is_inclusive(spark):
    import datetime as dt
    from trendstream.plans import backfill
    d = data_dir("sf0.001")
    minutes = sorted(r.window_start for r in backfill.minute_counts(spark, d).collect())
    lo, hi = minutes[3], minutes[10]
    counts = {r.window_start: r.num for r in backfill.minute_counts(spark, d).collect()}
    got = [(r.time, r.value) for r in serving.panel_per_minute(spark, d, lo=lo, hi=hi).collect()]
    assert got == [(m, counts[m]) for m in minutes if lo <= m <= hi]
    # Bounds inside a minute: that minute's start is outside [lo, hi].
    half = dt.timedelta(seconds=30)
    got = [r.time for r in serving.panel_per_minute(spark, d, lo=lo + half, hi=hi + half).collect()]
    assert got == [m for m in minutes if lo + half <= m <= hi + half]


def test_service_ends_as_a_whole_when_one_query_stops(spark, tmp_path):
    import threading
    import time
    from trendstream.plans.streams import topic_stream
    from trendstream.streaming.processor import Processor
    d = data_dir("sf0.001")
    processor = Processor(spark, topic_stream(spark, d), read_table(spark, d, "gazetteer"),
                          str(tmp_path / "t"), str(tmp_path / "c"))
    runner = threading.Thread(target=processor.run)
    runner.start()
    while len(processor.queries) < 5 or not all(q.isActive for q in processor.queries.values()):
        time.sleep(0.5)
    processor.queries["hashtag_counts"].stop()
    runner.join(timeout=120)
    assert not runner.is_alive()
    assert not any(q.isActive for q in processor.queries.values())
