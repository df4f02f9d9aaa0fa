"""Streaming jobs replayed over stored topic records.

Each job streams the status topic from a data folder's ``topic_records``
(the same records a Kafka subscription returns), runs to the end of the
available input with ``availableNow`` (the watermark's closing batch
included), writes its result table under a fresh folder in the session's
checkpoint root and returns that table read back.  Against a live topic the
same plans run on the 60-second trigger through ``Processor``.
"""

from __future__ import annotations

import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstream.functions.time import event_time
from trendstream.operators.replay import replay_window_counts
from trendstream.schema import STATUS_TOPIC
from trendstream.session import new_run_dir
from trendstream.sources.tables import read_table as read_source
from trendstream.sources.topic import (counted_fields, judged_posts, parse_posts,
                                       stored_topic_stream, stored_topic_table, subscribe)
from trendstream.streaming import aggregates
from trendstream.streaming.landing import Landing
from trendstream.streaming.processor import Processor, console, land_posts, run_to_end, start
from trendstream.streaming.sinks import (AppendTable, MergeTable, OverwriteTable, QuarantineSplit,
                                         read_merged, read_row_log, read_table)

TRACKED_COUNTRY = "Ukraine"

WINDOW_COUNT_DDL = "num BIGINT, start TIMESTAMP, end TIMESTAMP, min_start TIMESTAMP"
QUARANTINE_DDL = "partition INT, offset BIGINT, value STRING, reason STRING"
PARSED_DDL = ("partition INT, offset BIGINT, id BIGINT, created_at BIGINT, text STRING, "
              "user_id BIGINT, location STRING, hashtags ARRAY<STRING>, corrupt BOOLEAN")


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def topic_stream(spark: SparkSession, data_dir: str, name: str = "topic_records",
                 max_files_per_trigger: int | None = None,
                 topic: str | None = STATUS_TOPIC) -> DataFrame:
    """Stream the status topic (or another, None: all) of stored records ``name`` under ``data_dir``.

    A table stored as one file is streamed through a file-name filter on its
    folder; a table stored as a folder is streamed directly.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if "://" not in path and os.path.isfile(path):
        return stored_topic_stream(spark, data_dir, f"{name}.parquet", topic,
                                   max_files_per_trigger=max_files_per_trigger)
    return stored_topic_stream(spark, path, "*", topic, max_files_per_trigger=max_files_per_trigger)


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "gazetteer")


def _placed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stream of the topic's posts with their authors' countries, landed first."""
    run = new_run_dir(spark, "landed_posts")
    return land_posts(topic_stream(spark, data_dir), _gazetteer(spark, data_dir), f"{run}/posts",
                      f"{run}/checkpoint", {"availableNow": True})[1]


def _run_append(spark: SparkSession, name: str, plan: DataFrame, ddl: str) -> DataFrame:
    run = new_run_dir(spark, name)
    run_to_end(plan, AppendTable(f"{run}/{name}", row_log=f"{run}/row_log"), f"{run}/checkpoint",
               "append", name)
    return read_table(spark, f"{run}/{name}", _schema(ddl))


def stream_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sliding 10-minute window, each window once when closed: ``num``."""
    plan = aggregates.total_count(counted_fields(topic_stream(spark, data_dir)))
    return _run_append(spark, "total_tweet_count", plan, "num BIGINT")


def stream_distinct_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sliding 10-minute window with redelivered messages counted once, each window
    once when closed: ``window_start, window_end, num``."""
    posts = counted_fields(topic_stream(spark, data_dir), keep=("partition", "offset", "id"))
    return _run_append(spark, "distinct_post_counts", aggregates.distinct_total_count(posts),
                       "window_start TIMESTAMP, window_end TIMESTAMP, num BIGINT")


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per minute in complete mode, the table replaced each batch:
    ``num, window_start, window_end``."""
    run = new_run_dir(spark, "tweet_counts_per_minute")
    plan = aggregates.minute_counts(counted_fields(topic_stream(spark, data_dir)))
    run_to_end(plan, OverwriteTable(f"{run}/table"), f"{run}/checkpoint", "complete",
               "tweet_counts_per_minute")
    return read_table(spark, f"{run}/table",
                      _schema("num BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"))


def stream_minute_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per minute in append mode (bounded state), each minute once when closed."""
    plan = aggregates.minute_counts(counted_fields(topic_stream(spark, data_dir)))
    return _run_append(spark, "tweet_counts_per_minute_append", plan,
                       "num BIGINT, window_start TIMESTAMP, window_end TIMESTAMP")


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per sliding window, once when closed:
    ``num, start, end, min_start, hashtag``."""
    plan = aggregates.hashtag_counts(counted_fields(topic_stream(spark, data_dir)))
    return _run_append(spark, "hashtag_counts", plan, WINDOW_COUNT_DDL + ", hashtag STRING")


def stream_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author country and sliding window, once when closed:
    ``num, start, end, min_start, nationality``."""
    posts = _placed_posts(spark, data_dir)
    return _run_append(spark, "nationality_counts", aggregates.country_counts(posts),
                       WINDOW_COUNT_DDL + ", nationality STRING")


def stream_country_hashtag_counts(spark: SparkSession, data_dir: str,
                                  country: str = TRACKED_COUNTRY) -> DataFrame:
    """Hashtag counts over one country's posts; only they advance the watermark."""
    posts = _placed_posts(spark, data_dir)
    return _run_append(spark, "ukrainian_hashtag_counts",
                       aggregates.country_hashtag_counts(posts, country),
                       WINDOW_COUNT_DDL + ", hashtag STRING")


def result_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag counts written batch by batch to a result table by overwrite, then read back.

    ``JdbcTable`` writes the same batches to a database; this job keeps the
    table as Parquet in its run folder.
    """
    run = new_run_dir(spark, "hashtag_counts_roundtrip")
    plan = aggregates.hashtag_counts(counted_fields(topic_stream(spark, data_dir)))
    run_to_end(plan, OverwriteTable(f"{run}/hashtag_counts", row_log=f"{run}/row_log"),
               f"{run}/checkpoint", "append", "hashtag_counts_roundtrip")
    return read_table(spark, f"{run}/hashtag_counts", _schema(WINDOW_COUNT_DDL + ", hashtag STRING"))


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country counts merged into a keyed table (insert or replace by start and country)."""
    run = new_run_dir(spark, "nationality_counts_merge")
    posts = _placed_posts(spark, data_dir)
    keys = ["start", "nationality"]
    run_to_end(aggregates.country_counts(posts), MergeTable(f"{run}/table", keys),
               f"{run}/checkpoint", "append", "nationality_counts_merge")
    return read_merged(spark, f"{run}/table", keys,
                       _schema(WINDOW_COUNT_DDL + ", nationality STRING"))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per micro-batch by the five counts: ``table, batch_id, rows``."""
    run = new_run_dir(spark, "row_counts")
    processor = Processor(spark, topic_stream(spark, data_dir, max_files_per_trigger=1),
                          _gazetteer(spark, data_dir), f"{run}/tables", f"{run}/checkpoints",
                          row_log=f"{run}/row_log")
    processor.run_until_caught_up()
    return read_row_log(spark, f"{run}/row_log")


def trend_stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole processor over the topic; report each result table's rows and total count:
    ``table, rows, num``.

    The topic is read and parsed once into a landing table that feeds all five counts.
    """
    run = new_run_dir(spark, "processor")
    processor = Processor(spark, topic_stream(spark, data_dir), _gazetteer(spark, data_dir),
                          f"{run}/tables", f"{run}/checkpoints", landed_path=f"{run}/landed")
    processor.run_until_caught_up()
    parts = []
    for table in ["total_tweet_count", "tweet_counts_per_minute", "hashtag_counts",
                  "ukrainian_hashtag_counts"]:
        df = read_table(spark, processor.table_path(table), _schema("num BIGINT"))
        parts.append(df.agg(F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows"),
                            F.coalesce(F.sum("num"), F.lit(0)).alias("num")))
    merged = read_merged(spark, processor.table_path("nationality_counts"),
                         ["start", "nationality"], _schema("num BIGINT, start TIMESTAMP, "
                                                            "nationality STRING"))
    parts.append(merged.agg(F.lit("nationality_counts").alias("table"),
                            F.count(F.lit(1)).alias("rows"),
                            F.coalesce(F.sum("num"), F.lit(0)).alias("num")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: print each micro-batch of the per-minute count to standard output, untruncated.

    Returns how many rows each micro-batch printed: ``batch_id, rows``.
    """
    run = new_run_dir(spark, "console_preview")
    plan = aggregates.minute_counts(counted_fields(topic_stream(spark, data_dir)))
    printed: list[tuple[int, int]] = []
    query = console(plan, f"{run}/checkpoint", "complete", "console_preview",
                    {"availableNow": True}, printed)
    query.awaitTermination()
    return spark.createDataFrame(printed, "batch_id BIGINT, rows BIGINT")


def land_parsed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and enrich every status message once and land it as a shared table:
    ``partition, offset, id, event_time, text, location, country, hashtags, corrupt``.

    Each micro-batch lands exactly once, also after a restart.  The table is
    partitioned by event date, so readers of a time range skip other days.
    """
    run = new_run_dir(spark, "parsed_posts")
    parsed = parse_posts(topic_stream(spark, data_dir))
    landed = parsed.select(
        "partition", "offset", "id", event_time("created_at").alias("event_time"),
        "text", "location", "hashtags", "corrupt")
    # The UTC calendar day, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    sink = Landing(f"{run}/table", _gazetteer(spark, data_dir), ["event_date"])
    run_to_end(landed.withColumn("event_date", utc_day), sink, f"{run}/checkpoint", "append",
               "parsed_posts")
    schema = T.StructType([*landed.schema.fields, T.StructField("country", T.StringType())])
    return spark.read.schema(schema).parquet(f"{run}/table").select(
        "partition", "offset", "id", "event_time", "text", "location", "country", "hashtags", "corrupt")


class _Interrupted:
    """A sink that fails when the next batch comes after ``batches`` of them, like a lost service."""

    def __init__(self, sink, batches: int):
        self.sink, self.left = sink, batches

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.left:
            raise RuntimeError("stopped")
        self.sink(batch, batch_id)
        self.left -= 1


def stream_restart_resume(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Run the hashtag stream, stop it after ``batches`` micro-batches, restart it on the same
    checkpoint and query name, and return every row both runs emitted (nothing lost, nothing twice).

    By default it stops before the watermark has closed any window, so they are emitted from the state
    that the restart recovers.
    """
    run = new_run_dir(spark, "hashtag_counts_restart")
    checkpoint = f"{run}/checkpoint"
    sink = AppendTable(f"{run}/table", row_log=f"{run}/row_log")
    interrupted = _Interrupted(sink, batches)
    for target in (interrupted, sink):
        plan = aggregates.hashtag_counts(counted_fields(topic_stream(spark, data_dir)))
        try:
            run_to_end(plan, target, checkpoint, "append", "hashtag_counts_restart")
        except StreamingQueryException:
            if target is sink or interrupted.left:
                raise
    return read_table(spark, f"{run}/table", _schema(WINDOW_COUNT_DDL + ", hashtag STRING"))


def late_replay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding totals an in-order replay lets through, one micro-batch per broker minute:
    ``window_start, window_end, num``."""
    records = stored_topic_table(read_source(spark, data_dir, "topic_records"))
    events = counted_fields(records, keep=("timestamp",)).select(
        "sec", F.unix_seconds("timestamp").alias("broker_sec"))
    return replay_window_counts(events)


def quarantine_stream(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the status topic into a quarantine table (with reasons) and parsed posts.

    Returns both tables read back after the run: ``(quarantined, parsed)``.
    """
    run = new_run_dir(spark, "quarantine")
    sink = QuarantineSplit(f"{run}/quarantine", f"{run}/parsed", judged_posts,
                           row_log=f"{run}/row_log")
    run_to_end(topic_stream(spark, data_dir), sink, f"{run}/checkpoint", "append", "quarantine")
    return (read_table(spark, f"{run}/quarantine", _schema(QUARANTINE_DDL)),
            read_table(spark, f"{run}/parsed", _schema(PARSED_DDL)))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of the streamed split: ``partition, offset, value, reason``."""
    return quarantine_stream(spark, data_dir)[0]


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the status topic from its earliest offset, with no per-batch limit, and
    land its raw records unchanged: ``key, value, partition, offset, timestamp``."""
    run = new_run_dir(spark, "topic_source")
    records = subscribe(topic_stream(spark, data_dir))
    query = (records.writeStream.format("parquet").option("path", f"{run}/table")
             .option("checkpointLocation", f"{run}/checkpoint").outputMode("append")
             .queryName("topic_source").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(records.schema).parquet(f"{run}/table")
