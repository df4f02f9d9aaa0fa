"""The service's five continuous windowed counts over a parsed post stream.

Input is a stream with ``event_time`` (timestamp), ``location`` and
``hashtags`` columns, as ``trendstream.sources.topic.counted_fields`` returns.
Every count declares its watermark on event time before any other step, so
late rows are dropped only from windows the watermark has closed.  Counting
is direct on the sliding window: pre-counting per minute would close a minute
before the windows it feeds and drop late rows that open windows still need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions.entities import explode_hashtags
from trendstream.functions.time import floor_to
from trendstream.operators.windows import DELAY_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS

WINDOW = "10 minutes"
SLIDE = "60 seconds"
DELAY = "10 minutes"
MINUTE = "1 minute"


def _bounds(*keys: str) -> list:
    return [F.col("num"), F.col("window.start").alias("start"), F.col("window.end").alias("end"),
            F.col("window.start").alias("min_start"), *keys]


def total_count(posts: DataFrame, window: str = WINDOW, slide: str = SLIDE, delay: str = DELAY,
                keep_bounds: bool = False) -> DataFrame:
    """Posts per sliding window, emitted once closed (append): ``num`` (and the bounds if asked)."""
    counted = (posts.withWatermark("event_time", delay)
               .groupBy(F.window("event_time", window, slide))
               .agg(F.count(F.lit(1)).alias("num")))
    if keep_bounds:
        return counted.select("num", F.col("window.start").alias("window_start"),
                              F.col("window.end").alias("window_end"))
    return counted.select("num")


def minute_counts(posts: DataFrame, delay: str = MINUTE) -> DataFrame:
    """Posts per one-minute window: ``num, window_start, window_end``.

    In complete mode every window is re-emitted each batch and no late row is
    dropped; in append mode each minute is emitted once and its state dropped.
    """
    return (posts.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", MINUTE))
            .agg(F.count(F.lit(1)).alias("num"))
            .select("num", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end")))


def hashtag_counts(posts: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                   delay: str = DELAY) -> DataFrame:
    """Hashtag occurrences per sliding window: ``num, start, end, min_start, hashtag``.

    Posts without tags still advance the watermark.
    """
    timed = posts.withWatermark("event_time", delay)
    tags = explode_hashtags(timed, "hashtags", ["event_time"], hashtag="hashtag")
    return (tags.groupBy("hashtag", F.window("event_time", window, slide))
            .agg(F.count(F.lit(1)).alias("num"))
            .select(*_bounds("hashtag")))


def country_counts(posts: DataFrame, window: str = WINDOW, slide: str = SLIDE,
                   delay: str = DELAY) -> DataFrame:
    """Posts per author country and sliding window:
    ``num, start, end, min_start, nationality``.  ``posts`` carries ``country``."""
    return (posts.withWatermark("event_time", delay)
            .groupBy(F.col("country").alias("nationality"),
                     F.window("event_time", window, slide))
            .agg(F.count(F.lit(1)).alias("num"))
            .select(*_bounds("nationality")))


def country_hashtag_counts(posts: DataFrame, country: str = "Ukraine", window: str = WINDOW,
                           slide: str = SLIDE, delay: str = DELAY) -> DataFrame:
    """Hashtag counts over one country's posts.  The filter comes first, so only
    that country's posts advance this count's watermark."""
    return hashtag_counts(posts.filter(F.col("country") == country), window, slide, delay)


def open_windows(posts: DataFrame, label: str | None = None, tags: bool = False,
                 window: str = WINDOW, slide: str = SLIDE, delay: str = DELAY) -> DataFrame:
    """Counts of every sliding window from its first post on, for update mode:
    ``window_start, window_end, label, counted, num, latest``.

    Counts by column ``label``, by the hashtags in it with ``tags``, or all posts without it.  ``latest`` is
    the latest event time in the row's posts, so the table itself tells how far the watermark
    is.  Rows that are not ``counted`` stand for posts without tags, which move it too.
    """
    timed = posts.withWatermark("event_time", delay)
    if tags:
        rows = timed.select("event_time", F.posexplode_outer(label).alias("pos", "label"))
        rows = rows.withColumn("counted", F.col("pos").isNotNull())
    else:
        rows = timed.select("event_time", (F.col(label) if label else F.lit(None).cast("string"))
                            .alias("label"), F.lit(True).alias("counted"))
    return (rows.groupBy(F.window("event_time", window, slide), "label", "counted")
            .agg(F.count(F.lit(1)).alias("num"), F.max("event_time").alias("latest"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "label", "counted", "num", "latest"))


def distinct_total_count(posts: DataFrame) -> DataFrame:
    """Distinct posts per sliding 10-minute window, emitted once closed (append):
    ``num, window_start, window_end``.

    Messages equal in ``id`` and event time are one post; one without id counts by itself, by its
    ``partition`` and ``offset``.  Each post is remembered per window until the watermark closes that window:
    a late first delivery still counts in the windows that are open, and none is kept for longer.
    """
    seconds = F.unix_seconds("event_time")
    first = floor_to(seconds, SLIDE_SECONDS) + SLIDE_SECONDS
    ends = F.sequence(first, first + WINDOW_SECONDS - SLIDE_SECONDS, F.lit(SLIDE_SECONDS).cast("long"))
    message = F.when(F.col("id").isNull(), F.struct("partition", "offset"))
    # A post's last window ends up to 10 minutes after it, so 20 minutes behind the last window's end
    # is 10 minutes behind the latest post.
    return (posts.filter(F.col("event_time").isNotNull())
            .select("id", seconds.alias("sec"), message.alias("message"), F.explode(ends).alias("end"))
            .withColumn("window_end", F.timestamp_seconds("end"))
            .withWatermark("window_end", f"{WINDOW_SECONDS + DELAY_SECONDS} seconds")
            .dropDuplicates(["id", "sec", "message", "window_end"])
            .groupBy("window_end").agg(F.count(F.lit(1)).alias("num"))
            .select("num", (F.col("window_end") - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))
                    .alias("window_start"), "window_end"))
