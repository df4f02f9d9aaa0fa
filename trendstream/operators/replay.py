"""What an append-mode sliding count lets through when a topic is replayed in order.

A replay delivers records in micro-batches, one per ``batch_seconds`` of broker
time.  Batch k runs with watermark ``W_k = max event time of batches before k
- delay`` (none for the first).  A row of batch k counts toward a window only
if the window ends after ``W_k``, and after the last batch exactly the windows
ending at or before the final watermark have been emitted.

This computes that outcome for a whole replay with joins and windows instead
of one micro-batch per broker minute:

1. one pass over the records: count and latest second per (batch, event
   minute), checkpointed as a small table;
2. each batch's watermark from it, an exclusive running maximum over the
   batches in two levels, within a day and across days, so that no single
   task sees the whole history;
3. the per-minute counts fanned out to their windows and kept where the
   window is still open at the batch's watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions.time import floor_to
from trendstream.operators.windows import (DELAY_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS)
from trendstream.session import broadcast_if_small, checkpoint_root

DAY_SECONDS = 86400


def batch_watermarks(events: DataFrame, delay_seconds: int = DELAY_SECONDS,
                     seconds: str = "sec") -> DataFrame:
    """``batch, batch_max, watermark`` (epoch seconds; NULL watermark for the first batch)
    from rows with ``batch`` and an event-seconds column."""
    per_batch = (events.groupBy("batch").agg(F.max(seconds).alias("batch_max"))
                 .withColumn("day", F.floor(F.col("batch") / DAY_SECONDS)))
    earlier_today = Window.partitionBy("day").orderBy("batch") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("prior_today", F.max("batch_max").over(earlier_today))
    # One row per day of history: a small table, numbered in one task.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = (per_batch.groupBy("day").agg(F.max("batch_max").alias("day_max"))
               .withColumn("prior_days", F.max("day_max").over(earlier_days))
               .select("day", "prior_days"))
    marks = per_batch.join(broadcast_if_small(per_day), "day")
    prior = F.greatest(F.col("prior_today"), F.col("prior_days"))
    return marks.select("batch", "batch_max", (prior - delay_seconds).alias("watermark"))


def replay_window_counts(events: DataFrame, size_seconds: int = WINDOW_SECONDS,
                         slide_seconds: int = SLIDE_SECONDS, delay_seconds: int = DELAY_SECONDS,
                         batch_seconds: int = 60) -> DataFrame:
    """Counts an in-order replay emits: ``window_start, window_end, num``.

    ``events`` has ``sec`` (event time, epoch seconds) and ``broker_sec``
    (broker time, epoch seconds); rows without an event time are ignored.
    """
    checkpoint_root(events.sparkSession)
    timed = (events.filter(F.col("sec").isNotNull() & F.col("broker_sec").isNotNull())
             .select("sec", floor_to("broker_sec", batch_seconds).alias("batch")))
    # One pass over the records: counts and latest second per (batch, event minute),
    # a small table that the watermarks and the counts both read.
    partials = (timed.groupBy("batch", floor_to("sec", slide_seconds).alias("bucket"))
                .agg(F.count(F.lit(1)).alias("n"), F.max("sec").alias("max_sec"))
                .checkpoint())
    marks = batch_watermarks(partials, delay_seconds, seconds="max_sec")
    final = partials.agg(F.max("max_sec")).first()[0]
    if final is None:
        return events.sparkSession.createDataFrame(
            [], "window_start TIMESTAMP, window_end TIMESTAMP, num BIGINT")
    final_mark = final - delay_seconds
    span = size_seconds - slide_seconds
    open_windows = (partials.join(marks.select("batch", "watermark"), "batch")
                    .select("n", "watermark",
                            F.explode(F.sequence(F.col("bucket") - span, F.col("bucket"),
                                                 F.lit(slide_seconds).cast("long")))
                            .alias("start"))
                    .filter(F.col("watermark").isNull()
                            | (F.col("start") + size_seconds > F.col("watermark"))))
    closed: Column = F.col("start") + size_seconds <= final_mark
    return (open_windows.filter(closed)
            .groupBy("start").agg(F.sum("n").alias("num"))
            .select(F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + size_seconds).alias("window_end"),
                    "num"))
