"""Event-time window counts for tables.

Windows are epoch-aligned and half-open ``[start, start + size)``.  A new
window starts every ``slide`` seconds, so each event lies in ``size / slide``
windows.

For tables, counting is done in two aggregations instead of expanding every
row into all its windows:

1. count per (keys, slide-aligned bucket): one hash-table insert per row, with
   map-side partial aggregation, so hot keys combine before the shuffle;
2. fan each bucket out to the ``size / slide`` windows that contain it and sum.

The fan-out runs on the aggregated rows only, so the heavy stage does a tenth
of the work of a direct sliding window.  The result is identical for tables.
On streams this rewrite is not used: a bucket closes earlier than the windows
it feeds, so late rows would be dropped from windows that are still open (see
``trendstream.streaming.aggregates``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions.time import floor_to

WINDOW_SECONDS = 600      # 10-minute windows
SLIDE_SECONDS = 60        # a new window every minute
DELAY_SECONDS = 600       # watermark delay of the sliding counts
MINUTE_SECONDS = 60

BUCKET = "_bucket"
PARTIAL = "_n"


def bucket_counts(events: DataFrame, seconds: str | Column, keys: Sequence[str] = (),
                  width_seconds: int = SLIDE_SECONDS, weight: str | Column | None = None,
                  extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Count (or sum ``weight``) per key and ``width``-aligned bucket of epoch seconds.

    Rows with NULL seconds lie in no bucket.  Returns ``keys, _bucket, _n``.
    """
    sec = F.col(seconds) if isinstance(seconds, str) else seconds
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (events
            .filter(sec.isNotNull())
            .groupBy(*keys, floor_to(sec, width_seconds).alias(BUCKET))
            .agg(measure.alias(PARTIAL), *extra_aggs))


def windows_from_buckets(partials: DataFrame, keys: Sequence[str] = (),
                         size_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                         count: str = PARTIAL, out: str = "num") -> DataFrame:
    """Turn per-bucket counts into per-window counts.

    ``partials`` holds ``keys, _bucket, <count>`` with buckets aligned to
    ``slide_seconds``.  Returns ``window_start, window_end, keys..., <out>``.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a whole number of slides")
    span = size_seconds - slide_seconds
    bucket = F.col(BUCKET)
    if span == 0:
        per_window = partials.select(*keys, bucket.alias("_start"), F.col(count).alias(out))
    else:
        per_window = (partials
                      .select(*keys, F.explode(F.sequence(bucket - span, bucket,
                                                          F.lit(slide_seconds).cast("long")))
                              .alias("_start"), count)
                      .groupBy(*keys, "_start")
                      .agg(F.sum(count).alias(out)))
    return per_window.select(
        F.timestamp_seconds(F.col("_start")).alias("window_start"),
        F.timestamp_seconds(F.col("_start") + size_seconds).alias("window_end"),
        *keys,
        out,
    )


def window_counts(events: DataFrame, seconds: str | Column, keys: Sequence[str] = (),
                  size_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                  weight: str | Column | None = None) -> DataFrame:
    """Events (or ``weight``) per key and window: ``window_start, window_end, keys..., num``."""
    partials = bucket_counts(events, seconds, keys, slide_seconds, weight)
    return windows_from_buckets(partials, keys, size_seconds, slide_seconds)

