"""Heavy-hitter hashtags per sliding window, from Spark's bounded-memory frequent-items sketch.

One sketch is built per minute with map-side partial aggregation, and each window combines
the sketches of its ten minutes, so no task holds more than a sketch's items per minute or
window, however many tags there are.  A sketch never counts a tag too low, and too high by at
most ``3.5 / size`` of the window's occurrences, ``size`` being the least power of two from
``tracked / 0.75``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.operators.windows import (BUCKET, PARTIAL, SLIDE_SECONDS, WINDOW_SECONDS,
                                           bucket_counts)

TRACKED = 3000           # estimates at most 0.09% of a window's occurrences too high
SUPPORT_PERCENT = 1      # report tags with est >= 1% of a window's occurrences


def window_heavy_hitters(occurrences: DataFrame, tracked: int = TRACKED,
                         support_percent: int = SUPPORT_PERCENT,
                         size_seconds: int = WINDOW_SECONDS,
                         slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Per sliding window, the tags estimated at ``support_percent`` of its occurrences or more:
    ``window_start, hashtag, est``.

    ``occurrences`` has ``sec`` (event seconds) and ``hashtag``; NULL tags are left out.
    The support must exceed twice the sketch's error for every such tag to be found.
    """
    sketch = F.expr(f"approx_top_k_accumulate(hashtag, {int(tracked)})").alias("sketch")
    per_bucket = bucket_counts(occurrences.filter(F.col("hashtag").isNotNull()), "sec", (),
                               slide_seconds, extra_aggs=[sketch])
    starts = F.sequence(F.col(BUCKET) - (size_seconds - slide_seconds), F.col(BUCKET),
                        F.lit(slide_seconds).cast("long"))
    per_window = (per_bucket.select(F.explode(starts).alias("start"), PARTIAL, "sketch")
                  .groupBy("start")
                  .agg(F.sum(PARTIAL).alias("total"),
                       F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch")))
    return (per_window
            .select("start", "total", F.explode(
                F.expr(f"approx_top_k_estimate(sketch, {int(tracked)})")).alias("tag"))
            .filter(F.col("tag.count") * 100 >= F.col("total") * support_percent)
            .select(F.timestamp_seconds("start").alias("window_start"),
                    F.col("tag.item").alias("hashtag"), F.col("tag.count").alias("est")))
