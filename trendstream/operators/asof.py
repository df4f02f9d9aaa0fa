"""As-of maxima: for each probe time, the largest value among points at or before it.

Probes never enter a window function, and no task holds more than an hour of
seconds:

1. every hour that has points is expanded to its 3,600 seconds, and a running
   maximum is taken within the hour (a window over at most 3,600 rows);
2. a table with one row per hour, for hours with points or probes, gives the
   maximum of all earlier hours;
3. each probe looks up its own second (or its hour, when the hour has no
   points) with equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.session import broadcast_if_small

HOUR_SECONDS = 3600


def as_of_max(probes: DataFrame, probe_id: str, probe_time: str, points: DataFrame,
              point_time: str, value: str, strict: bool = False,
              keys: Sequence[str] = ()) -> DataFrame:
    """``probe_id, as_of_max``: max of ``value`` over points with time <= probe time
    (``<`` when ``strict``) and the same ``keys``; NULL when there is none.
    Times are whole epoch seconds; probes and points both carry the ``keys`` columns."""
    hour = HOUR_SECONDS
    keys = list(keys)
    pts = (points.groupBy(*keys, F.col(point_time).cast("long").alias("_t"))
           .agg(F.max(F.col(value).cast("long")).alias("_v")))
    # A strict probe at t looks up second t - 1.
    prb = probes.select(*keys, F.col(probe_id).alias("_probe"),
                        (F.col(probe_time).cast("long") - (1 if strict else 0)).alias("_q"))
    prb = prb.withColumn("_hour", F.floor(F.col("_q") / hour))

    point_hours = pts.select(*keys, F.floor(F.col("_t") / hour).alias("_hour")).distinct()
    seconds = point_hours.select(*keys, "_hour", F.explode(F.sequence(
        F.col("_hour") * hour, F.col("_hour") * hour + (hour - 1))).alias("_t"))
    so_far = Window.partitionBy(*keys, "_hour").orderBy("_t") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = (seconds.join(pts, [*keys, "_t"], "left")
              .withColumn("_within", F.max("_v").over(so_far))
              .select(*keys, F.col("_t").alias("_q"), "_within"))

    hour_max = pts.groupBy(*keys, F.floor(F.col("_t") / hour).alias("_hour")) \
        .agg(F.max("_v").alias("_hour_max"))
    hours = hour_max.join(prb.select(*keys, "_hour").distinct(), [*keys, "_hour"], "full")
    earlier = Window.partitionBy(*keys).orderBy("_hour") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and hour with points or probes: small.
    prior = hours.select(*keys, "_hour", F.max("_hour_max").over(earlier).alias("_prior"))

    looked_up = (prb.join(within, [*keys, "_q"], "left")
                 .join(broadcast_if_small(prior), [*keys, "_hour"], "left"))
    return looked_up.select(*keys, F.col("_probe").alias(probe_id),
                            F.greatest("_within", "_prior").alias("as_of_max"))
