"""Running maxima and sums over any number of rows in time order, none gathered in one task.

Rows of one time are combined first.  The times are then range-partitioned, and each partition is summed up
on its own; what comes before it is known from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.session import broadcast_if_small, stored


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


# Function over rows -> how two of its results combine; NULL is no value.
COMBINED = {"max": (F.max, F.greatest), "sum": (F.sum, _sum)}


def running(rows: DataFrame, time: str, value: str, keys: Sequence[str] = (),
            how: str = "max") -> DataFrame:
    """``keys, time, before, upto``: per distinct time, ``how`` ("max" or "sum") of ``value`` over
    all rows of the same keys at earlier times, and over those at this time too.

    NULL keys are keys like others; a NULL value only asks for its time.
    """
    total, combined = COMBINED[how]
    keys = list(keys)
    pieces = stored(rows.groupBy(*keys, time).agg(total(value).alias("_own"))
                    .repartitionByRange(*keys, time).withColumn("_piece", F.spark_partition_id()),
                    "running")
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition and one more per key.
    offsets = (pieces.groupBy(*keys, "_piece").agg(total("_own").alias("_sum"))
               .select(F.col("_piece").alias("_of"), total("_sum").over(earlier).alias("_offset"),
                       *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]))
    within = Window.partitionBy(*keys, "_piece").orderBy(time).rowsBetween(
        Window.unboundedPreceding, -1)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)],
                  F.col("_piece") == F.col("_of"))
    before = combined(F.col("_within"), F.col("_offset"))
    return (pieces.withColumn("_within", total("_own").over(within))
            .join(broadcast_if_small(offsets), same)
            .withColumn("before", before)
            .select(*keys, time, "before", combined(F.col("before"), F.col("_own")).alias("upto")))


def latest_at(probes: DataFrame, points: DataFrame, time: str, value: str,
              keys: Sequence[str] = ()) -> DataFrame:
    """``probes`` with ``upto``: the largest ``value`` of the points of the same ``keys`` at or before
    each probe's ``time``.  Probes without one are left out."""
    asked = probes.select(*keys, time).withColumn(value, F.lit(None))
    known = running(points.select(*keys, time, value).unionByName(asked), time, value, keys)
    return probes.join(known.filter("upto IS NOT NULL").drop("before"), [*keys, time])
