"""Rankings: top-k per group, top-k overall, and a full ranking of a large result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.session import checkpoint_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a dense row number, ties broken by order).

    A row-number filter lets the optimizer cut every group to k rows before
    the shuffle (a window group limit), so a group with many candidates never
    moves more than k rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their rank 1..k.

    Each partition keeps its own k best before anything moves, and the final
    ranking sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank: str = "rank") -> DataFrame:
    """Every row with its position 1..n within its group by ``order``, without gathering a
    group in one task.

    The rows are range-partitioned and sorted by (group, order), so even a group
    holding most rows is spread over many partitions.  A row's position is its
    index among its group's rows in its partition plus the count of its group's
    rows in all earlier partitions, read from a table with one row per
    (partition, group).  The sorted rows are checkpointed so that counting and
    numbering see the same order.  ``order`` must be total within a group for
    the ranking to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in group]
    numbered = (df.orderBy(*keys, *order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    earlier = Window.partitionBy(*group).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group): bounded by partitions plus groups.
    pieces = (numbered.groupBy("_pid", *group)
              .agg(F.count(F.lit(1)).alias("_size"), F.min("_row_id").alias("_first"))
              .withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
              .select(F.col("_pid").alias("_piece_pid"),
                      *[F.col(g).alias(f"_piece_{i}") for i, g in enumerate(group)],
                      "_first", "_offset"))
    same_piece = [numbered["_pid"] == pieces["_piece_pid"]] + \
        [numbered[g].eqNullSafe(pieces[f"_piece_{i}"]) for i, g in enumerate(group)]
    joined = numbered.join(pieces if group else F.broadcast(pieces), same_piece) \
        .drop("_piece_pid", *[f"_piece_{i}" for i in range(len(group))])
    return (joined
            .withColumn(rank, (F.col("_offset") + F.col("_row_id") - F.col("_first") + 1)
                        .cast("int"))
            .drop("_pid", "_row_id", "_offset", "_first"))


def rank_all(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row with its position 1..n by ``order`` (``rank_within`` with one group).

    Only the per-partition table (one row per partition) is broadcast.
    """
    return rank_within(df, (), order, rank)
