"""Dashboard answers read from the result tables the stream processor writes.

Each function takes a result table as a DataFrame (Parquet, JDBC or any other
source) and returns the rows one panel shows.  Rankings first select a single
window, the newest in the table, so a key never appears twice, and break ties
by key.  Times without a zone are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions.time import TimeLike, epoch_of, timestamp_literal
from trendstream.operators.ranking import rank_all, top_k


def latest_value(table: DataFrame, value: str = "num", order: str = "window_end",
                 as_of: TimeLike = None) -> DataFrame:
    """The newest non-NULL ``value`` by ``order``, stamped with the query time: ``time, value``."""
    stamp = F.current_timestamp() if as_of is None else timestamp_literal(epoch_of(as_of))
    return (table.filter(F.col(value).isNotNull())
            .agg(F.max_by(value, order).alias("value"), F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_rows") > 0)
            .select(stamp.alias("time"), "value"))


def minute_series(table: DataFrame, lo: TimeLike, hi: TimeLike, start: str = "window_start",
                  value: str = "num") -> DataFrame:
    """Per-minute values whose window start lies in ``[lo, hi]``: ``time, value`` by time."""
    return (table.filter(F.col(start).between(timestamp_literal(epoch_of(lo)),
                                              timestamp_literal(epoch_of(hi))))
            .select(F.col(start).alias("time"), F.col(value).alias("value"))
            .orderBy("time"))


def _newest_window(table: DataFrame, start: str) -> DataFrame:
    # As a number: a local datetime is ambiguous in the hour that summer time's end repeats.
    newest = table.agg(F.unix_micros(F.max(start))).first()[0]
    return table.filter(F.col(start) == F.timestamp_micros(F.lit(newest).cast("long")))


def window_ranking(table: DataFrame, key: str, k: int | None = None, start: str = "start",
                   value: str = "num") -> DataFrame:
    """Keys of the newest window by descending count: ``rank, value`` (key), ``metric``.

    With ``k`` only the first k ranks; NULL keys rank last.
    """
    window = _newest_window(table, start).select(F.col(key).alias("value"),
                                                 F.col(value).alias("metric"))
    order = [F.desc("metric"), F.asc_nulls_last("value")]
    ranked = top_k(window, order, k) if k else rank_all(window, order)
    return ranked.select(F.col("rank").cast("int"), "value", "metric")
