"""Joining rows with a table of one row per key when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common from one row in this many, so there are this many common keys at most.
SHARE = 1024


def is_common(count: str, total: int):
    """Whether a key with ``count`` of ``total`` rows is common: true for SHARE keys at most."""
    return F.col(count) * SHARE >= total


def join_by_key(rows: DataFrame, lookup: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """``rows`` left-joined with ``lookup``, which has each ``key`` once and its number of rows.

    Common keys, which would put many rows into one task, are broadcast (SHARE rows at most);
    only the rows of all others are shuffled.
    """
    common = F.broadcast(lookup.filter(is_common(count, total)))
    others = rows.join(common.select(key), key, "left_anti")
    return rows.join(common, key).unionByName(
        others.join(lookup.filter(~is_common(count, total)), key, "left"))
