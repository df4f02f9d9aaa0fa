"""Event-time column expressions.

Event time is derived with integer arithmetic on epoch values, so it never
depends on the session time zone and never passes through a local-time string.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of a representable timestamp, as epoch seconds:
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


TimeLike = dt.datetime | int | float | None


def epoch_of(value: TimeLike) -> float | None:
    """A time as epoch seconds; one without a zone is read as UTC."""
    if value is None or isinstance(value, (int, float)):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.timestamp()


def timestamp_literal(seconds: float) -> Column:
    """Epoch seconds as a timestamp, whatever the zone of the machine or session."""
    return F.timestamp_micros(F.lit(int(round(seconds * 1_000_000))))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(created_at_ms: str | Column) -> Column:
    """Epoch milliseconds divided by 1000, truncated toward zero; NULL when out of range.

    1704067259999 gives 1704067259 and -1500 gives -1.
    """
    sec = F.call_function("div", _col(created_at_ms), F.lit(1000))
    return F.when(sec.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), sec)


def event_time(created_at_ms: str | Column) -> Column:
    """The UTC instant of a creation time in epoch milliseconds, whole seconds.

    NULL input, or a value outside the timestamp range, gives NULL, never an error.
    """
    return F.timestamp_seconds(epoch_seconds(created_at_ms))


def floor_to(seconds: str | Column, width_seconds: int) -> Column:
    """Floor epoch seconds to a multiple of ``width_seconds`` since the epoch."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(width_seconds).cast("long"))
