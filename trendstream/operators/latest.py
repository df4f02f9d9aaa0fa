"""The latest closed window: the one a dashboard shows as "the last 10 minutes".

With watermark ``W = max event time - delay``, a window is closed when its end
is at or before W.  The chosen window is the closed window with the latest
end among those that hold at least one qualifying row.

Two numbers decide: the latest event second, and the latest qualifying second before ``e0``,
the last window end at or before W.  Both are looked for backwards from the end of the data in
time ranges that grow until one holds a row, so that only recent files are read, and all of
history only where nothing recent qualifies.  The bounds are plain numbers, so that the query
reading the window's rows can push a literal time range down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.windows import DELAY_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS
from trendstream.sources.tables import post_times

# Each range searched is this many times as long as the one after it.
GROWTH = 8


@dataclass(frozen=True)
class ChosenWindow:
    start: int          # epoch seconds, inclusive
    end: int            # epoch seconds, exclusive
    watermark: int      # epoch seconds


def created_at_between(seconds_lo: int, seconds_hi_exclusive: int,
                       created_at: str = "CreatedAt") -> Column:
    """A millisecond range on the raw column covering event seconds in [lo, hi).

    Event seconds truncate toward zero, so the range is widened by one second
    either side; it is a pushdown-friendly superset to be refined on seconds.
    """
    return F.col(created_at).between(seconds_lo * 1000 - 999, seconds_hi_exclusive * 1000 + 999)


def latest_second(posts: DataFrame, pick: Callable[[DataFrame], DataFrame], earliest: int,
                  before: int) -> int | None:
    """The latest second in [``earliest``, ``before``) of the rows that ``pick`` makes of posts.

    ``pick`` maps posts to rows with ``sec``, leaving out those that do not qualify.
    """
    length = WINDOW_SECONDS
    while before > earliest:
        start = max(earliest, before - length)
        found = (pick(posts.filter(created_at_between(start, before)))
                 .filter(F.col("sec").between(start, before - 1)).agg(F.max("sec")).first()[0])
        if found is not None:
            return found
        before, length = start, length * GROWTH
    return None


def choose_window(posts: DataFrame, clock: Callable[[DataFrame], DataFrame] = post_times,
                  qualifying: Callable[[DataFrame], DataFrame] = post_times,
                  size_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                  delay_seconds: int = DELAY_SECONDS) -> ChosenWindow | None:
    """The latest closed window of ``posts`` with a qualifying row; None when there is none.

    ``clock`` picks the posts that advance the watermark and ``qualifying`` those that make a
    window count (see ``latest_second``).
    """
    earliest, latest = post_times(posts).agg(F.min("sec"), F.max("sec")).first()
    if latest is not None and clock is not post_times:
        latest = latest_second(posts, clock, earliest, latest + 1)
    if latest is None:
        return None
    watermark = latest - delay_seconds
    last_end = watermark - (watermark % slide_seconds)
    newest = latest_second(posts, qualifying, earliest, last_end)
    if newest is None:
        return None
    end = min(last_end, newest - (newest % slide_seconds) + size_seconds)
    return ChosenWindow(start=end - size_seconds, end=end, watermark=watermark)
