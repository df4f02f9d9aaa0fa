"""The archive of statuses that still exist: a table that statuses enter and deletion notices clear.

Each micro-batch adds its changes.  Merging changes of one status gives a change again: a notice wins for
good, whenever it came, and of several messages the one delivered last counts.  So recent batches
are merged among themselves often and cheaply, and the whole archive now and then, which takes
deleted statuses out of storage.  Of those only the id stays, to keep out later copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.streaming.versions import KEPT_SECONDS, WRITTEN, Version, VersionedTable

STATUS_COLUMNS = ["id", "event_time", "text", "user_id", "location", "hashtags"]
ORDER = ["delivered", "partition", "offset"]


def merged_changes(changes: DataFrame) -> DataFrame:
    """One change per status id, with the columns of ``changes``."""
    told = [c for c in changes.columns if c not in ("id", "deleted", WRITTEN)]
    latest = F.max_by(F.struct(*told), F.struct(*ORDER)).alias("latest")
    merged = changes.groupBy("id").agg(F.max("deleted").alias("deleted"), latest,
                                       *[F.max(c).alias(c) for c in changes.columns if c == WRITTEN])
    kept = [F.when(~F.col("deleted") | F.lit(c in ORDER), F.col(f"latest.{c}")).alias(c) for c in told]
    return merged.select("*", *kept).select(*changes.columns)


def archived(table: VersionedTable) -> DataFrame | None:
    """The statuses that exist as of the newest version; None before the first batch."""
    changes = table.read()
    return changes and merged_changes(changes).filter(~F.col("deleted")).select(*STATUS_COLUMNS)


@dataclass(frozen=True)
class ArchiveUpkeep:
    """Merge recent batches every ``every`` batches, and the whole archive every ``purge`` times that."""

    every: int = 60
    purge: int = 24

    def apply(self, table: VersionedTable, kept_seconds: float = KEPT_SECONDS,
              batch_id: int | None = None) -> Version:
        """Merge the table's changes, all of them unless only recent ones are due at ``batch_id``."""
        due = batch_id is None or (batch_id + 1) % (self.every * self.purge) == 0
        version = table.rewrite(merged_changes, recent=not due)
        table.remove_unused(kept_seconds)
        return version
