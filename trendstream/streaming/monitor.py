"""Watching micro-batches: every batch of every query, and the ones that overran their trigger.

The service's one timing requirement is that each micro-batch finishes within
its trigger interval (60 seconds), or batches queue up behind each other.
``BatchMonitor`` listens to the queries' progress events.  It keeps one small
record per batch and logs a warning for every batch that took longer than
the interval.
"""

from __future__ import annotations

import logging
import threading
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

log = logging.getLogger("trendstream.monitor")

PROGRESS_DDL = ("query STRING, batch_id BIGINT, input_rows BIGINT, duration_ms BIGINT, "
                "watermark STRING, overran BOOLEAN")


class BatchMonitor(StreamingQueryListener):
    """Records each micro-batch's progress; warns when one exceeds ``interval_ms``.

    With ``keep`` only the latest so many batches are remembered, so a service that runs
    for months needs no more memory; 0 leaves just the warnings.
    """

    def __init__(self, interval_ms: int = 60_000, keep: int | None = None):
        self.interval_ms = interval_ms
        self.records: deque[tuple] = deque(maxlen=keep)
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        log.info("query %s started", event.name)

    def onQueryProgress(self, event) -> None:
        p = event.progress
        duration = int((p.durationMs or {}).get("triggerExecution", 0))
        overran = duration > self.interval_ms
        record = (p.name, int(p.batchId), int(p.numInputRows), duration,
                  (p.eventTime or {}).get("watermark"), overran)
        with self._lock:
            self.records.append(record)
        if overran:
            log.warning("query %s batch %d took %d ms, over its %d ms trigger",
                        p.name, p.batchId, duration, self.interval_ms)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            log.error("query %s stopped: %s", event.id, event.exception)

    def progress(self, spark: SparkSession) -> DataFrame:
        """The remembered batches, one row each (a few per query and trigger)."""
        with self._lock:
            rows = list(self.records)
        return spark.createDataFrame(rows, PROGRESS_DDL)
