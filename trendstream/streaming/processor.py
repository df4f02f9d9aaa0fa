"""The stream processor: one topic read feeding the five windowed counts.

A landing query parses each message once, joins the author's country to it and keeps the posts in a table
(``trendstream.streaming.landing``).  One streaming query per result table counts from there, each
with its own stable checkpoint folder and query name, so a restart resumes from committed
offsets and state instead of replaying the topic.  ``run`` blocks until any query stops,
as a long-running service does; ``run_until_caught_up`` drains the available input (a replay) and returns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendstream.sources.topic import counted_fields
from trendstream.streaming import aggregates
from trendstream.streaming.landing import Landing, landed_stream
from trendstream.streaming.monitor import BatchMonitor
from trendstream.streaming.sinks import AppendTable, JdbcTable, MergeTable, OverwriteTable
from trendstream.streaming.versions import Upkeep

log = logging.getLogger("trendstream.processor")

UPDATE_PERIOD = "60 seconds"

# State kept off the JVM heap, for counts with many keys (hashtag by window).
ROCKSDB_STATE_STORE = ("org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider")

# Result table -> output mode
TABLES = {
    "total_tweet_count": "append",
    "tweet_counts_per_minute": "complete",
    "hashtag_counts": "append",
    "nationality_counts": "append",
    "ukrainian_hashtag_counts": "append",
}
# Result table -> its columns for the window's start and end, and what it counts by.
RESULT_COLUMNS = {
    "total_tweet_count": ("window_start", "window_end", None),
    "tweet_counts_per_minute": ("window_start", "window_end", None),
    "hashtag_counts": ("start", "end", "hashtag"),
    "nationality_counts": ("start", "end", "nationality"),
    "ukrainian_hashtag_counts": ("start", "end", "hashtag"),
}
MERGE_KEYS = {"nationality_counts": ("start", "nationality")}
# Keys of tables that also show open windows.
OPEN_KEYS = ("window_start", "label", "counted")


def start(df: DataFrame, sink: Callable, checkpoint: str, output_mode: str, name: str | None,
          trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with a stable name and checkpoint."""
    writer = (df.writeStream.foreachBatch(sink).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": UPDATE_PERIOD}))
    return writer.start()


def console(df: DataFrame, checkpoint: str, output_mode: str, name: str | None,
            trigger: dict | None = None,
            printed: list[tuple[int, int]] | None = None) -> StreamingQuery:
    """Print every row of each micro-batch of ``df`` to standard output, untruncated (a dry run).

    Rows are fetched one partition at a time.  ``printed`` gets each batch's id and row count.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: {', '.join(batch.columns)}")
        rows = 0
        for row in batch.toLocalIterator():
            print(*row, sep="\t")
            rows += 1
        if printed is not None:
            printed.append((batch_id, rows))

    writer = (df.writeStream.foreachBatch(show).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": UPDATE_PERIOD})).start()


def database_sinks(url: str, user: str | None = None, password: str | None = None,
                   driver: str | None = None) -> Callable[[str, str], JdbcTable]:
    """A ``sink_factory`` that writes every result table to a database.

    Each batch of a complete count replaces its table; closed windows are added.
    """
    properties = {k: v for k, v in (("user", user), ("password", password), ("driver", driver)) if v}

    def sink(table: str, output_mode: str) -> JdbcTable:
        return JdbcTable(url, table, "overwrite" if output_mode == "complete" else "append",
                         properties)

    return sink


def land_posts(records: DataFrame, gazetteer: DataFrame, path: str, checkpoint: str,
               trigger: dict | None = None) -> tuple[StreamingQuery, DataFrame]:
    """Start landing the topic's posts in ``path``; returns the query and a stream of the posts:
    ``event_time, sec, location, hashtags, country``."""
    posts = counted_fields(records)
    query = start(posts, Landing(path, gazetteer), checkpoint, "append", "landed_posts", trigger)
    if trigger and trigger.get("availableNow"):
        query.awaitTermination()
    schema = T.StructType([*posts.schema.fields, T.StructField("country", T.StringType())])
    return query, landed_stream(records.sparkSession, path, schema)


def run_to_end(df: DataFrame, sink: Callable, checkpoint: str, output_mode: str,
               name: str) -> StreamingQuery:
    """Process all input available now (and the watermark's final batch), then stop."""
    query = start(df, sink, checkpoint, output_mode, name, {"availableNow": True})
    query.awaitTermination()
    return query


@dataclass
class Processor:
    """Five windowed counts of one post stream, each into its own result table."""

    spark: SparkSession
    records: DataFrame            # stream of topic records (value column)
    gazetteer: DataFrame
    tables_root: str              # result tables live under here
    checkpoints_root: str         # one checkpoint folder per query under here
    country: str = "Ukraine"
    sink_factory: Callable[[str, str], Callable] | None = None
    row_log: str | None = None
    dry_run: bool = False         # print every batch to standard output instead of writing
    landed_path: str | None = None  # where posts land; a folder beside the checkpoints by default
    rocksdb_state: bool = False   # keep window state in RocksDB instead of on the heap
    monitor: BatchMonitor | None = None  # records every batch; warns when one overruns
    early: bool = False           # show sliding windows while they are open, and correct them
    tables: tuple[str, ...] = tuple(TABLES)  # which results to keep
    retention_seconds: int | None = None  # drop older windows from the tables; None keeps all
    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def plans(self, posts: DataFrame) -> dict[str, DataFrame]:
        plans = {
            "total_tweet_count": aggregates.total_count(posts, keep_bounds=True),
            "tweet_counts_per_minute": aggregates.minute_counts(posts),
            "hashtag_counts": aggregates.hashtag_counts(posts),
            "nationality_counts": aggregates.country_counts(posts),
            "ukrainian_hashtag_counts": aggregates.country_hashtag_counts(posts, self.country),
        }
        if self.early:
            own = posts.filter(F.col("country") == self.country)
            plans |= {
                "total_tweet_count": aggregates.open_windows(posts),
                "hashtag_counts": aggregates.open_windows(posts, "hashtags", tags=True),
                "nationality_counts": aggregates.open_windows(posts, "country"),
                "ukrainian_hashtag_counts": aggregates.open_windows(own, "hashtags", tags=True),
            }
        return {table: plans[table] for table in self.tables}

    def _shows_open(self, table: str) -> bool:
        return self.early and TABLES[table] == "append"

    def _output_mode(self, table: str) -> str:
        return "update" if self._shows_open(table) else TABLES[table]

    def table_path(self, table: str) -> str:
        return f"{self.tables_root.rstrip('/')}/{table}"

    def upkeep(self, table: str) -> Upkeep:
        """How ``table`` is kept small."""
        if self._shows_open(table):
            return Upkeep("window_end", self.retention_seconds, keys=OPEN_KEYS)
        return Upkeep(RESULT_COLUMNS[table][1], self.retention_seconds,
                      keys=MERGE_KEYS.get(table, ()))

    def _sink(self, table: str) -> Callable:
        if self.sink_factory:
            return self.sink_factory(table, self._output_mode(table))
        path, options = self.table_path(table), {"row_log": self.row_log,
                                                 "upkeep": self.upkeep(table)}
        if TABLES[table] == "complete":
            return OverwriteTable(path, **options)
        if options["upkeep"].keys:
            return MergeTable(path, options["upkeep"].keys, **options)
        return AppendTable(path, **options)

    def start_all(self, trigger: dict | None = None) -> dict[str, StreamingQuery]:
        if self.monitor is not None:
            self.spark.streams.addListener(self.monitor)
        if self.rocksdb_state:
            # Read when a query first starts; a checkpoint keeps the provider it began with.
            self.spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                                ROCKSDB_STATE_STORE)
        checkpoints = self.checkpoints_root.rstrip("/")
        self.queries["landed_posts"], posts = land_posts(
            self.records, self.gazetteer, self.landed_path or f"{checkpoints}/posts",
            f"{checkpoints}/landed_posts", trigger)
        for table, plan in self.plans(posts).items():
            checkpoint = f"{checkpoints}/{table}"
            if self.dry_run:
                self.queries[table] = console(plan, checkpoint, self._output_mode(table),
                                              table, trigger)
            else:
                self.queries[table] = start(plan, self._sink(table), checkpoint,
                                            self._output_mode(table), table, trigger)
        return self.queries

    def run(self) -> None:
        """Start every count on the update period and block until any of them stops;
        then stop the others, so the service ends as a whole."""
        # Queries that ended earlier in this session must not count as "any".
        self.spark.streams.resetTerminated()
        self.start_all()
        try:
            self.spark.streams.awaitAnyTermination()
        finally:
            for table, q in self.queries.items():
                if q.isActive:
                    q.stop()
                elif q.exception():
                    log.error("query %s stopped: %s", table, q.exception())

    def run_until_caught_up(self) -> None:
        """Drain the available input through all five counts concurrently, then return."""
        self.start_all({"availableNow": True})
        for q in self.queries.values():
            q.awaitTermination()
