"""Result-table sinks for micro-batches, used through ``writeStream.foreachBatch``.

Every sink persists the batch before counting and writing it, so the batch's
stateful plan runs once.  Each batch's row count is logged and, if a log
folder is given, appended to a small table of ``(table, batch_id, rows)``.

Parquet tables change by whole versions (``trendstream.streaming.versions``): readers never
meet a missing or half-written table, and a retried batch changes nothing.  With ``upkeep``,
old windows leave the table and its files are merged every so many batches.

- ``OverwriteTable``: each written batch replaces the table (the service's
  dashboard tables).  Empty batches are skipped by default, so an idle batch
  does not blank the table.
- ``AppendTable``: each batch is added to the table.
- ``MergeTable``: keyed insert-or-replace.  Batches are added as above and
  the newest row per key wins on read (merge on read), which keeps writes
  proportional to the batch, not to the table.
- ``JdbcTable``: any of the write modes against a relational database.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstream.streaming.archive import ArchiveUpkeep
from trendstream.streaming.versions import Upkeep, VersionedTable, newest_rows

log = logging.getLogger("trendstream.sinks")

BATCH_COLUMN = "_batch_id"
ROW_LOG_DDL = "table STRING, batch_id BIGINT, rows BIGINT"


class _BatchSink:
    def __init__(self, name: str, skip_empty: bool = True, row_log: str | None = None):
        self.name = name
        self.label = "".join(c if c.isalnum() or c in "-_" else "_"
                             for c in name.rstrip("/").rsplit("/", 1)[-1])
        self.skip_empty = skip_empty
        self.row_log = row_log

    def write(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.count()
            log.info("batch %d: writing %d rows to %s", batch_id, rows, self.name)
            if self.row_log:
                (batch.sparkSession
                 .createDataFrame([(self.label, batch_id, rows)], T.StructType.fromDDL(ROW_LOG_DDL))
                 .write.mode("overwrite")
                 .parquet(f"{self.row_log}/_sink={self.label}/{BATCH_COLUMN}={batch_id}"))
            if rows == 0 and self.skip_empty:
                return
            self.write(batch, batch_id)
        finally:
            batch.unpersist()


class AppendTable(_BatchSink):
    """Each micro-batch is added to the Parquet table at ``path``."""

    replaces = False

    def __init__(self, path: str, skip_empty: bool = True, row_log: str | None = None,
                 upkeep: Upkeep | ArchiveUpkeep | None = None):
        super().__init__(path, skip_empty, row_log)
        self.path, self.upkeep = path, upkeep

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, self.path)
        # Batch numbers start again with every new checkpoint, which also gives the stream a new id.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        table.add(batch, stream, batch_id, instead=self.replaces)
        if self.upkeep and batch_id % self.upkeep.every == self.upkeep.every - 1:
            self.upkeep.apply(table, batch_id=batch_id)
        elif self.replaces:
            table.remove_unused()


class OverwriteTable(AppendTable):
    """Each written micro-batch replaces the whole table."""

    replaces = True


class MergeTable(AppendTable):
    """Insert-or-replace by ``keys``: the newest batch's row wins when the table is read."""

    def __init__(self, path: str, keys: Sequence[str], row_log: str | None = None,
                 upkeep: Upkeep | None = None):
        super().__init__(path, row_log=row_log, upkeep=upkeep)
        self.keys = list(keys)


class JdbcTable(_BatchSink):
    """Each micro-batch written to a database table (``mode`` overwrite or append).

    With overwrite and no truncation the table is dropped and recreated; string
    columns can be given explicit database types with ``column_types``.
    """

    def __init__(self, url: str, table: str, mode: str = "overwrite",
                 properties: dict | None = None, column_types: str | None = None,
                 skip_empty: bool = True, row_log: str | None = None):
        super().__init__(table, skip_empty, row_log)
        self.url, self.table, self.mode = url, table, mode
        self.properties = dict(properties or {})
        if column_types:
            self.properties["createTableColumnTypes"] = column_types

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(self.url, self.table, mode=self.mode, properties=self.properties)


def _exists(spark: SparkSession, path: str) -> bool:
    """False for a missing or empty table; any other failure to read it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest version of a table that a sink wrote; empty if nothing was written."""
    rows = VersionedTable(spark, path).read()
    if rows is None:
        if not _exists(spark, path):
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(path)
    return rows.select(*schema.fieldNames())


def read_merged(spark: SparkSession, path: str, keys: Sequence[str],
                schema: T.StructType) -> DataFrame:
    """A ``MergeTable`` as a whole: one row per key, from the newest batch that wrote it."""
    rows = VersionedTable(spark, path).read()
    if rows is None:
        return spark.createDataFrame([], schema)
    return newest_rows(rows, keys).select(*schema.fieldNames())


def read_row_log(spark: SparkSession, path: str) -> DataFrame:
    """The per-batch row counts logged by a sink."""
    schema = T.StructType.fromDDL(ROW_LOG_DDL)
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select("table", "batch_id", "rows")


class QuarantineSplit(_BatchSink):
    """Route each micro-batch of topic records: rejected ones, with their reason, to a
    quarantine table; accepted ones parsed into the parsed-posts table.

    ``judge`` parses records once and gives each a ``reason``, NULL for accepted ones.  Both
    tables are written per batch folder, so a retried batch replaces its own output.
    """

    def __init__(self, quarantine_path: str, parsed_path: str, judge, row_log: str | None = None):
        super().__init__(quarantine_path, skip_empty=True, row_log=row_log)
        self.quarantine_path, self.parsed_path = quarantine_path, parsed_path
        self.judge = judge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(self.judge(batch), batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        fine = F.col("reason").isNull()
        (batch.filter(~fine).select("partition", "offset", "value", "reason")
         .write.mode("overwrite").parquet(f"{self.quarantine_path}/{BATCH_COLUMN}={batch_id}"))
        (batch.filter(fine).drop("value", "reason")
         .write.mode("overwrite").parquet(f"{self.parsed_path}/{BATCH_COLUMN}={batch_id}"))
