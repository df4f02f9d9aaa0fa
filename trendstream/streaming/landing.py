"""Landing parsed posts with their authors' countries, for all counts to stream from.

A streaming count can't follow the joins that resolve a location, so countries are joined to every micro-batch
as it lands, each distinct location once.  A batch is written aside and appears in one step,
so a retried batch adds nothing and readers never see half of one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendstream.operators.geo import attach_country
from trendstream.session import file_system, move_new


class Landing:
    """A ``foreachBatch`` sink: each batch with column ``country`` as one folder under ``path``."""

    def __init__(self, path: str, gazetteer: DataFrame, partition_by: Sequence[str] = ()):
        self.path, self.gazetteer = path.rstrip("/"), gazetteer
        self.partition_by = list(partition_by)
        files, folder = file_system(gazetteer.sparkSession, self.path)
        files.mkdirs(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch numbers start again with every new checkpoint, which also gives the stream a new id.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
        target = f"{self.path}/batch={stream}-{batch_id}"
        files, folder = file_system(spark, target)
        if files.exists(folder):
            return
        aside = f"{self.path}/_writing-{uuid.uuid4().hex}"
        batch = batch.persist()
        try:
            rows = attach_country(batch, self.gazetteer)
            (rows.write.partitionBy(*self.partition_by) if self.partition_by else rows.write) \
                .parquet(aside)
        finally:
            batch.unpersist()
        move_new(spark, aside, target)


def landed_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream the posts that ``Landing`` writes to ``path``."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)
