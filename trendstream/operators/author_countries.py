"""Each author's country as a history of periods, corrected when posts arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.functions.time import epoch_seconds
from trendstream.operators.geo import attach_country
from trendstream.streaming.versions import WRITTEN, VersionedTable

DAY_SECONDS = 86_400
HISTORY_DDL = "user_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, country STRING"


def sightings(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``user_id, sec, post_id, country``: where each author was seen, from the posts with event time."""
    seen = posts.select(F.col("User.Id").alias("user_id"), epoch_seconds("CreatedAt").alias("sec"),
                        F.col("Id").alias("post_id"), F.col("User.Location").alias("location"))
    return attach_country(seen.filter("user_id IS NOT NULL AND sec IS NOT NULL"), gazetteer) \
        .select("user_id", "sec", "post_id", "country")


def _one_per_second(seen: DataFrame) -> DataFrame:
    """Of an author's sightings in one second, that of the post with the highest id."""
    # A NULL id is lower than any other.
    last = F.max(F.struct("post_id", "country")).alias("last")
    return seen.groupBy("user_id", "sec").agg(last).select("user_id", "sec", "last.*")


def _changes(seen: DataFrame, *parts) -> DataFrame:
    """The sightings whose country differs from the one before in the same part of an author's history."""
    before = F.lag("country").over(Window.partitionBy("user_id", *parts).orderBy("sec"))
    return (seen.withColumn("_before", before)
            .filter(~F.col("_before").eqNullSafe(F.col("country"))).drop("_before"))


def periods(seen: DataFrame) -> DataFrame:
    """``user_id, valid_from, valid_to, country``: the longest runs of sightings in one country.

    Days are shortened to their changes first, so an author with very many posts has few rows when the
    days are put together.
    """
    daily = _changes(_one_per_second(seen), F.floor(F.col("sec") / DAY_SECONDS))
    until = F.lead("sec").over(Window.partitionBy("user_id").orderBy("sec"))
    return _changes(daily).select("user_id", F.timestamp_seconds("sec").alias("valid_from"),
                                  F.timestamp_seconds(until).alias("valid_to"), "country")


class CountryHistory:
    """The history as a table under ``path``, next to the sightings that it follows from.

    New posts only touch their own authors: the periods of these are made anew from all their
    sightings and added to the table, where the newest periods of an author replace the older ones.
    So a late post splits, moves or joins periods that were written before.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.seen = VersionedTable(spark, f"{path}/sightings")
        self.history = VersionedTable(spark, f"{path}/periods")

    def add(self, posts: DataFrame, gazetteer: DataFrame, stream: str, batch_id: int) -> None:
        """Add a batch of posts; one that the table has already changes nothing."""
        batch = F.lit(f"{stream} {batch_id}")
        self.seen.add(_one_per_second(sightings(posts, gazetteer)).withColumn("batch", batch),
                      stream, batch_id)
        # After a crash between the two tables, the batch is in the first one only.
        seen = self.seen.read()
        touched = seen.filter(F.col("batch") == batch).select("user_id").distinct()
        self.history.add(periods(seen.join(touched, "user_id", "left_semi")), stream, batch_id)

    def read(self) -> DataFrame:
        """``user_id, valid_from, valid_to, country``: the present history."""
        rows = self.history.read()
        if rows is None:
            return self.spark.createDataFrame([], HISTORY_DDL)
        newest = rows.groupBy("user_id").agg(F.max(WRITTEN).alias(WRITTEN))
        return rows.join(newest, ["user_id", WRITTEN]).select("user_id", "valid_from", "valid_to", "country")
