"""Reading the service's tables and projecting posts to the fields a job uses.

Tables are Parquet, one folder or file per table under a data folder.  Every
projection here selects only what a job reads, so the scan prunes columns,
including nested ones such as ``User.Location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.entities import hashtag_texts
from trendstream.functions.time import epoch_seconds


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def post_times(posts: DataFrame) -> DataFrame:
    """``sec``: event time of each post in epoch seconds (NULL when missing or out of range)."""
    return posts.select(epoch_seconds("CreatedAt").alias("sec"))


def post_locations(posts: DataFrame) -> DataFrame:
    """``sec, location`` per post."""
    return posts.select(epoch_seconds("CreatedAt").alias("sec"),
                        F.col("User.Location").alias("location"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """``sec, location, hashtags`` per post; hashtags keep order, case and NULL elements."""
    return posts.select(epoch_seconds("CreatedAt").alias("sec"),
                        F.col("User.Location").alias("location"),
                        hashtag_texts("HashtagEntities").alias("hashtags"))
