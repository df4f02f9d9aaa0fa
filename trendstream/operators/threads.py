"""Reply threads: posts linked by replies, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions.time import event_time
from trendstream.operators.components import connected_components


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per thread: ``thread_id, posts, authors, first_at, last_at``.

    A thread is every status that replies link to another, directly or through others; a missing
    one still links its replies.  ``thread_id`` is its smallest status id.  Rows with one Id
    are copies of one post; a post that only replies to itself is in no thread.
    """
    rows = posts.select(F.col("Id").alias("id"), F.col("User.Id").alias("author"),
                        event_time("CreatedAt").alias("at"), F.col("InReplyToStatusId").alias("to"))
    threads = connected_components(rows.filter("to >= 0").select("id", "to").distinct())
    once = rows.groupBy("id").agg(F.max("author").alias("author"), F.max("at").alias("at"))
    # Counted per author first, so that a thread with most posts is spread over its authors.
    per_author = (once.join(threads, F.col("id") == F.col("node"))
                  .groupBy(F.col("component").alias("thread_id"), "author")
                  .agg(F.count(F.lit(1)).alias("posts"), F.min("at").alias("first_at"),
                       F.max("at").alias("last_at")))
    return per_author.groupBy("thread_id").agg(
        F.sum("posts").alias("posts"), F.count("author").alias("authors"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
