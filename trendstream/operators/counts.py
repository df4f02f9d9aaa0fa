"""The windowed counts of the service, as DataFrame-to-DataFrame functions over posts.

Inputs are post projections from ``trendstream.sources.tables`` (``sec`` in
epoch seconds, ``location``, ``hashtags``).  Country counts never join raw
posts: posts are first counted per (location, bucket), and each distinct
location is resolved once, so a location held by a large share of the posts
costs one row per bucket, not one per post.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions.entities import explode_hashtags
from trendstream.operators.geo import attach_country, posts_of_country
from trendstream.operators.windows import (BUCKET, MINUTE_SECONDS, PARTIAL, SLIDE_SECONDS,
                                           WINDOW_SECONDS, bucket_counts, windows_from_buckets)
from trendstream.session import stored


def hashtag_occurrences(posts: DataFrame, keep: Sequence[str] = ("sec",)) -> DataFrame:
    """One row per hashtag occurrence with the ``keep`` columns of its post."""
    return explode_hashtags(posts, "hashtags", list(keep), hashtag="hashtag")


def total_counts(posts: DataFrame, size_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Posts per window: ``window_start, window_end, num``."""
    return windows_from_buckets(bucket_counts(posts, "sec", (), slide_seconds), (),
                                size_seconds, slide_seconds)


def minute_counts(posts: DataFrame) -> DataFrame:
    """Posts per whole UTC minute: ``window_start, window_end, num``."""
    return total_counts(posts, MINUTE_SECONDS, MINUTE_SECONDS)


def hashtag_counts(posts: DataFrame, size_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Hashtag occurrences per window: ``window_start, window_end, hashtag, num``."""
    partials = bucket_counts(hashtag_occurrences(posts), "sec", ["hashtag"], slide_seconds)
    return windows_from_buckets(partials, ["hashtag"], size_seconds, slide_seconds)


def _country_partials(partials: DataFrame, gazetteer: DataFrame,
                      keys: Sequence[str]) -> DataFrame:
    """Per-(location, keys, bucket) counts re-keyed by country and re-summed."""
    # Locations are taken from the aggregate itself (the count filter keeps the
    # optimizer from rewriting it into a second scan), so both uses share one shuffle.
    with_country = attach_country(partials, gazetteer, "location", "country",
                                  locations=partials.filter(F.col(PARTIAL) > 0))
    return (with_country.groupBy("country", *keys, BUCKET)
            .agg(F.sum(PARTIAL).alias(PARTIAL)))


def country_counts(posts: DataFrame, gazetteer: DataFrame, size_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Posts per author country and window: ``window_start, window_end, country, num``."""
    partials = bucket_counts(posts, "sec", ["location"], slide_seconds)
    by_country = _country_partials(partials, gazetteer, ())
    return windows_from_buckets(by_country, ["country"], size_seconds, slide_seconds)


def country_hashtag_matrix(posts: DataFrame, gazetteer: DataFrame,
                           size_seconds: int = WINDOW_SECONDS,
                           slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Hashtag occurrences per country and window:
    ``window_start, window_end, country, hashtag, num``."""
    partials = bucket_counts(hashtag_occurrences(posts, ("sec", "location")), "sec",
                             ["location", "hashtag"], slide_seconds)
    by_country = _country_partials(partials, gazetteer, ["hashtag"])
    return windows_from_buckets(by_country, ["country", "hashtag"], size_seconds, slide_seconds)


def country_hashtag_counts(posts: DataFrame, gazetteer: DataFrame, country: str = "Ukraine",
                           size_seconds: int = WINDOW_SECONDS,
                           slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Hashtag occurrences per window over posts of one author country:
    ``window_start, window_end, hashtag, num``."""
    return hashtag_counts(posts_of_country(posts, gazetteer, country), size_seconds, slide_seconds)


def hashtag_changes(posts: DataFrame, size_seconds: int = WINDOW_SECONDS,
                    slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Hashtag occurrences per window next to those of the window one slide earlier:
    ``window_start, window_end, hashtag, num, previous, delta``.

    A bucket counts in the windows that contain it and, as ``previous``, in those one slide
    later, so one aggregation gives both; a tag that vanished still has its row.
    """
    partials = bucket_counts(hashtag_occurrences(posts), "sec", ["hashtag"], slide_seconds)
    first, last = F.col(BUCKET) - (size_seconds - slide_seconds), F.col(BUCKET)
    starts = F.sequence(first, last + slide_seconds, F.lit(slide_seconds).cast("long"))

    def total(inside):
        return F.sum(F.when(inside, F.col(PARTIAL)).otherwise(0))

    return (partials.select("hashtag", PARTIAL, BUCKET, F.explode(starts).alias("_start"))
            .groupBy("hashtag", "_start")
            .agg(total(F.col("_start") <= last).alias("num"),
                 total(F.col("_start") > first).alias("previous"))
            .select(F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size_seconds).alias("window_end"),
                    "hashtag", "num", "previous", (F.col("num") - F.col("previous")).alias("delta")))


def hashtag_pairs(tags: DataFrame) -> DataFrame:
    """Hashtags used together: ``hashtag_a, hashtag_b, together, posts_a, posts_b, lift``.

    ``tags`` has ``hashtags`` per post.  ``lift`` is how much more often a pair occurs than if its tags
    were spread over the tagged posts by chance.  Posts with the same tags are counted before
    their pairs are made, so popular combinations cost one row each.
    """
    named = F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())))
    sets = stored(tags.select(named.alias("tags")).filter(F.size("tags") > 0)
                  .groupBy("tags").agg(F.count(F.lit(1)).alias("n")), "hashtag-sets")
    everyone = sets.agg(F.sum("n")).first()[0] or 0
    single = stored(sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag")
                    .agg(F.sum("n").alias("posts")), "hashtag-posts")
    pairs = (sets.select(F.posexplode("tags").alias("at", "hashtag_a"), "tags", "n")
             .select("hashtag_a", "n", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags")))
                     .alias("hashtag_b"))
             .groupBy("hashtag_a", "hashtag_b").agg(F.sum("n").alias("together")))
    return (pairs.join(single.toDF("hashtag_a", "posts_a"), "hashtag_a")
            .join(single.toDF("hashtag_b", "posts_b"), "hashtag_b")
            .select("hashtag_a", "hashtag_b", "together", "posts_a", "posts_b",
                    (F.col("together").cast("double") * everyone
                     / (F.col("posts_a").cast("double") * F.col("posts_b"))).alias("lift")))
