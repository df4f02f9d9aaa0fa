"""Backfill jobs: the service's windowed counts recomputed over the whole post history.

Each job takes the session and the folder holding the tables, and returns a
lazy DataFrame.  Repeated post rows count each time, as the stream counts
redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import DEFAULT_KEYWORD, mentions_keyword
from trendstream.operators import bursts, candidates, counts, influence
from trendstream.operators.heavy_hitters import window_heavy_hitters
from trendstream.operators.ranking import rank_within, top_k_per_group
from trendstream.operators.threads import reply_threads as threads_of
from trendstream.operators.windows import bucket_counts
from trendstream.sources.tables import post_hashtags, post_locations, post_times, read_table

TRACKED_COUNTRY = "Ukraine"


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def _keyword_posts(spark: SparkSession, data_dir: str, keyword: str) -> DataFrame:
    return _posts(spark, data_dir).filter(mentions_keyword("Text", keyword))


def sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per 10-minute window sliding by one minute, every window with posts."""
    return counts.total_counts(post_times(_posts(spark, data_dir)))


def minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per whole UTC minute."""
    return counts.minute_counts(post_times(_posts(spark, data_dir)))


def time_bucket_counts(spark: SparkSession, data_dir: str, width_minutes: int = 1) -> DataFrame:
    """Posts per fixed-width bucket for charting: ``time, value``."""
    if width_minutes < 1:
        raise ValueError("width_minutes must be a positive whole number")
    partials = bucket_counts(post_times(_posts(spark, data_dir)), "sec", (), width_minutes * 60)
    return partials.select(F.timestamp_seconds("_bucket").alias("time"), F.col("_n").alias("value"))


def sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per sliding window; case-sensitive, NULL tags one group."""
    return counts.hashtag_counts(post_hashtags(_posts(spark, data_dir)))


def sliding_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author country and sliding window, ``Unknown`` included."""
    return counts.country_counts(post_locations(_posts(spark, data_dir)),
                                 _gazetteer(spark, data_dir))


def country_hashtag_counts(spark: SparkSession, data_dir: str,
                           country: str = TRACKED_COUNTRY) -> DataFrame:
    """Hashtag occurrences per sliding window over one country's posts."""
    return counts.country_hashtag_counts(post_hashtags(_posts(spark, data_dir)),
                                         _gazetteer(spark, data_dir), country)


def country_hashtag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per country and sliding window, all countries at once."""
    return counts.country_hashtag_matrix(post_hashtags(_posts(spark, data_dir)),
                                         _gazetteer(spark, data_dir))


def keyword_country_counts(spark: SparkSession, data_dir: str,
                           keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """From the unfiltered feed: keyword posts per author country and sliding window."""
    return counts.country_counts(post_locations(_keyword_posts(spark, data_dir, keyword)),
                                 _gazetteer(spark, data_dir))


def keyword_hashtag_counts(spark: SparkSession, data_dir: str,
                           keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """From the unfiltered feed: hashtag occurrences of keyword posts per sliding window."""
    return counts.hashtag_counts(post_hashtags(_keyword_posts(spark, data_dir, keyword)))


def top_hashtags_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of every sliding window, ties by hashtag, NULL last."""
    per_window = sliding_hashtag_counts(spark, data_dir)
    ranked = top_k_per_group(per_window, ["window_start"],
                             [F.desc("num"), F.asc_nulls_last("hashtag")], k)
    return ranked.select("window_start", "window_end", "rank", "hashtag", "num")


def hashtag_trend_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sliding window's hashtags by how much their count rose over the window a minute
    earlier: ``window_start, window_end, rank, hashtag, num, previous, delta``.

    New tags have ``previous`` 0 and vanished ones ``num`` 0; ties rank by hashtag, NULL last.
    """
    changes = counts.hashtag_changes(post_hashtags(_posts(spark, data_dir)))
    ranked = rank_within(changes, ["window_start"], [F.desc("delta"), F.asc_nulls_last("hashtag")])
    return ranked.select("window_start", "window_end", "rank", "hashtag", "num", "previous", "delta")


def top_countries_per_window(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k author countries with most posts in every sliding window."""
    per_window = sliding_country_counts(spark, data_dir)
    ranked = top_k_per_group(per_window, ["window_start"],
                             [F.desc("num"), F.asc("country")], k)
    return ranked.select("window_start", "window_end", "rank", "country", "num")


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter hashtags of every sliding window from bounded-memory summaries:
    ``window_start, hashtag, est``; every tag with at least 1% of a window's
    occurrences, none under 0.9%, each estimate at most 0.1% of them too high."""
    occurrences = counts.hashtag_occurrences(post_hashtags(_posts(spark, data_dir)))
    return window_heavy_hitters(occurrences)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used together over the whole history, and how much more often than by chance:
    ``hashtag_a, hashtag_b, together, posts_a, posts_b, lift``."""
    return counts.hashtag_pairs(post_hashtags(_posts(spark, data_dir)))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts assembled into reply threads of any length:
    ``thread_id, posts, authors, first_at, last_at``."""
    return threads_of(_posts(spark, data_dir))


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The span of minutes in which each hashtag stood out most from the overall flow:
    ``hashtag, burst_start, burst_end, num, total, score``."""
    return bursts.hashtag_bursts(post_hashtags(_posts(spark, data_dir)))


def keyword_candidates(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Words that go with the keyword but also stand in posts that it misses:
    ``word, tracked, missed, lift``."""
    return candidates.keyword_candidates(_posts(spark, data_dir), keyword)


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by how much of the conversation points to them, also through others:
    ``user_id, mentioned_by, influence``."""
    return influence.mention_influence(_posts(spark, data_dir))
