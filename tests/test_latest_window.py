"""The latest closed window when nothing recent qualifies."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendstream.operators.latest import choose_window
from trendstream.sources.tables import post_hashtags

HOUR = 3600
POSTS = ("CreatedAt long, User struct<Location:string>, "
         "HashtagEntities array<struct<End:long,Start:long,Text:string>>")


def _tagged(posts):
    return post_hashtags(posts).filter(F.size("hashtags") > 0)


def test_window_is_found_after_a_gap_of_many_hours(spark):
    tag, last = [(1, 0, "old")], 500 * HOUR
    # Built posts: the only hashtag is 490 hours older than the newest post.
    rows = [((10 * HOUR + 30) * 1000, ("Kyiv",), tag), ((10 * HOUR - 5000) * 1000, (None,), None),
            (last * 1000, (None,), []), (None, ("Lviv",), tag)]
    posts = spark.createDataFrame(rows, POSTS)
    window = choose_window(posts, qualifying=_tagged)
    assert (window.start, window.end) == (10 * HOUR, 10 * HOUR + 600)
    assert window.watermark == last - 600
    assert choose_window(posts.filter("size(HashtagEntities) = 0"), qualifying=_tagged) is None
    assert choose_window(posts.filter("CreatedAt IS NULL")) is None
