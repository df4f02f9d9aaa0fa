"""Words that go with the tracked keyword but also stand in posts that it misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions.text import DEFAULT_KEYWORD, tokens
from trendstream.session import stored


def keyword_candidates(posts: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """``word, tracked, missed, lift`` for every other word of the posts that have the keyword.

    ``tracked`` and ``missed`` count the posts with the word that have the keyword and that don't.  ``lift`` is
    how much more often tracked posts have the word than all posts do.  A word counts once per post,
    repeated rows count each time, and posts without text only count among all posts.
    """
    keyword = keyword.lower()
    words = F.coalesce(F.array_distinct(tokens("Text")), F.array().cast("array<string>"))
    # The NULL word stands in every post and so counts them in the same pass.
    per_post = posts.select(words.alias("words")).select(
        F.array_contains("words", keyword).cast("long").alias("tracked"),
        F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
    counts = stored(per_post.groupBy("word").agg(
        F.sum("tracked").alias("tracked"), F.sum(1 - F.col("tracked")).alias("missed")), "words")
    everyone = counts.filter("word IS NULL").first()
    tracked, posts_in_all = (everyone.tracked, everyone.tracked + everyone.missed) if everyone else (0, 0)
    return (counts.filter((F.col("word") != keyword) & (F.col("tracked") > 0))
            .select("word", "tracked", "missed",
                    (F.col("tracked").cast("double") * posts_in_all
                     / ((F.col("tracked") + F.col("missed")).cast("double") * tracked)).alias("lift")))
