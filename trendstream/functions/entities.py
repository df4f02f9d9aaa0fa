"""Expressions over a post's entity arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashtag_texts(entities: str | Column = "HashtagEntities") -> Column:
    """The Text of every hashtag entity, in order; NULL elements stay NULL."""
    col = F.col(entities) if isinstance(entities, str) else entities
    return F.transform(col, lambda e: e.getField("Text"))


def explode_hashtags(df: DataFrame, tags: str | Column, keep: list[str],
                     hashtag: str = "hashtag", pos: str | None = None) -> DataFrame:
    """One row per hashtag occurrence; NULL or empty arrays give no row.

    Uses the outer form and drops rows without a position, so that on a stream
    the optimizer cannot place a non-empty filter below the watermark: every post
    still advances event time, tagged or not.
    """
    col = F.col(tags) if isinstance(tags, str) else tags
    pos_name = pos or "_hashtag_pos"
    out = (df.select(*keep, F.posexplode_outer(col).alias(pos_name, hashtag))
             .filter(F.col(pos_name).isNotNull()))
    return out if pos else out.drop(pos_name)
