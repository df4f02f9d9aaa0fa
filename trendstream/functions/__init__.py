"""Column expressions shared by batch jobs and streams."""

from trendstream.functions.entities import explode_hashtags, hashtag_texts
from trendstream.functions.text import DEFAULT_KEYWORD, mentions_keyword, tokens
from trendstream.functions.time import epoch_seconds, event_time, floor_to

__all__ = [
    "DEFAULT_KEYWORD",
    "epoch_seconds",
    "floor_to",
    "hashtag_texts",
    "mentions_keyword",
    "tokens",
]
