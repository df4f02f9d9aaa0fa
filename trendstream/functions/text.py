"""Text tokens and keyword matching.

A token is a maximal run of Unicode letters and digits of the lower-cased
text.  The same rule tokenizes post texts (keyword tracking) and profile
locations (country resolution).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters and digits (Java regular expression).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# The keyword the feed is tracked by.
DEFAULT_KEYWORD = "ukraine"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of lower-case tokens; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def mentions_keyword(text: str | Column, keyword: str = DEFAULT_KEYWORD) -> Column:
    """True when the text has the keyword as a whole token, any casing.

    '#UKRAINE' and "Ukraine's" match 'ukraine'; 'Ukrainian' does not.  NULL text
    gives false, so a filter on it drops the row.

    A plain substring test runs first and rejects most texts cheaply; the token
    test is then one regular-expression scan (the keyword not touching another
    letter or digit) rather than splitting the whole text into tokens.
    """
    word = keyword.lower()
    lowered = F.lower(_col(text))
    if word and all(ch.isalnum() for ch in word):
        whole = lowered.rlike(r"(?<![\p{L}\p{N}])" + re.escape(word) + r"(?![\p{L}\p{N}])")
    else:
        whole = F.array_contains(tokens(text), F.lit(word))
    return F.coalesce(lowered.contains(word) & whole, F.lit(False))
