"""Fixed schemas: the post message, the topic record and the result tables.

The post schema is applied on read and never inferred.  Its field names are
the feed's own (case-sensitive); top-level fields start with ``Id`` and
struct fields are in ASCII order, as the feed delivers them.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Field names and types of a status message, as the feed connector emits it.
POST_SCHEMA_DDL = """
Id BIGINT,
Contributors ARRAY<STRING>,
CreatedAt BIGINT,
CurrentUserRetweetId BIGINT,
FavoriteCount BIGINT,
Favorited BOOLEAN,
GeoLocation STRING,
HashtagEntities ARRAY<STRUCT<End: BIGINT, Start: BIGINT, Text: STRING>>,
InReplyToScreenName STRING,
InReplyToStatusId BIGINT,
InReplyToUserId BIGINT,
Lang STRING,
MediaEntities ARRAY<STRUCT<DisplayURL: STRING, End: BIGINT, Id: BIGINT, MediaURLHttps: STRING,
    Sizes: ARRAY<ARRAY<STRING>>, Start: BIGINT, Type: STRING, URL: STRING,
    VideoVariants: ARRAY<STRUCT<Bitrate: BIGINT, ContentType: STRING, Url: STRING>>>>,
Place STRING,
PossiblySensitive BOOLEAN,
RetweetCount BIGINT,
Retweet BOOLEAN,
Retweeted BOOLEAN,
RetweetedByMe BOOLEAN,
Source STRING,
SymbolEntities ARRAY<STRING>,
Text STRING,
Truncated BOOLEAN,
URLEntities ARRAY<STRUCT<DisplayURL: STRING, End: BIGINT, ExpandedURL: STRING, Start: BIGINT,
    Text: STRING, URL: STRING>>,
User STRUCT<CreatedAt: BIGINT, Description: STRING, FollowersCount: BIGINT, FriendsCount: BIGINT,
    Id: BIGINT, Lang: STRING, Location: STRING, Name: STRING, Protected: BOOLEAN,
    ScreenName: STRING, StatusesCount: BIGINT, TimeZone: STRING, UtcOffset: BIGINT,
    Verified: BOOLEAN, WithheldInCountries: ARRAY<STRING>>,
UserMentionEntities ARRAY<STRUCT<End: BIGINT, Id: BIGINT, Name: STRING, ScreenName: STRING,
    Start: BIGINT, Text: STRING>>,
WithheldInCountries ARRAY<STRING>
"""

# The only fields any windowed count reads.  Parsing just these lets the JSON
# reader skip everything else in a message.
COUNTING_SCHEMA_DDL = (
    "Id BIGINT, CreatedAt BIGINT, User STRUCT<Location: STRING>, HashtagEntities ARRAY<STRUCT<Text: STRING>>"
)

# Columns of a record read from the message topic.
TOPIC_RECORD_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

CORRUPT_COLUMN = "_corrupt_record"

# Topic names the feed connector writes to.
STATUS_TOPIC = "tweets"
DELETE_TOPIC = "tweets-delete"


def ddl_to_struct(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    return T.StructType.fromDDL(" ".join(ddl.split()))


def post_schema() -> T.StructType:
    return ddl_to_struct(POST_SCHEMA_DDL)


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    """A message schema from a file: Spark's JSON form of a schema, or a DDL column list."""
    text = spark.read.text(path, wholetext=True).first()[0]
    if text.lstrip().startswith("{"):
        return T.StructType.fromJson(json.loads(text))
    return ddl_to_struct(text)


def counting_schema() -> T.StructType:
    return ddl_to_struct(COUNTING_SCHEMA_DDL)


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    """The schema plus a string field that receives the text of a malformed message."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def topic_record_schema() -> T.StructType:
    return ddl_to_struct(TOPIC_RECORD_DDL)
