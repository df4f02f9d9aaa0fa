"""The status topic: subscribing, decoding and parsing its messages.

A topic is read either from Kafka or, for replays and tests, from stored
topic records (Parquet files with the same ``key, value, topic, partition,
offset, timestamp, timestampType`` columns).  Both give the same DataFrame,
as a stream or as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstream.functions.entities import hashtag_texts
from trendstream.functions.time import epoch_seconds
from trendstream.schema import (CORRUPT_COLUMN, DELETE_TOPIC, STATUS_TOPIC, counting_schema, post_schema,
                                topic_record_schema, with_corrupt_column)

RECORD_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = STATUS_TOPIC,
                       max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to ``topic`` from its earliest offset (needs the Kafka connector on the classpath).

    No rate limit unless ``max_offsets_per_trigger`` is given.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def stored_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        topic: str | None = STATUS_TOPIC,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored topic records in ``folder`` as a stream, keeping only ``topic`` (None: all).

    The schema is fixed, never inferred.  New files dropped into the folder are
    picked up by later micro-batches.
    """
    reader = (spark.readStream.schema(topic_record_schema())
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(folder)
    return records if topic is None else records.filter(F.col("topic") == topic)


def stored_topic_table(records: DataFrame, topic: str = STATUS_TOPIC) -> DataFrame:
    """The records of one topic from a stored table, as a batch DataFrame."""
    return records.filter(F.col("topic") == topic)


def subscribe(records: DataFrame) -> DataFrame:
    """The raw records a subscriber sees: ``key, value, partition, offset, timestamp``."""
    return records.select(*RECORD_COLUMNS)


def decode_payload(records: DataFrame) -> DataFrame:
    """``value`` as UTF-8 text; key, offset and broker time dropped."""
    return records.select(F.col("value").cast("string").alias("value"))


def _whole(value_text: Column) -> Column:
    """True when the text is one complete JSON value, with nothing missing and nothing after it.

    A text can close the bracket put before it, and the length only counts up to there; a value put after the text
    shows that.
    """
    def length(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), value_text, F.lit(after)))

    return F.coalesce((length("]") == 1) & (length(",0]") == 2), F.lit(False))


def _parsed(value_text: Column, schema: T.StructType) -> Column:
    """The message's fields; NULL unless it is complete, as the reader would keep what
    stands before a cut."""
    return F.from_json(F.when(_whole(value_text), value_text), with_corrupt_column(schema),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                        "columnNameOfCorruptRecord": CORRUPT_COLUMN})


def _lifted(parsed: str) -> list[Column]:
    """The counted fields of a parsed message."""
    return [F.col(f"{parsed}.Id").alias("id"),
            F.col(f"{parsed}.CreatedAt").alias("created_at"),
            F.col(f"{parsed}.Text").alias("text"),
            F.col(f"{parsed}.User.Id").alias("user_id"),
            F.col(f"{parsed}.User.Location").alias("location"),
            hashtag_texts(f"{parsed}.HashtagEntities").alias("hashtags")]


def parse_posts(records: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Parse each message by ``schema`` (the post schema by default) and lift the counted fields.

    Returns ``partition, offset, id, created_at, text, user_id, location,
    hashtags, corrupt``.  Broken JSON or a top-level array gives all fields NULL
    and ``corrupt``; a field of the wrong type is NULL and flags the message,
    the others are kept.  Names are case-sensitive; unknown fields are ignored.
    """
    value = F.col("value").cast("string")
    broken = (F.length(value) > 0) & ~_whole(value)
    return (records
            .select("partition", "offset", _parsed(value, schema or post_schema()).alias("p"),
                    F.coalesce(broken, F.lit(False)).alias("broken"))
            .select("partition", "offset", *_lifted("p"),
                    (F.col("broken") | F.col(f"p.{CORRUPT_COLUMN}").isNotNull())
                    .alias("corrupt")))


def counted_fields(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse only what the windowed counts read: ``event_time, sec, location, hashtags``.

    Parsing a narrow schema lets the JSON reader skip the rest of each message.
    Broken or mistyped parts give NULL, as with the full schema.  ``keep`` names columns of the
    records to pass on, or ``id`` for the post's own.
    """
    p = _parsed(F.col("value").cast("string"), counting_schema())
    own = [F.col("p.Id").alias("id") if c == "id" else c for c in keep]
    return (records
            .select(*[c for c in keep if c != "id"], p.alias("p"))
            .select(*own,
                    F.timestamp_seconds(epoch_seconds("p.CreatedAt")).alias("event_time"),
                    epoch_seconds("p.CreatedAt").alias("sec"),
                    F.col("p.User.Location").alias("location"),
                    hashtag_texts("p.HashtagEntities").alias("hashtags")))


def judged_posts(records: DataFrame) -> DataFrame:
    """Every record parsed once, with the ``reason`` it cannot be counted, NULL when it is fine:
    ``partition, offset, value, reason`` and the fields of ``parse_posts``.

    Reasons, first match wins: ``empty`` (NULL or zero-length value),
    ``not_object`` (not JSON, or not an object at top level), ``wrong_type``
    (a schema field holds an incompatible value), ``no_event_time``
    (``CreatedAt`` missing or NULL; a wrong-case key counts as missing).
    """
    text = F.col("value").cast("string")
    parsed = _parsed(text, post_schema())
    is_object = text.rlike(r"^\s*\{") & _whole(text)
    reason = (F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), "empty")
              .when(~is_object, "not_object")
              .when(F.col(f"p.{CORRUPT_COLUMN}").isNotNull(), "wrong_type")
              .when(F.col("p.CreatedAt").isNull(), "no_event_time"))
    return (records.select("partition", "offset", text.alias("value"), parsed.alias("p"))
            .select("partition", "offset", "value", reason.alias("reason"), *_lifted("p"),
                    F.lit(False).alias("corrupt")))


def quarantined(records: DataFrame) -> DataFrame:
    """The records set aside, with their reason: ``partition, offset, value, reason``."""
    return (judged_posts(records).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def status_changes(records: DataFrame) -> DataFrame:
    """What the records of both topics say about single statuses: ``id, deleted, delivered, partition,
    offset, event_time, text, user_id, location, hashtags``.

    Messages of statuses without an id, and notices without a whole-number ``StatusId``, are left out.
    """
    value = F.col("value").cast("string")
    deleted = F.col("topic") == DELETE_TOPIC
    notice = _parsed(F.when(deleted, value), T.StructType().add("StatusId", T.LongType()))
    post = _parsed(F.when(F.col("topic") == STATUS_TOPIC, value), post_schema())
    return (records.select(deleted.alias("deleted"), F.col("timestamp").alias("delivered"),
                           "partition", "offset", notice.alias("notice"), post.alias("p"))
            .select("*", *_lifted("p"))
            .withColumn("id", F.when(F.col("deleted"), F.col("notice.StatusId")).otherwise(F.col("id")))
            .filter("id IS NOT NULL")
            .select("id", "deleted", "delivered", "partition", "offset",
                    F.timestamp_seconds(epoch_seconds("created_at")).alias("event_time"), "text",
                    "user_id", "location", "hashtags"))
