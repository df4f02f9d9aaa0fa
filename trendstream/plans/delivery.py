"""Jobs that check the feed itself: how late posts come, what that did to dashboards, and whether
messages still follow their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators.delivery import chosen_windows, lateness, shown_and_final
from trendstream.operators.geo import attach_country
from trendstream.operators.windows import MINUTE_SECONDS
from trendstream.plans.serving import viewed_minutes
from trendstream.schema import post_schema, read_schema
from trendstream.session import stored
from trendstream.sources.drift import schema_drift
from trendstream.sources.tables import read_table
from trendstream.sources.topic import counted_fields, stored_topic_table

TRACKED_COUNTRY = "Ukraine"


def _delivered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's posts with an event time: ``at`` (delivery, epoch microseconds), ``sec``,
    ``location``, ``hashtags``."""
    records = stored_topic_table(read_table(spark, data_dir, "topic_records"))
    return (counted_fields(records, keep=("timestamp",)).filter("sec IS NOT NULL")
            .select(F.unix_micros("timestamp").alias("at"), "sec", "location", "hashtags"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts come how late, to choose a watermark delay by: ``late_minutes, posts, covered``."""
    return lateness(_delivered_posts(spark, data_dir))


def dashboard_delivery_audit(spark: SparkSession, data_dir: str,
                             country: str = TRACKED_COUNTRY) -> DataFrame:
    """For every logged refresh, each count of its panel as shown then and as it is by now:
    ``refresh_id, window_start, label, shown_num, final_num``."""
    posts = stored(attach_country(_delivered_posts(spark, data_dir),
                                  read_table(spark, data_dir, "gazetteer")), "delivered-posts")
    log = read_table(spark, data_dir, "panel_refreshes")
    refreshes = log.select("refresh_id", "panel", F.unix_micros("issued_at").alias("at"))
    views = chosen_windows(refreshes, posts, country)
    first, last = posts.agg(F.min("sec"), F.max("sec")).first()
    if first is not None:
        minutes = viewed_minutes(log, first - first % MINUTE_SECONDS, last - last % MINUTE_SECONDS)
        views = views.unionByName(minutes.toDF("refresh_id", "start").join(refreshes, "refresh_id"))
    return shown_and_final(stored(views, "views"), posts, country).select(
        "refresh_id", F.timestamp_seconds("start").alias("window_start"), "label", "shown_num",
        "final_num")


def schema_drift_report(spark: SparkSession, data_dir: str,
                        schema_path: str | None = None) -> DataFrame:
    """Which fields of the topic's messages are undeclared, mistyped or misspelt by the schema in a
    file (the post schema by default), how often, and since when:
    ``path, declared, messages, mistyped, first_seen``."""
    schema = read_schema(spark, schema_path) if schema_path else post_schema()
    return schema_drift(stored_topic_table(read_table(spark, data_dir, "topic_records")), schema)
