"""Serving jobs: the dashboard's panels, answered straight from the posts table.

The four snapshot panels show the latest closed 10-minute window.  It is chosen
from the post times, then by reading backwards until a post qualifies.  Reading
its rows uses a literal creation-time range, which the scan pushes down, so only
the files and row groups of that window are read.

``as_of`` is the query time stamped on a panel.  When not given it is the
feed's clock, the latest event time in the data, so results are repeatable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstream.functions.entities import explode_hashtags
from trendstream.functions.time import TimeLike, epoch_of, floor_to, timestamp_literal
from trendstream.operators import counts as backfill_counts
from trendstream.operators.asof import as_of_max
from trendstream.operators.geo import attach_country, posts_of_country
from trendstream.operators.latest import ChosenWindow, choose_window, created_at_between
from trendstream.operators.ranking import rank_all, rank_within, top_k, top_k_per_group
from trendstream.operators.windows import (BUCKET, MINUTE_SECONDS, PARTIAL, WINDOW_SECONDS,
                                           bucket_counts)
from trendstream.session import checkpoint_root
from trendstream.sources.tables import post_hashtags, post_locations, post_times, read_table

TRACKED_COUNTRY = "Ukraine"
TOP_COUNTRIES = 20
VIEW_SECONDS = 3600     # the dashboard's default viewed range: the last hour

def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _feed_clock(posts: DataFrame) -> int | None:
    """The latest event second in the data."""
    return post_times(posts).agg(F.max("sec")).first()[0]


def _in_window(posts: DataFrame, window: ChosenWindow) -> DataFrame:
    """Post projection (sec, location, hashtags) of posts whose event second is in the window."""
    near = posts.filter(created_at_between(window.start, window.end))
    return post_hashtags(near).filter(F.col("sec").between(window.start, window.end - 1))


def _tagged(posts: DataFrame) -> DataFrame:
    """Post projection of the posts with hashtags."""
    return post_hashtags(posts).filter(F.size("hashtags") > 0)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], T.StructType.fromDDL(ddl))


PANEL_TOTAL_DDL = "time TIMESTAMP, value BIGINT, window_start TIMESTAMP, window_end TIMESTAMP"
PANEL_RANKING_DDL = "time TIMESTAMP, rank INT, value STRING, metric BIGINT"


def panel_total(spark: SparkSession, data_dir: str, as_of: TimeLike = None) -> DataFrame:
    """Posts in the latest closed window, stamped with the query time:
    ``time, value, window_start, window_end`` (no row without event times)."""
    posts = _posts(spark, data_dir)
    window = choose_window(posts)
    if window is None:
        return _empty(spark, PANEL_TOTAL_DDL)
    stamp = epoch_of(as_of) if as_of is not None else window.watermark + 600
    return (_in_window(posts, window)
            .agg(F.count(F.lit(1)).alias("value"))
            .select(timestamp_literal(stamp).alias("time"), "value",
                    F.timestamp_seconds(F.lit(window.start)).alias("window_start"),
                    F.timestamp_seconds(F.lit(window.end)).alias("window_end")))


def panel_per_minute(spark: SparkSession, data_dir: str, lo: TimeLike = None, hi: TimeLike = None,
                     as_of: TimeLike = None) -> DataFrame:
    """Posts per minute whose start lies in ``[lo, hi]``: ``time, value``, ordered by time.

    By default ``hi`` is ``as_of`` and ``lo`` one hour before it.
    """
    posts = _posts(spark, data_dir)
    hi_s = epoch_of(hi)
    if hi_s is None:
        hi_s = epoch_of(as_of)
    if hi_s is None:
        hi_s = _feed_clock(posts)
        if hi_s is None:
            return _empty(spark, "time TIMESTAMP, value BIGINT")
    lo_s = epoch_of(lo) if lo is not None else hi_s - VIEW_SECONDS
    first = math.ceil(lo_s / MINUTE_SECONDS) * MINUTE_SECONDS
    last = math.floor(hi_s / MINUTE_SECONDS) * MINUTE_SECONDS
    if last < first:
        return _empty(spark, "time TIMESTAMP, value BIGINT")
    near = post_times(posts.filter(created_at_between(first, last + MINUTE_SECONDS)))
    per_minute = bucket_counts(near, "sec", (), MINUTE_SECONDS)
    return (per_minute.filter(F.col(BUCKET).between(first, last))
            .select(F.timestamp_seconds(BUCKET).alias("time"), F.col(PARTIAL).alias("value"))
            .orderBy("time"))


def panel_top_countries(spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES) -> DataFrame:
    """The k author countries with most posts in the latest closed window:
    ``rank, value`` (country), ``metric`` (posts)."""
    posts = _posts(spark, data_dir)
    window = choose_window(posts)
    if window is None:
        return _empty(spark, "rank INT, value STRING, metric BIGINT")
    per_location = (_in_window(posts, window).groupBy("location")
                    .agg(F.count(F.lit(1)).alias("n")))
    per_country = (attach_country(per_location, read_table(spark, data_dir, "gazetteer"))
                   .groupBy(F.col("country").alias("value"))
                   .agg(F.sum("n").alias("metric")))
    ranked = top_k(per_country, [F.desc("metric"), F.asc("value")], k)
    return ranked.select(F.col("rank").cast("int"), "value", "metric").orderBy("rank")


def _ranked_hashtags(occurrences: DataFrame, stamp: float) -> DataFrame:
    per_tag = occurrences.groupBy(F.col("hashtag").alias("value")) \
        .agg(F.count(F.lit(1)).alias("metric"))
    ranked = rank_all(per_tag, [F.desc("metric"), F.asc_nulls_last("value")])
    return ranked.select(timestamp_literal(stamp).alias("time"), "rank", "value", "metric") \
        .orderBy("rank")


def panel_hashtags(spark: SparkSession, data_dir: str, as_of: TimeLike = None) -> DataFrame:
    """Every hashtag of the latest closed window by occurrences:
    ``time, rank, value`` (hashtag), ``metric`` (occurrences); NULL hashtag ranks last.

    Posts without tags advance the watermark; the window must hold a tag.
    """
    posts = _posts(spark, data_dir)
    window = choose_window(posts, qualifying=_tagged)
    if window is None:
        return _empty(spark, PANEL_RANKING_DDL)
    stamp = epoch_of(as_of) if as_of is not None else window.watermark + 600
    occurrences = explode_hashtags(_in_window(posts, window), "hashtags", ["sec"])
    return _ranked_hashtags(occurrences, stamp)


def panel_country_hashtags(spark: SparkSession, data_dir: str, country: str = TRACKED_COUNTRY,
                           as_of: TimeLike = None) -> DataFrame:
    """As ``panel_hashtags`` over the posts of one author country.

    The watermark comes from that country's posts alone, as a stream filtered
    by country sees it.
    """
    posts = _posts(spark, data_dir)
    gazetteer = read_table(spark, data_dir, "gazetteer")

    def in_country(near: DataFrame) -> DataFrame:
        return posts_of_country(post_locations(near), gazetteer, country)

    window = choose_window(posts, in_country, lambda near: posts_of_country(
        _tagged(near), gazetteer, country))
    if window is None:
        return _empty(spark, PANEL_RANKING_DDL)
    stamp = epoch_of(as_of) if as_of is not None else _feed_clock(posts)
    kept = posts_of_country(_in_window(posts, window), gazetteer, country)
    return _ranked_hashtags(explode_hashtags(kept, "hashtags", ["sec"]), stamp)


def viewed_minutes(refreshes: DataFrame, first_minute: int, last_minute: int) -> DataFrame:
    """Every minute in the range of each per-minute refresh, between two minutes of the data:
    ``refresh_id`` and the minute's start in epoch seconds."""
    refreshes = refreshes.filter((F.col("panel") == "per_minute") & F.col("range_from").isNotNull()
                                 & F.col("range_to").isNotNull()
                                 & (F.col("range_from") <= F.col("range_to")))
    from_s, to_s = F.unix_micros("range_from"), F.unix_micros("range_to")
    # First minute start >= range_from, last minute start <= range_to.
    first = F.greatest(F.ceil(from_s / 1_000_000 / MINUTE_SECONDS) * MINUTE_SECONDS,
                       F.lit(first_minute)).cast("long")
    last = F.least(floor_to(F.floor(to_s / 1_000_000).cast("long"), MINUTE_SECONDS),
                   F.lit(last_minute)).cast("long")
    return (refreshes.select("refresh_id", first.alias("_first"), last.alias("_last"))
            .filter(F.col("_first") <= F.col("_last"))
            .select("refresh_id", F.explode(F.sequence("_first", "_last",
                                                       F.lit(MINUTE_SECONDS).cast("long")))
                    .alias(BUCKET)))


def refresh_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged per-minute refresh answered with the minute counts in its own range:
    ``refresh_id, time, value``.

    Each refresh is expanded to the minutes of its range (clipped to the data's
    span) and equi-joined with the per-minute counts, so no refresh is compared
    with every minute.
    """
    posts = _posts(spark, data_dir)
    checkpoint_root(spark)
    per_minute = bucket_counts(post_times(posts), "sec", (), MINUTE_SECONDS).checkpoint()
    first, last = per_minute.agg(F.min(BUCKET), F.max(BUCKET)).first()
    if first is None:
        return _empty(spark, "refresh_id BIGINT, time TIMESTAMP, value BIGINT")
    minutes = viewed_minutes(read_table(spark, data_dir, "panel_refreshes"), first, last)
    return (minutes.join(per_minute, BUCKET)
            .select("refresh_id", F.timestamp_seconds(BUCKET).alias("time"),
                    F.col(PARTIAL).alias("value")))


DASHBOARD_COLUMNS = ["refresh_id", "panel", "time", "rank", "label", "value", "window_start",
                     "window_end"]


def _chosen_windows(refreshes: DataFrame, clocks: DataFrame, qualifying: DataFrame) -> DataFrame:
    """The latest closed window each refresh sees: ``refresh_id, start, end`` (epoch seconds).

    ``refreshes`` has ``refresh_id, t`` (issue time, epoch seconds) and the keys
    ``clock`` and ``kind`` naming which posts set its watermark and which make
    a window count.  ``clocks`` has ``clock, sec`` and ``qualifying`` has
    ``kind, sec``: one row per event second.  As of time t the watermark is the
    latest event second at or before t minus the window length; the window is
    the latest closed one holding a qualifying second.
    """
    latest = (as_of_max(refreshes, "refresh_id", "t", clocks, "sec", "sec", keys=["clock"])
              .filter(F.col("as_of_max").isNotNull())
              .select("refresh_id",
                      floor_to(F.col("as_of_max") - WINDOW_SECONDS, 60).alias("_e0")))
    probes = refreshes.select("refresh_id", "kind").join(latest, "refresh_id")
    before = (as_of_max(probes, "refresh_id", "_e0", qualifying, "sec", "sec", strict=True,
                        keys=["kind"])
              .filter(F.col("as_of_max").isNotNull()).select("refresh_id", "as_of_max"))
    end = F.least(F.col("_e0"), floor_to(F.col("as_of_max"), 60) + WINDOW_SECONDS)
    # One row per refresh, read by several joins: materialized once.
    return (latest.join(before, "refresh_id")
            .select("refresh_id", (end - WINDOW_SECONDS).alias("start"), end.alias("end"))
            .checkpoint())


def _answer(chosen: DataFrame, refreshes: DataFrame, panel: str, per_window: DataFrame) -> DataFrame:
    """Join each refresh's chosen window with that window's rows
    (``_start`` seconds, ``rank, label, value``)."""
    return (chosen.join(refreshes, "refresh_id")
            .join(per_window, F.col("start") == F.col("_start"))
            .select("refresh_id", F.lit(panel).alias("panel"), F.col("issued_at").alias("time"),
                    F.col("rank").cast("int"), F.col("label").cast("string"),
                    F.col("value").cast("long"), F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds("end").alias("window_end")))


def _shown_minutes(chosen: DataFrame) -> DataFrame:
    """``_start, _bucket``: each chosen window once per minute in it."""
    last = F.col("start") + WINDOW_SECONDS - MINUTE_SECONDS
    return chosen.select("start").distinct().select(F.col("start").alias("_start"), F.explode(
        F.sequence("start", last, F.lit(MINUTE_SECONDS).cast("long"))).alias(BUCKET))


def _shown_counts(per_minute: DataFrame, minutes: DataFrame, keys: list[str]) -> DataFrame:
    """``_start, keys, value``: minute counts summed over the chosen windows only."""
    return (per_minute.join(minutes, BUCKET).groupBy("_start", *keys)
            .agg(F.sum(PARTIAL).alias("value")))


def _shown_hashtags(posts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Hashtags of the chosen windows, ranked by use: ``_start, rank, label, value``.

    Only posts of minutes that lie in a chosen window are counted.
    """
    minutes = _shown_minutes(chosen)
    near = posts.withColumn(BUCKET, floor_to("sec", MINUTE_SECONDS)) \
        .join(minutes.select(BUCKET).distinct(), BUCKET, "left_semi")
    per_minute = bucket_counts(backfill_counts.hashtag_occurrences(near), "sec", ["hashtag"],
                               MINUTE_SECONDS).withColumnRenamed("hashtag", "label")
    return rank_within(_shown_counts(per_minute, minutes, ["label"]), ["_start"],
                       [F.desc("value"), F.asc_nulls_last("label")])


def dashboard_refresh_panels(spark: SparkSession, data_dir: str,
                             country: str = TRACKED_COUNTRY) -> DataFrame:
    """Every logged dashboard refresh answered with the rows its panel showed at its issue time:
    ``refresh_id, panel, time, rank, label, value, window_start, window_end``.

    A snapshot panel shows the latest window closed as of ``issued_at`` (the
    watermark being the latest event time up to then, minus 10 minutes):
    ``total`` one row, ``top_countries`` the top 20, ``hashtags`` and
    ``country_hashtags`` every tag ranked; ``time`` is the issue time.  A
    ``per_minute`` refresh gets the minute counts of its own range (``time`` is
    the minute).  Each refresh's window comes from as-of maxima over
    per-second summaries, and only windows that
    some refresh shows are counted.
    """
    posts = _posts(spark, data_dir)
    gazetteer = read_table(spark, data_dir, "gazetteer")
    log = read_table(spark, data_dir, "panel_refreshes").select(
        "refresh_id", "panel", "issued_at", F.unix_seconds("issued_at").alias("t"))
    tagged = post_hashtags(posts)
    checkpoint_root(spark)
    # One pass over the posts: per (location, second), whether a post there has a tag.
    # Every as-of lookup below reads these small summaries, so they are materialized.
    per_location = (tagged.filter(F.col("sec").isNotNull())
                    .groupBy("location", "sec")
                    .agg(F.coalesce(F.max(F.size("hashtags") > 0), F.lit(False)).alias("qualifies"),
                         F.count(F.lit(1)).alias("posts"))
                    .checkpoint())
    with_tag = (per_location.groupBy("sec").agg(F.max("qualifies").alias("qualifies"))
                .checkpoint())
    placed = attach_country(per_location, gazetteer).checkpoint()
    ukraine = (placed.filter(F.col("country") == country)
               .groupBy("sec").agg(F.max("qualifies").alias("qualifies"))
               .checkpoint())

    # Which posts set each panel's watermark ("clock") and which make a window count ("kind").
    clocks = with_tag.select(F.lit("all").alias("clock"), "sec").unionByName(
        ukraine.select(F.lit("country").alias("clock"), "sec"))
    qualifying = (with_tag.select(F.lit("any").alias("kind"), "sec")
                  .unionByName(with_tag.filter("qualifies").select(F.lit("tag").alias("kind"), "sec"))
                  .unionByName(ukraine.filter("qualifies")
                               .select(F.lit("country_tag").alias("kind"), "sec")))
    panel_keys = {"total": ("all", "any"), "top_countries": ("all", "any"),
                  "hashtags": ("all", "tag"), "country_hashtags": ("country", "country_tag")}
    clock_of = F.create_map(*[x for k, (c, _) in panel_keys.items() for x in (F.lit(k), F.lit(c))])
    kind_of = F.create_map(*[x for k, (_, q) in panel_keys.items() for x in (F.lit(k), F.lit(q))])
    snapshot = (log.filter(F.col("panel").isin(*panel_keys))
                .select("refresh_id", "t", clock_of[F.col("panel")].alias("clock"),
                        kind_of[F.col("panel")].alias("kind")))
    all_chosen = _chosen_windows(snapshot, clocks, qualifying)

    def chosen_for(panel: str) -> DataFrame:
        mine = log.filter(F.col("panel") == panel).select("refresh_id")
        return all_chosen.join(mine, "refresh_id", "left_semi")

    per_country = bucket_counts(placed, "sec", ["country"], MINUTE_SECONDS, weight="posts") \
        .withColumnRenamed("country", "label")
    chosen = chosen_for("total")
    totals = _shown_counts(per_country, _shown_minutes(chosen), []).select(
        "_start", F.lit(None).alias("rank"), F.lit(None).alias("label"), "value")
    answers = [_answer(chosen, log, "total", totals)]
    chosen = chosen_for("top_countries")
    countries = _shown_counts(per_country, _shown_minutes(chosen), ["label"])
    answers.append(_answer(chosen, log, "top_countries", top_k_per_group(
        countries, ["_start"], [F.desc("value"), F.asc("label")], TOP_COUNTRIES)))
    chosen = chosen_for("hashtags")
    answers.append(_answer(chosen, log, "hashtags", _shown_hashtags(tagged, chosen)))
    chosen = chosen_for("country_hashtags")
    home = placed.filter(F.col("country") == country).select(F.col("location").alias("_home")).distinct()
    answers.append(_answer(chosen, log, "country_hashtags", _shown_hashtags(
        tagged.join(home, F.col("location").eqNullSafe(F.col("_home")), "left_semi"), chosen)))
    series = refresh_minute_series(spark, data_dir).select(
        "refresh_id", F.lit("per_minute").alias("panel"), "time",
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("label"),
        F.col("value").cast("long").alias("value"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"))
    out = series
    for a in answers:
        out = out.unionByName(a)
    return out.select(*DASHBOARD_COLUMNS)
