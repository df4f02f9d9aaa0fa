"""What dashboards showed by the time they asked, next to what turned out to be true.

Posts have two times: when they were written (event time) and when they were delivered.  A refresh at time t
knows the posts delivered by t.  From one row per minute of event time, with its first delivery, running
maxima tell which window each refresh chose.  The refreshes' windows then meet their own counts and
the few posts delivered after someone had looked; no refresh is compared with all posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.operators.running import latest_at, running
from trendstream.operators.windows import DELAY_SECONDS, MINUTE_SECONDS, WINDOW_SECONDS
from trendstream.session import stored

# Panels with one latest window: whose posts move its watermark, and whose make a window count.
PANELS = {"total": ("any", "any"), "top_countries": ("any", "any"), "hashtags": ("any", "tagged"),
          "country_hashtags": ("own", "own_tagged")}


def lateness(posts: DataFrame) -> DataFrame:
    """Posts by how late they came: ``late_minutes, posts, covered``.

    ``posts`` has ``at`` (delivery) and ``sec`` (event time, epoch seconds).  A post is as late as its event time
    lies behind the latest one delivered strictly before it.  ``covered`` is the share of
    posts at most that late.
    """
    counted = stored(posts.groupBy("at", "sec").agg(F.count(F.lit(1)).alias("n")), "deliveries")
    known = running(counted, "at", "sec").select("at", "before")
    late = F.greatest(F.coalesce(F.col("before") - F.col("sec"), F.lit(0)), F.lit(0))
    minutes = (counted.join(known, "at")
               .groupBy(F.floor(late / MINUTE_SECONDS).alias("late_minutes"))
               .agg(F.sum("n").alias("posts")))
    # One row per minute of lateness.
    upto = F.sum("posts").over(Window.orderBy("late_minutes"))
    everyone = F.sum("posts").over(Window.partitionBy())
    return minutes.select("late_minutes", "posts", (upto / everyone).alias("covered"))


def chosen_windows(refreshes: DataFrame, posts: DataFrame, country: str) -> DataFrame:
    """The latest closed window that each refresh could know of: ``refresh_id, panel, at, start``.

    ``refreshes`` has ``refresh_id, panel, at``; ``posts`` has ``at, sec, country, hashtags``.
    """
    own, tagged = F.col("country") == country, F.size("hashtags") > 0
    groups = {"any": F.lit(True), "tagged": tagged, "own": own, "own_tagged": own & tagged}
    minutes = posts.groupBy(F.floor(F.col("sec") / MINUTE_SECONDS).alias("minute")).agg(
        *[F.min(F.when(having, F.col("at"))).alias(name) for name, having in groups.items()])
    first = stored(minutes.select("minute", F.explode(F.array(*[
        F.struct(F.lit(panel).alias("panel"), F.col(clock).alias("clock"), F.col(shown).alias("shown"))
        for panel, (clock, shown) in PANELS.items()])).alias("p")).select("minute", "p.*"), "minutes")

    # A window may close once a post has come that is a window and the delay later than its start.
    ahead = DELAY_SECONDS // MINUTE_SECONDS + 1
    later = Window.partitionBy("panel").orderBy("minute").rangeBetween(ahead, Window.unboundedFollowing)
    visible = (first.withColumn("closing", F.min("clock").over(later))
               .filter("shown IS NOT NULL AND closing IS NOT NULL")
               .select("panel", F.greatest("shown", "closing").alias("at"), "minute"))
    asked = refreshes.filter(F.col("panel").isin(*PANELS)).select("refresh_id", "panel", "at")
    newest = latest_at(asked, first.filter("clock IS NOT NULL")
                       .select("panel", F.col("clock").alias("at"), "minute"), "at", "minute", ["panel"])
    found = latest_at(newest.withColumnRenamed("upto", "newest"), visible, "at", "minute", ["panel"])
    window = WINDOW_SECONDS // MINUTE_SECONDS
    end = F.least(F.col("newest") - DELAY_SECONDS // MINUTE_SECONDS, F.col("upto") + window)
    return found.select("refresh_id", "panel", "at", ((end - window) * MINUTE_SECONDS).alias("start"))


def _labelled(posts: DataFrame, country: str) -> DataFrame:
    """``panel, label, minute, at`` for everything that some panel counts in a post."""
    def row(panel, label):
        return F.struct(F.lit(panel).alias("panel"), label.cast("string").alias("label"))

    tags = F.coalesce("hashtags", F.array().cast("array<string>"))
    own_tags = F.when(F.col("country") == country, tags).otherwise(F.array().cast("array<string>"))
    rows = F.concat(
        F.array(row("total", F.lit(None)), row("per_minute", F.lit(None)),
                row("top_countries", F.col("country"))),
        F.transform(tags, lambda t: row("hashtags", t)),
        F.transform(own_tags, lambda t: row("country_hashtags", t)))
    return posts.select(F.explode(rows).alias("r"), "at", (
        F.floor(F.col("sec") / MINUTE_SECONDS) * MINUTE_SECONDS).alias("minute")) \
        .select("r.*", "minute", "at")


def shown_and_final(views: DataFrame, posts: DataFrame, country: str) -> DataFrame:
    """``refresh_id, start, label, shown_num, final_num``: every label's count in each viewed window, by the
    time of the refresh and in the end.

    ``views`` has ``refresh_id, panel, at, start``; windows of panel ``per_minute`` are one minute long.
    """
    windows = views.groupBy("panel", "start").agg(F.min("at").alias("first_view"))
    last = F.when(F.col("panel") == "per_minute", F.col("start")).otherwise(
        F.col("start") + WINDOW_SECONDS - MINUTE_SECONDS)
    minutes = stored(windows.select("*", F.explode(F.sequence(
        "start", last, F.lit(MINUTE_SECONDS).cast("long"))).alias("minute")), "viewed-minutes")
    # Only posts that came after the first look at one of their windows can have been missed.
    looked = minutes.groupBy("panel", "minute").agg(F.min("first_view").alias("looked"))
    cells = stored(_labelled(posts, country).join(looked, ["panel", "minute"])
                   .groupBy("panel", "minute", "label",
                            F.when(F.col("at") > F.col("looked"), F.col("at")).alias("at"))
                   .agg(F.count(F.lit(1)).alias("n")), "cells")
    counted = cells.join(minutes.drop("first_view"), ["panel", "minute"])
    final = counted.groupBy("panel", "start", "label").agg(
        F.sum("n").alias("final_num"), F.max("at").alias("last_at"))
    rows = stored(views.join(final, ["panel", "start"]), "shown")
    # Counted backwards in time: what was delivered strictly after the refresh.
    keys = ["panel", "start", "label"]
    late = counted.filter("at IS NOT NULL").select(*keys, (-F.col("at")).alias("back"), "n")
    # A refresh after the last late post missed nothing.
    missed_some = rows.filter(F.col("last_at") > F.col("at")).withColumn("back", -F.col("at"))
    asked = missed_some.select(*keys, "back", F.lit(None).cast("long").alias("n"))
    missed = running(late.unionByName(asked), "back", "n", keys, "sum").filter("before IS NOT NULL") \
        .select(*[F.col(k).alias(f"_{k}") for k in [*keys, "back"]], F.col("before").alias("missed"))
    same = (F.col("panel") == F.col("_panel")) & (F.col("start") == F.col("_start")) \
        & (F.col("back") == F.col("_back")) & F.col("label").eqNullSafe(F.col("_label"))
    complete = rows.filter(F.coalesce(F.col("last_at") <= F.col("at"), F.lit(True)))
    return (missed_some.join(missed, same, "left")
            .select("refresh_id", "start", "label", "final_num", F.coalesce("missed", F.lit(0)).alias("missed"))
            .unionByName(complete.select("refresh_id", "start", "label", "final_num",
                                         F.lit(0).cast("long").alias("missed")))
            .select("refresh_id", "start", "label", (F.col("final_num") - F.col("missed")).alias("shown_num"),
                    "final_num"))
