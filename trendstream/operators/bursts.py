"""The time span in which each hashtag stood out most from the overall flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstream.operators.counts import hashtag_occurrences
from trendstream.operators.running import running
from trendstream.operators.windows import BUCKET, MINUTE_SECONDS, PARTIAL, bucket_counts
from trendstream.session import stored


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """``hashtag, burst_start, burst_end, num, total, score``: the best span of whole minutes per hashtag.

    ``posts`` has ``sec`` and ``hashtags``.  A span's score is the share of the hashtag's occurrences inside
    it minus the share of all hashtags' occurrences; of equal scores, the earliest start and then the
    earliest end win.  NULL hashtags and posts without event time are left out.

    With running totals up to each minute, a span's score is the difference of two numbers, one per
    end.  So the best start for each last minute is a running minimum, and no pair of minutes is compared.
    Scores are compared as whole numbers, multiplied by both totals.  A hashtag has at most one row
    per minute of the history, however often it is used.
    """
    used = hashtag_occurrences(posts).filter(F.col("hashtag").isNotNull())
    minutes = stored(bucket_counts(used, "sec", ["hashtag"], MINUTE_SECONDS), "hashtag-minutes")
    flow = minutes.groupBy(BUCKET).agg(F.sum(PARTIAL).alias("_all"))
    everything = F.lit(minutes.agg(F.sum(PARTIAL)).first()[0] or 0).cast("decimal(19,0)")
    flow = running(flow, BUCKET, "_all", how="sum").select(
        BUCKET, F.coalesce("before", F.lit(0)).alias("_all_before"), F.col("upto").alias("_all_upto"))

    tag = Window.partitionBy("hashtag")
    so_far = tag.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def level(own, overall):
        return F.col(own).cast("decimal(19,0)") * everything \
            - F.col(overall).cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")

    spans = (minutes.join(flow, BUCKET)
             .withColumn("total", F.sum(PARTIAL).over(tag))
             .withColumn("_upto", F.sum(PARTIAL).over(so_far))
             .withColumn("_before", F.col("_upto") - F.col(PARTIAL))
             .withColumn("_from", F.min(F.struct(level("_before", "_all_before").alias("level"),
                                                 F.col(BUCKET).alias("start"), "_before", "_all_before"))
                         .over(so_far))
             .withColumn("_gain", level("_upto", "_all_upto") - F.col("_from.level")))
    best = spans.groupBy("hashtag").agg(F.min(F.struct(
        (-F.col("_gain")).alias("loss"), F.col("_from.start").alias("start"), F.col(BUCKET).alias("last"),
        (F.col("_upto") - F.col("_from._before")).alias("num"), "total",
        (F.col("_all_upto") - F.col("_from._all_before")).alias("overall"))).alias("b"))
    return best.select(
        "hashtag", F.timestamp_seconds("b.start").alias("burst_start"),
        F.timestamp_seconds(F.col("b.last") + MINUTE_SECONDS).alias("burst_end"), "b.num", "b.total",
        (F.col("b.num") / F.col("b.total") - F.col("b.overall") / everything.cast("double")).alias("score"))
