"""How much of the conversation points to each account, directly or through other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.session import stored

# Share of an account's influence that it passes on; the rest is dealt evenly to all accounts.
PASSED_ON = 0.85
# Iteration ends when no account's influence changes by a larger share; what later steps would still
# change is less than six times that.
TOLERANCE = 1e-4


def mention_influence(posts: DataFrame) -> DataFrame:
    """``user_id, mentioned_by, influence`` for every author and every mentioned account.

    An account points to those that it mentions at least once, itself excepted, and passes 85 percent of its
    influence on to them in equal parts.  Accounts that mention nobody pass theirs on to all.
    Influence sums to 1 and is within 0.1 percent of the exact solution.  NULL ids are no accounts.

    Each step is one join of the distinct links with the present values and one sum per account,
    combined before the shuffle, so that an account mentioned by very many is no single task's work.
    """
    seen = stored(posts.select(F.col("User.Id").alias("a"), F.explode_outer(
        F.transform("UserMentionEntities", lambda m: m["Id"])).alias("b")).distinct(), "mentions")
    links = stored(seen.filter("a != b"), "links")
    passing = links.groupBy("a").agg(F.count(F.lit(1)).alias("points_to"))
    pointed = links.groupBy("b").agg(F.count(F.lit(1)).alias("mentioned_by"))
    ids = seen.select(F.col("a").alias("user_id")).union(seen.select("b")).filter("user_id IS NOT NULL")
    accounts = stored(ids.distinct()
                      .join(passing.withColumnRenamed("a", "user_id"), "user_id", "left")
                      .join(pointed.withColumnRenamed("b", "user_id"), "user_id", "left")
                      .select("user_id", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
                              "points_to"), "accounts")
    n = accounts.count()
    now = accounts.withColumn("influence", F.lit(1.0 / max(n, 1)))
    change = float(n > 0)
    while change > TOLERANCE:
        idle = now.filter("points_to IS NULL").agg(F.sum("influence")).first()[0] or 0.0
        received = (links.join(now.filter("points_to IS NOT NULL").select(
            F.col("user_id").alias("a"), (F.col("influence") / F.col("points_to")).alias("part")), "a")
            .groupBy(F.col("b").alias("user_id")).agg(F.sum("part").alias("received")))
        after = ((1 - PASSED_ON) / n + PASSED_ON * idle / n) \
            + PASSED_ON * F.coalesce("received", F.lit(0.0))
        now = stored(now.withColumnRenamed("influence", "before").join(received, "user_id", "left")
                     .select("user_id", "mentioned_by", "points_to", "before", after.alias("influence")),
                     "influence")
        change = now.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0]
        now = now.drop("before")
    return now.select("user_id", "mentioned_by", "influence")
