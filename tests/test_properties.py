"""Laws between jobs, and operators checked against brute force on built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from trendstream.operators.heavy_hitters import window_heavy_hitters
from trendstream.operators.ranking import rank_all, top_k_per_group
from trendstream.operators.windows import window_counts
from trendstream.plans import backfill

SF = "sf0.001"


def _by_start(df, col="num"):
    return {r[0]: r[1] for r in df.groupBy("window_start").agg(F.sum(col)).collect()}


def test_country_counts_sum_to_totals_and_matrix_to_hashtags(spark):
    d = data_dir("odd")
    assert _by_start(backfill.sliding_country_counts(spark, d)) == \
        _by_start(backfill.sliding_totals(spark, d))
    matrix = backfill.country_hashtag_matrix(spark, d)
    hashtags = backfill.sliding_hashtag_counts(spark, d)
    summed = matrix.groupBy("window_start", "hashtag").agg(F.sum("num").alias("num"))
    assert summed.exceptAll(hashtags.select("window_start", "hashtag", "num")).count() == 0
    ukraine = matrix.filter(F.col("country") == "Ukraine").drop("country")
    assert ukraine.exceptAll(backfill.country_hashtag_counts(spark, d)).count() == 0


def test_two_step_windows_equal_direct_sliding_windows(spark):
    rng = random.Random(7)
    # Built rows: hot key, negative times, repeated rows, NULL keys and times.
    rows = [(rng.choice([rng.randint(-4000, 4000), None]), rng.choice(["hot", "hot", "x", None]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "sec long, key string")
    mine = window_counts(df, "sec", ["key"]).select("window_start", "key", "num")
    direct = (df.filter(F.col("sec").isNotNull())
              .groupBy(F.window(F.timestamp_seconds("sec"), "10 minutes", "1 minute"), "key")
              .agg(F.count(F.lit(1)).alias("num"))
              .select(F.col("window.start").alias("window_start"), "key", "num"))
    assert mine.exceptAll(direct).count() == 0 and direct.exceptAll(mine).count() == 0


def test_rank_all_equals_a_single_ordered_numbering(spark):
    rng = random.Random(3)
    rows = [(f"t{i}", rng.randint(1, 40)) for i in range(2000)] + [(None, 5)]
    df = spark.createDataFrame(rows, "value string, metric long").repartition(7)
    order = [F.desc("metric"), F.asc_nulls_last("value")]
    mine = rank_all(df, order).select("rank", "value", "metric")
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert mine.exceptAll(expected.select("rank", "value", "metric")).count() == 0
    assert mine.count() == len(rows)


def test_top_k_per_group_keeps_k_best(spark):
    df = spark.createDataFrame([(g, f"h{i}", (i * 7) % 11) for g in range(5) for i in range(30)],
                               "g int, h string, n int")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("h")], 3).collect()
    assert len(got) == 15 and {r["rank"] for r in got} == {1, 2, 3}


def test_heavy_hitters_bounds_hold_with_small_summaries(spark):
    rng = random.Random(11)
    # Built rows: a few heavy tags over a tail much longer than a sketch, spread over 30 minutes.
    tags = ["heavy"] * 400 + ["mid"] * 100 + [f"tail{i}" for i in range(2000)]
    rows = [(rng.randint(0, 1800), rng.choice(tags)) for _ in range(20000)] + [(5, None)] * 50
    df = spark.createDataFrame(rows, "sec long, hashtag string").repartition(9)
    support, error = 3, 3.5 / 512     # 384 tracked tags need a sketch of 512
    got = {(r.window_start, r.hashtag): r.est
           for r in window_heavy_hitters(df, tracked=384, support_percent=support).collect()}
    exact = window_counts(df.filter("hashtag IS NOT NULL"), "sec", ["hashtag"]).collect()
    totals = {}
    for r in exact:
        totals[r.window_start] = totals.get(r.window_start, 0) + r.num
    counts = {(r.window_start, r.hashtag): r.num for r in exact}
    for (w, h), est in got.items():
        c = counts.get((w, h), 0)
        assert c <= est <= c + error * totals[w]
    for (w, h), c in counts.items():
        if c * 100 >= support * totals[w]:
            assert (w, h) in got


def test_rank_within_groups_equals_row_number(spark):
    from trendstream.operators.ranking import rank_within
    rng = random.Random(9)
    # Built rows: one group holds most rows, plus small groups and a NULL label.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 20)}", f"t{i}", rng.randint(1, 30))
            for i in range(4000)] + [("g1", None, 7), (None, "x", 3), (None, "y", 3)]
    df = spark.createDataFrame(rows, "grp string, label string, n long").repartition(9)
    order = [F.desc("n"), F.asc_nulls_last("label")]
    mine = rank_within(df, ["grp"], order).select("grp", "label", "n", "rank")
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert mine.count() == len(rows)
    assert mine.exceptAll(expected.select("grp", "label", "n", "rank")).count() == 0


def test_as_of_max_equals_brute_force(spark):
    from trendstream.operators.asof import as_of_max
    rng = random.Random(5)
    # Built points and probes, negative times and probes before every point included.
    points = [(rng.randint(-4000, 20000), rng.randint(-50, 1000)) for _ in range(500)]
    probes = [(i, rng.randint(-8000, 25000)) for i in range(300)]
    pts = spark.createDataFrame(points, "t long, v long")
    prb = spark.createDataFrame(probes, "id long, t long")
    for strict in (False, True):
        got = {r.id: r.as_of_max for r in as_of_max(prb, "id", "t", pts, "t", "v", strict).collect()}
        for i, t in probes:
            vals = [v for pt, v in points if (pt < t if strict else pt <= t)]
            assert got[i] == (max(vals) if vals else None)


def test_heavy_hitter_guarantees_on_feed_data(spark):
    d = data_dir("odd")
    exact = backfill.sliding_hashtag_counts(spark, d).filter(F.col("hashtag").isNotNull()).collect()
    totals, counts = {}, {}
    for r in exact:
        totals[r.window_start] = totals.get(r.window_start, 0) + r.num
        counts[(r.window_start, r.hashtag)] = r.num
    got = {(r.window_start, r.hashtag): r.est for r in backfill.approx_top_hashtags(spark, d).collect()}
    for (w, h), est in got.items():
        c = counts.get((w, h), 0)
        assert c <= est <= c + 0.001 * totals[w]
        assert c >= 0.009 * totals[w]
    for (w, h), c in counts.items():
        if c >= 0.01 * totals[w]:
            assert (w, h) in got
