"""The physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import contextlib
import io
import re

from conftest import data_dir
from trendstream.plans import backfill, serving


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_panel_reads_only_its_window_and_columns(spark):
    plan = _plan(serving.panel_top_countries(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(CreatedAt," in plan and "LessThanOrEqual(CreatedAt," in plan
    assert "ReadSchema: struct<CreatedAt:bigint,User:struct<Location:string>>" in plan


def test_country_counts_prune_nested_columns_and_broadcast_the_gazetteer(spark):
    plan = _plan(backfill.sliding_country_counts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<CreatedAt:bigint,User:struct<Location:string>>" in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_per_window_limits_groups_before_the_shuffle(spark):
    plan = _plan(backfill.top_hashtags_per_window(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_window_counts_aggregate_before_fanning_out(spark):
    plan = _plan(backfill.sliding_hashtag_counts(spark, data_dir("sf0.01")))
    # Operator details are numbered from the scan up: the per-minute partial
    # count comes before the fan-out into windows, which comes before the sum.
    count_at = plan.index("[partial_count(1)]")
    fan_out = re.search(r"\(\d+\) Generate\nInput.*\nArguments: explode\(sequence", plan)
    assert fan_out and count_at < fan_out.start() < plan.index("partial_sum")


def test_country_is_chosen_before_hashtags_are_exploded(spark):
    plan = _plan(backfill.country_hashtag_counts(spark, data_dir("sf0.01")))
    assert plan.index("LeftSemi") < plan.index("posexplode")
