"""The command-line job runner."""

from __future__ import annotations

import pytest

from conftest import data_dir
from trendstream.__main__ import main
from trendstream.plans import backfill


def test_run_writes_the_job_result_and_never_replaces_a_path(spark, tmp_path):
    out = str(tmp_path / "tags")
    d = data_dir("sf0.001")
    assert main(["run", "sliding_hashtag_counts", d, "--output", out]) == 0
    written = spark.read.parquet(out)
    expected = backfill.sliding_hashtag_counts(spark, d)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    with pytest.raises(Exception):
        main(["run", "sliding_hashtag_counts", d, "--output", out])
