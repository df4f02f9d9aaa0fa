"""Result-table sinks: retries change nothing, newer rows replace older ones by key."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from trendstream.streaming import sinks
from trendstream.streaming.sinks import (AppendTable, MergeTable, OverwriteTable, read_merged,
                                         read_row_log, read_table)

DDL = "num BIGINT, start STRING, nationality STRING"


def _batch(spark, rows):
    return spark.createDataFrame(rows, DDL)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_inserts_replaces_and_ignores_retries(spark, tmp_path):
    path, log = str(tmp_path / "merge"), str(tmp_path / "log")
    sink = MergeTable(path, ["start", "nationality"], row_log=log)
    schema = StructType.fromDDL(DDL)
    sink(_batch(spark, [(1, "w1", "Ukraine"), (2, "w1", "Poland")]), 0)
    sink(_batch(spark, []), 1)
    sink(_batch(spark, [(5, "w1", "Ukraine"), (3, "w2", "Unknown")]), 2)
    once = _rows(read_merged(spark, path, ["start", "nationality"], schema))
    sink(_batch(spark, [(5, "w1", "Ukraine"), (3, "w2", "Unknown")]), 2)
    again = _rows(read_merged(spark, path, ["start", "nationality"], schema))
    assert once == again == [(2, "w1", "Poland"), (3, "w2", "Unknown"), (5, "w1", "Ukraine")]
    logged = sorted((r.batch_id, r.rows) for r in read_row_log(spark, log).collect())
    assert logged == [(0, 2), (1, 0), (2, 2)]


def test_append_retry_does_not_duplicate(spark, tmp_path):
    path = str(tmp_path / "append")
    sink = AppendTable(path)
    sink(_batch(spark, [(1, "w1", "a")]), 0)
    sink(_batch(spark, [(2, "w2", "b")]), 1)
    sink(_batch(spark, [(2, "w2", "b")]), 1)
    assert _rows(read_table(spark, path, StructType.fromDDL(DDL))) == [(1, "w1", "a"), (2, "w2", "b")]


def test_overwrite_keeps_last_non_empty_batch(spark, tmp_path):
    path = str(tmp_path / "overwrite")
    sink = OverwriteTable(path)
    sink(_batch(spark, [(1, "w1", "a")]), 0)
    sink(_batch(spark, [(2, "w2", "b"), (3, "w2", "c")]), 1)
    sink(_batch(spark, []), 2)
    assert _rows(read_table(spark, path, StructType.fromDDL(DDL))) == [(2, "w2", "b"), (3, "w2", "c")]


def test_a_damaged_table_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    from pyspark.sql.types import LongType, StructType
    schema = StructType().add("num", LongType())
    assert sinks.read_table(spark, str(tmp_path / "none"), schema).count() == 0
    (tmp_path / "bad").mkdir()
    # Made-up damage: not a Parquet file.
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception, match="."):
        sinks.read_table(spark, str(tmp_path / "bad"), schema).count()
