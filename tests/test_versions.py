"""Versioned tables: readers, retries, two writers at once, upkeep."""

from __future__ import annotations

import datetime as dt
import os

from trendstream.streaming import versions
from trendstream.streaming.sinks import AppendTable, OverwriteTable
from trendstream.streaming.versions import Upkeep, VersionedTable

DDL = "num BIGINT, window_end TIMESTAMP"
NOON = dt.datetime(2024, 1, 1, 12)


def _rows(spark, *minutes):
    return spark.createDataFrame([(m, NOON + dt.timedelta(minutes=m)) for m in minutes], DDL)


def _nums(df):
    return sorted(r["num"] for r in df.collect())


def _folders(path):
    return sorted(f for f in os.listdir(path) if not f.startswith("_"))


def test_upkeep_merges_files_and_expires_windows(spark, tmp_path):
    path = str(tmp_path / "counts")
    sink = AppendTable(path)
    for i in range(4):
        sink(_rows(spark, i * 40, i * 40 + 1), i)
    table = VersionedTable(spark, path)
    before = table.read()
    everything = Upkeep("window_end", None).apply(table, 0)
    assert _nums(table.read()) == [0, 1, 40, 41, 80, 81, 120, 121]
    assert Upkeep("window_end", None).apply(table, 0) == everything
    kept = Upkeep("window_end", 3600).apply(table)
    # The latest window ends at minute 121: one that ends at minute 61 or before is too old.
    assert _nums(table.read()) == [80, 81, 120, 121]
    assert Upkeep("window_end", 3600).apply(table) == kept
    assert len(kept.folders) == 1
    table.remove_unused(0)
    assert _folders(path) == list(kept.folders)
    assert before is not None


def test_readers_of_the_old_version_finish(spark, tmp_path):
    path = str(tmp_path / "counts")
    sink = OverwriteTable(path)
    sink(_rows(spark, 1, 2), 0)
    opened = VersionedTable(spark, path).read()
    sink(_rows(spark, 3), 1)
    Upkeep("window_end").apply(VersionedTable(spark, path))
    assert _nums(opened) == [1, 2]
    assert _nums(VersionedTable(spark, path).read()) == [3]


def test_two_writers_lose_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.add(_rows(spark, 1), "a", 0)

    def merge(rows):
        # Another stream's batch arrives while the files are merged.
        table.add(_rows(spark, 2), "b", 0)
        return rows

    table.rewrite(merge)
    assert _nums(table.read()) == [1, 2] and table.version().number == 3
    table.rewrite(lambda rows: (table.add(_rows(spark, 9), "a", 1, instead=True), rows)[1])
    assert _nums(table.read()) == [9]
    first = table.version()
    assert not table._publish(first)


def test_an_unfinished_write_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.add(_rows(spark, 1), "a", 0)
    table._write(_rows(spark, 5), "batch")  # as after a crash before the version is published
    assert _nums(table.read()) == [1]
    table.add(_rows(spark, 5), "a", 1)
    table.add(_rows(spark, 5), "a", 1)
    assert _nums(table.read()) == [1, 5]


def test_folders_of_other_processes_are_left_alone(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.add(_rows(spark, 1), "a", 0)
    old = table.version().folders
    monkeypatch.setattr(versions, "_made", set())
    table.add(_rows(spark, 2), "a", 1, instead=True)
    assert table.remove_unused(0) == list(old)
    assert set(old) < set(_folders(tmp_path / "t"))
