"""The status archive: notices before and after statuses, redeliveries, merging in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from trendstream.schema import DELETE_TOPIC, STATUS_TOPIC, TOPIC_RECORD_DDL
from trendstream.sources.topic import status_changes
from trendstream.streaming.archive import ArchiveUpkeep, archived
from trendstream.streaming.sinks import AppendTable
from trendstream.streaming.versions import VersionedTable


def _record(topic, minute, offset, **value):
    # A made-up message.
    at = dt.datetime(2025, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
    return (None, json.dumps(value).encode(), topic, 0, offset, at, 0)


def test_the_order_of_delivery_does_not_matter(spark, tmp_path):
    batches = [
        [_record(STATUS_TOPIC, 1, 1, Id=1, Text="first"), _record(STATUS_TOPIC, 1, 2, Id=2, Text="two")],
        [_record(STATUS_TOPIC, 5, 3, Id=1, Text="newest"), _record(DELETE_TOPIC, 2, 1, StatusId=2, UserId=9),
         _record(DELETE_TOPIC, 2, 2, StatusId="1"), _record(DELETE_TOPIC, 2, 3, StatusId=1.5)],
        [_record(STATUS_TOPIC, 4, 4, Id=1, Text="older"), _record(STATUS_TOPIC, 9, 5, Id=2, Text="again"),
         _record(STATUS_TOPIC, 1, 6, Id=None, Text="nobody"), _record(DELETE_TOPIC, 1, 4, StatusId=77)],
    ]
    for i, order in enumerate(itertools.permutations(batches)):
        path = str(tmp_path / str(i))
        sink = AppendTable(path, upkeep=ArchiveUpkeep(every=2, purge=2))
        for batch_id, batch in enumerate(order):
            sink(status_changes(spark.createDataFrame(batch, TOPIC_RECORD_DDL)), batch_id)
        table = VersionedTable(spark, path)
        assert [(r["id"], r["text"]) for r in archived(table).collect()] == [(1, "newest")]
        ArchiveUpkeep().apply(table, 0)
        assert [(r["id"], r["text"]) for r in archived(table).collect()] == [(1, "newest")]
        # Deleted texts are out of storage; their ids stay to keep out later copies.
        stored = {r["id"]: r["text"] for r in table.read().collect()}
        assert stored == {1: "newest", 2: None, 77: None}
