"""Running a job's expected-result SQL in DuckDB and comparing rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["posts", "topic_records", "deletion_notices", "gazetteer", "panel_refreshes"]


def run_duckdb(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        con.execute("SET TimeZone = 'UTC'")
        cur = con.execute(sql)
        return [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ("ts", int(ts.value // 1000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = Counter(tuple(norm(v) for v in r) for r in actual)
    e = Counter(tuple(norm(v) for v in r) for r in expected)
    if a != e:
        missing = [str(r)[:300] for r in list((e - a).elements())[:5]]
        extra = [str(r)[:300] for r in list((a - e).elements())[:5]]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}")
