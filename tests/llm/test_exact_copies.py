"""Exact copies and their quotient filters against plain counting."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from trendstream.llm.exact_copies import (exact_copies, filter_columns, filter_values,
                                          fingerprint_filters, merge_filters, repeated_fingerprints)

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(UPPER_TO_LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=str)


def _found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_copies_of_odd_rows(spark):
    # Made-up texts: null, empty, blank, other cases, non-Latin, very long, one very common text.
    texts = ["Hello World", "hello world", "hello  world", None, "", " ", "ÀB", "àb", "Àb", "語 言",
             "x" * 3_000_000, "X" * 3_000_000]
    rows = list(enumerate(texts)) + [(100 + i, "Same") for i in range(400)] + \
        [(7, "àb"), (None, "same"), (None, "nobody"), (None, "nobody"), (None, "alone")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, i, "k") for i, t in rows],
                                 "doc_id long, text string, keep_id long, kept string")
    assert _found(exact_copies(docs.repartition(5))) == _expected(rows)


def test_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filters_keep_every_value_and_count():
    rng = np.random.default_rng(5)
    for bits in (64, 60, 8):
        for n in (0, 1, 2, 100):
            values = np.unique(rng.integers(0, 2 ** min(bits, 63), n, np.uint64))
            counts = rng.integers(1, 4, len(values))
            found, times = filter_values(filter_columns(values, counts, bits), bits)
            assert np.array_equal(found, values) and np.array_equal(times, counts)


def test_merged_filters_count_over_all_partitions(spark):
    rng = random.Random(2)
    values = [rng.choice([-2 ** 63, -1, 0, 5, 2 ** 63 - 1, rng.getrandbits(63)]) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "fingerprint long")
    for slice_bits in (0, 3):
        merged = merge_filters(fingerprint_filters(rows.repartition(6), slice_bits), slice_bits)
        found = {r["fingerprint"]: r["times"]
                 for r in repeated_fingerprints(merged, slice_bits).collect()}
        assert found == {v: values.count(v) for v in values if values.count(v) > 1}
