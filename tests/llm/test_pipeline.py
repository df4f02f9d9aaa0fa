"""The corpus pipeline on a small table made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n)) + "."


def test_every_stage_takes_effect(spark, tmp_path):
    item, passage = _text("item", 30), _text("passage", 80)
    texts = {i: _text(i) for i in range(60)}
    texts[60] = texts[1] + " more"                         # near copy
    texts[61] = _text(61) + " " + item + " " + _text(62)     # benchmark passage
    texts[62], texts[63] = _text(63) + " " + passage, _text(64) + " " + passage
    texts[64], texts[65], texts[66] = "too short", "", None
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or "")) for i, t in texts.items()]
    rows.append((None, _text("nobody"), "en", "web", 5))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(60), 62, 63, None}
    assert all(found[i] == texts[i] for i in (*range(60), 62))
    assert found[63].split() == _text(64).split()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
