"""The trained place recogniser: accuracy on held-out judgements, and what it must not use."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from trendstream.operators import place_model
from trendstream.sources.tables import read_table


def test_held_out_accuracy_and_null(spark):
    labels = read_table(spark, data_dir("sf0.01"), "location_labels")
    model = place_model.train(labels.filter(~F.col("held_out")))
    assert place_model.accuracy(model, labels.filter("held_out")) >= 0.75
    probe = spark.createDataFrame([("Kyiv",), (None,)], "location string")
    assert [r.country for r in place_model.predict(model, probe).collect()] == ["Ukraine", "Unknown"]


def test_without_decided_judgements_every_place_is_unknown(spark):
    labels = spark.createDataFrame([("Kyiv", None)], "location string, country string")
    model = place_model.train(labels)
    assert place_model.predict(model, labels.select("location")).first().country == "Unknown"
