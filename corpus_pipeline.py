"""From raw documents to a training corpus: filter, deduplicate, decontaminate and mix.

``STAGES`` are applied in order, each to what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.decontamination import benchmark_hits
from trendstream.llm.mixing import interleave
from trendstream.llm.near_duplicates import near_duplicate_groups
from trendstream.llm.outliers import quality
from trendstream.llm.repeated_passages import remove_repeated_passages
from trendstream.session import stored
from trendstream.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``rejected`` (``doc_id``).

    Rows that share a doc_id are one document.  Rows without one stay: nothing tells which was rejected.
    """
    gone = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, quality(docs).filter(~F.col("kept")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).filter(~F.col("kept")))


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those with nothing left go.

    A column ``n_chars`` gets the new length.
    """
    cut = remove_repeated_passages(docs).filter(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark's items."""
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, hits.filter("contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in training order, their sources mixed to target weights."""
    return interleave(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", passages_once),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents``; each result is stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
