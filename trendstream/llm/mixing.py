"""Mixing sources to target weights.

A source's documents are cut into blocks of equal text length.  Block k of a source with weight
w may start at time k / w and is due at (k + 1) / w, one block taking one unit of time.  Serving the
released block with the earliest deadline keeps every source within one block of its weight at
any time.

The schedule has a bounded number of blocks, so it is made in one go: blocks are longer in a very large corpus.
Sources that have no more than one block in all can't be off by more, so they share one stream.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.session import stored
from trendstream.sources.tables import read_table

BLOCK_CHARS = 250_000
# Blocks in a schedule: in a larger corpus, blocks grow.  It also bounds the sources with more than one.
BLOCKS = 1 << 18
# Weights are whole numbers of this share of their sum.
EXACT = 1 << 53


def earliest_deadline_first(weights: Sequence[int], blocks: Sequence[int],
                            total: int | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """``source, block, release, deadline, slot`` of every block, given each source's whole-number weight
    and number of blocks; the weights' sum is ``total``."""
    total = total or sum(weights)

    def window(source: int, k: int) -> tuple[int, int]:
        return k * total // weights[source], -(-(k + 1) * total // weights[source])

    coming = [(*window(i, 0), i, 0) for i, n in enumerate(blocks) if n]
    heapq.heapify(coming)
    ready: list[tuple[int, int, int, int]] = []
    now = 0
    while coming or ready:
        if not ready:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            release, deadline, source, k = heapq.heappop(coming)
            heapq.heappush(ready, (deadline, source, k, release))
        deadline, source, k, release = heapq.heappop(ready)
        yield source, k, release, deadline, now
        if k + 1 < blocks[source]:
            heapq.heappush(coming, (*window(source, k + 1), source, k + 1))
        now += 1


def _streams(sizes: DataFrame, weights: Mapping[str | None, float] | None,
             temperature: float, block: int) -> list[tuple[str | None, bool, float, int]]:
    """The streams to schedule: ``name, whether it is one source, weight, text length``.

    Sources with more than one block, or a weight worth one, are streams of their own (2 * BLOCKS at
    most, and those that ``weights`` names).  All others share the last stream.
    """
    size = F.col("size").cast("double")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(size, F.lit(temperature)))
        total = weighted.agg(F.sum("weight")).first()[0] or 0.0
        own = (F.col("size") > block) | (F.col("weight") * BLOCKS > total)
    else:
        given = sizes.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items() if w > 0], "name string, given double")
        named = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left")
        # Sources without a weight keep their share of the text.
        text, rest, told = named.agg(
            F.sum(size), F.sum(F.when(F.col("given").isNull(), size)), F.sum("given")).first()
        scale = (told or 1.0) / max((text or 0.0) - (rest or 0.0), 1.0)
        weighted = named.withColumn("weight", F.coalesce("given", size * scale))
        own = F.col("given").isNotNull() | (F.col("size") > block)
    weighted = stored(weighted.select("source", "size", "weight", own.alias("own")), "weights")
    streams = [(r["source"], True, r["weight"], r["size"])
               for r in weighted.filter("own").orderBy("source").collect()]
    weight, left = weighted.filter("NOT own").agg(F.sum("weight"), F.sum("size")).first()
    return streams + ([(None, False, weight, left)] if left else [])


def schedule(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
             temperature: float = 0.7, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """When each document's turn comes: ``doc_id, version, source, block, release, deadline,
    slot, place``.

    ``slot`` is the time of the document's block and ``place`` orders documents inside it; blocks hold
    about ``block_chars`` characters, or a BLOCKS-th of the corpus if that is more.  ``weights`` maps sources to
    target weights; sources that it leaves out keep their share of the text.  Without ``weights``, a source's weight is its
    text length to the power ``temperature``, which favours small sources.  A source that has run out
    leaves its slots empty, and the others go on in proportion.

    A null source is a source like others.  A null text counts as empty.  Equal rows are one document; ``version`` (the text's
    xxhash64) tells apart different texts with one doc_id.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"),
                       F.col("source").cast("string").alias("source"),
                       (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    rows = stored(rows.groupBy("doc_id", "version", "source").agg(F.max("size").alias("size")),
                  "documents")
    sizes = stored(rows.groupBy("source").agg(F.sum("size").alias("size")), "sources")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    block_chars = max(block_chars, -(-total // BLOCKS))
    streams = _streams(sizes, weights, temperature, block_chars)
    all_weights = sum(s[2] for s in streams)
    turns = earliest_deadline_first(
        [max(1, round(s[2] / all_weights * EXACT)) for s in streams],
        [-(-s[3] // block_chars) for s in streams])
    spark = docs.sparkSession
    # Both tables are bounded by the number of blocks.
    slots = F.broadcast(spark.createDataFrame(
        list(turns), "stream int, block long, release long, deadline long, slot long"))
    names = F.broadcast(spark.createDataFrame(
        [(i, s[0]) for i, s in enumerate(streams) if s[1]], "own int, name string"))
    rows = (rows.join(names, F.col("source").eqNullSafe(F.col("name")), "left")
            .select("doc_id", "version", "source", "size",
                    F.coalesce("own", F.lit(len(streams) - 1)).alias("stream"),
                    F.xxhash64("doc_id", "version").alias("shuffled")))
    # Text length before each document in its source: sorted pieces, each summed on its own.
    order = ["shuffled", "doc_id", "version", "source"]
    pieces = stored(rows.repartitionByRange("stream", *order)
                    .withColumn("piece", F.spark_partition_id()), "pieces")
    before = Window.partitionBy("stream").orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = pieces.groupBy("stream", "piece").agg(F.sum("size").alias("sum")).select(
        "stream", "piece", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("stream", "piece").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (pieces.withColumn("place", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, ["stream", "piece"])
            .withColumn("place", F.col("place") + F.col("offset"))
            .withColumn("block", F.floor(F.col("place") / block_chars))
            .join(slots, ["stream", "block"])
            .select("doc_id", "version", "source", "block", "release", "deadline", "slot", "place"))


def interleave(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of their ``schedule``, with its columns ``slot`` and ``place``.

    No row is dropped or repeated; columns of those names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("slot", "place")]
    turns = schedule(docs, **options).select(
        F.struct("doc_id", "version", "source").alias("key"), "slot", "place")
    rows = docs.select(F.struct(*columns).alias("row"), F.struct(
        "doc_id", F.xxhash64("text").alias("version"),
        F.col("source").cast("string").alias("source")).alias("own"))
    same = (F.col("own.version") == F.col("key.version")) \
        & F.col("own.doc_id").eqNullSafe(F.col("key.doc_id")) \
        & F.col("own.source").eqNullSafe(F.col("key.source"))
    return rows.join(turns, same).select("row.*", "slot", "place").orderBy("slot", "place")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' turns when their sources are mixed, small ones favoured."""
    return schedule(read_table(spark, data_dir, "documents")).drop("version")
