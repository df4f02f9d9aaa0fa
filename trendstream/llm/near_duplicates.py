"""Groups of near-duplicate documents by the similarity of their word shingles.

Documents with equal shingle sets are one class from the start.  Each class gets a
one-permutation MinHash signature: one hash pass fills all bins, and an empty bin borrows
from a bin that a hash sequence of its own picks.  Bands of the signature put classes into buckets.

In a bucket, members are first compared with one centre only.  Links count once the full shingle
sets confirm them.  Most buckets then hold members of one group.  In the others, each
member outside the largest group is compared with all members on full sets, in blocks of bounded size,
so no link inside a bucket is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.hot_keys import join_by_key
from trendstream.llm.word_arrays import (
    SPACED_FOLDED,
    hashed_words,
    mix,
    text_slices,
    word_windows,
)
from trendstream.operators.components import connected_components
from trendstream.session import stored
from trendstream.sources.tables import read_table

BANDS = 32
ROWS = 4
BINS = BANDS * ROWS
# Members and shingles in a part of a bucket; a block holds two parts.
PART_MEMBERS = 500
PART_SHINGLES = 1 << 20
# Members that meet one copy of their centre's text.
PER_COPY = 256
# Shingles taken at a time when the sets of a block are compared.
_WIDTH = 4096
# For each bin, the order in which it asks other bins when it is empty.
_PROBES = np.argsort(mix(np.arange(BINS * BINS)).reshape(BINS, BINS), axis=1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words = hashed_words(texts, SPACED_FOLDED)
    runs, first = word_windows(words, size)
    ends = np.searchsorted(words.text[first], np.arange(len(texts) + 1))
    word_ends = np.searchsorted(words.text, np.arange(len(texts) + 1))
    for i in range(len(texts)):
        low, high = word_ends[i], word_ends[i + 1]
        if 0 < high - low < size:
            short = words._replace(hashes=words.hashes[low:high], text=words.text[low:high])
            yield word_windows(short, int(high - low))[0] ^ np.uint64(high - low)
        else:
            yield np.unique(runs[ends[i]:ends[i + 1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least shingle in each bin of the hash range; empty bins borrow from others."""
    bins = (shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    filled, first = np.unique(bins, return_index=True)
    least = np.zeros(BINS, np.uint64)
    least[filled] = shingles[first]
    if len(filled) < BINS:
        has = np.zeros(BINS, bool)
        has[filled] = True
        empty = np.flatnonzero(~has)
        lender = _PROBES[empty, has[_PROBES[empty]].argmax(axis=1)]
        least[empty] = least[lender]
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = mix(keys ^ rows[:, :, i])
    return keys.astype(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, digest`` (of the set, null when empty) and the ``bands`` keys."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, digests, found = [], [], []
                for shingles in shingle_sets(part.column("text"), size):
                    counts.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                                   if len(shingles) else None)
                    if len(shingles):
                        found.append(signature(shingles))
                keys = _band_keys(np.array(found, np.uint64).reshape(-1, BINS))
                ends = np.concatenate(([0], np.cumsum([BANDS * (n > 0) for n in counts])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()),
                     pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                    ["doc_id", "n_shingles", "digest", "bands"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " \
             "n_shingles long, digest binary, bands array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= percent * union.

    The text of a centre with many pairs is copied, and each copy meets a bounded number of them.
    """
    def run(batches):
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            at = 0
            for part in text_slices(batch, "text"):
                centres = part.column("centre_text")
                for a, b in zip(shingle_sets(part.column("text"), size),
                                shingle_sets(centres, size), strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep[at] = 100 * both >= percent * (len(a) + len(b) - both)
                    at += 1
            yield batch.select(["node", "centre"]).filter(pa.array(keep))

    copies = F.ceil(F.col("members") / PER_COPY).cast("int")
    sizes = stored(pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("members")), "centres")
    centres = (sizes.join(texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")),
                          "centre")
               .select("centre", "centre_text",
                       F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy")))
    spread = join_by_key(pairs, sizes, "centre", "members", pairs.count()).select(
        "node", "centre", F.pmod(F.xxhash64("node"), copies).cast("int").alias("copy"))
    return (spread.join(texts, "node").join(centres, ["centre", "copy"])
            .select("node", "centre", "text", "centre_text")
            .mapInArrow(run, pairs.select("node", "centre").schema))


def joined_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that links reach from it, itself included.

    Sets are sorted and without repeats; two are linked when 100 * intersection >= percent * union.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two sets or more add to an intersection.
    shared = np.flatnonzero(times[code] > 1)
    owner, code = owner[shared], (np.cumsum(times > 1) - 1)[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    both = np.zeros((len(sets), len(sets)))
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, _WIDTH):
        a, b = np.searchsorted(code, (low, low + _WIDTH))
        has = np.zeros((len(sets), int(code[b - 1]) + 1 - low), np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        both += has @ has.T
    linked = (both > 0) & (100 * both >= percent * (sizes[:, None] + sizes - both))
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(linked, first, len(sets)).min(axis=1)
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower


def _blocks(placed: DataFrame, total: int) -> DataFrame:
    """``bucket, query, target, node, group``: the blocks that compare members of different groups.

    A bucket's members are dealt into target parts, and those outside its largest group also
    into query parts.  Each pair of a query and a target part is a block.  Buckets with one group have none.
    ``total`` is the number of members of all buckets.
    """
    def parts(members, size):
        return F.ceil(F.greatest(members / PART_MEMBERS, size / PART_SHINGLES)).cast("int")

    groups = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum("size").alias("size"))
    largest = F.max(F.struct("n", "size", "group"))
    mixed = (groups.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("size").alias("total"),
                                          largest.alias("main")).filter("n > main.n")
             .select("bucket", "n", F.col("main.group").alias("main"),
                     parts(F.col("n"), F.col("total")).alias("targets"),
                     parts(F.col("n") - F.col("main.n"), F.col("total") - F.col("main.size"))
                     .alias("queries")))

    def block(query, target):
        return F.struct(query.cast("int").alias("query"), target.cast("int").alias("target"))

    spot = F.xxhash64("node")
    query, target = F.pmod(spot, "queries"), F.pmod(F.shiftright(spot, 20), "targets")
    as_target = F.transform(F.sequence(F.lit(0), F.col("queries") - 1), lambda q: block(q, target))
    as_query = F.transform(F.sequence(F.lit(0), F.col("targets") - 1), lambda t: block(query, t))
    return (join_by_key(placed, stored(mixed, "mixed"), "bucket", "n", total)
            .filter(F.col("main").isNotNull())
            .select("bucket", "node", "group", F.explode(
                F.when(F.col("group") == F.col("main"), as_target)
                .otherwise(F.array_union(as_target, as_query))).alias("block"))
            .select("bucket", "block.*", "node", "group"))


def _links_in_blocks(blocks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, centre`` of different groups that links inside a block connect."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        first = joined_sets(list(shingle_sets(block["text"].chunk(0), size)), percent)
        found = pa.table({"node": block["node"], "centre": block["node"].take(pa.array(first))})
        group = block["group"]
        return found.filter(pc.not_equal(group, group.take(pa.array(first))))

    kind = blocks.schema["node"].dataType.simpleString()
    return (blocks.join(texts, "node").groupBy("bucket", "query", "target")
            .applyInArrow(run, f"node {kind}, centre {kind}"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles have at least ``percent``
    percent of their union in common; letters A-Z compare as a-z.  ``component_id`` is the
    smallest doc_id that links reach from the document, itself included, and ``kept``
    marks that document.  Other columns of ``docs`` are ignored.

    A null or empty text has no shingles and no links.  A row without doc_id links
    nothing: its component_id is null and it is kept.  Rows that share a doc_id are one
    document and get one component.  An empty table gives an empty result.
    """
    signatures = stored(_signatures(docs, size), "signatures")
    known = signatures.filter(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("node"),
                                                 F.first("n_shingles").alias("size"),
                                                 F.first("bands").alias("bands")), "classes")
    buckets = classes.select("node", "size", F.explode("bands").alias("bucket"))
    # The smallest id of each bucket is its centre.
    shared = stored(buckets.groupBy("bucket").agg(F.min("node").alias("centre"),
                                                  F.count(F.lit(1)).alias("n")).filter("n > 1"), "centres")
    total = BANDS * classes.count()
    members = stored(join_by_key(buckets, shared, "bucket", "n", total)
                     .filter(F.col("centre").isNotNull()).drop("n"), "buckets")
    texts = stored(docs.filter(F.col("text").isNotNull()).select(F.col("doc_id").alias("node"), "text")
                   .join(members.select("node").distinct(), "node", "left_semi"), "texts")
    pairs = (members.filter("node != centre").groupBy("node", "centre").count()
             .groupBy("node").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre")))
    links = stored(_confirmed(stored(pairs, "pairs"), texts, size, percent), "links")
    groups = stored(connected_components(links), "groups")
    placed = stored(members.join(groups, "node", "left").select(
        "bucket", "node", "size", F.coalesce("component", "node").alias("group")), "placed")
    more = stored(_links_in_blocks(_blocks(placed, total), texts, size, percent), "links")
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more)), "groups")
    component = F.coalesce("component", "node", "doc_id")
    return (signatures.drop("bands").join(classes.select("digest", "node"), "digest", "left")
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents by four-word shingles, linked from 80 percent."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), size=4, percent=80)
