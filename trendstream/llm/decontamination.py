"""Documents that contain passages of benchmark items.

Winnowing picks fingerprints: in every window of ten words, the five-word run with the least hash.  Equal
windows pick the same run, so documents and benchmark are joined on fingerprints alone.  Each fingerprint
carries the words around it, and a hit is extended over those that agree: ten words or more in
a row are a shared passage, and none is missed.

A bit filter of fixed size over the benchmark's fingerprints keeps most of the corpus out of the join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.word_arrays import (
    ALPHANUMERIC_FOLDED,
    Words,
    hashed_words,
    text_slices,
    word_windows,
)
from trendstream.session import stored
from trendstream.sources.tables import read_table

# Bits of the filter: 4 MB on every executor whatever the benchmark's size.  A larger
# benchmark lets more rows through to the join and changes no result.
FILTER_BITS = 1 << 25

_MARK = "mark:long,start:int,before:array<long>,after:array<long>"
_SHORT = "window:long,start:int,size:int"


class Marks(NamedTuple):
    """Fingerprints: hash, index of the first word, and the hashes of the words around, nearest first."""

    hashes: np.ndarray
    first: np.ndarray
    before: np.ndarray
    after: np.ndarray


def fingerprints(words: Words, size: int, run: int, edge: int) -> Marks:
    """The runs of ``run`` words that have the least hash in some window of ``size`` words of one text.

    Beyond a text's ends, the value ``edge`` stands for a word.
    """
    runs, run_first = word_windows(words, run)
    _, first = word_windows(words, size)
    picked = np.searchsorted(run_first, first)
    at = picked.copy()
    for i in range(1, size - run + 1):
        picked = np.where(runs[at + i] < runs[picked], at + i, picked) if len(at) else picked
    picked = np.unique(picked)
    start = run_first[picked]

    def around(steps):
        place = start[:, None] + steps
        inside = (place >= 0) & (place < len(words.text))
        place = np.where(inside, place, 0)
        same = inside & (words.text[place] == words.text[start][:, None]) if len(start) else inside
        return np.where(same, words.hashes[place] if len(start) else 0, np.uint64(edge)).astype(np.int64)

    reach = np.arange(size - run)
    return Marks(runs[picked].astype(np.int64), start, around(-1 - reach), around(run + reach))


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    ends = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))


def _benchmark_marks(items: DataFrame, size: int, run: int) -> DataFrame:
    """``item_id`` with the fingerprints of items of ``size`` words or more; a shorter item has
    the hash of all its words as ``window`` and its length as ``short``."""
    def find(batches):
        for batch in batches:
            words = hashed_words(batch.column("text"), ALPHANUMERIC_FOLDED)
            ids = batch.column("item_id")
            marks = fingerprints(words, size, run, 1)
            n = len(marks.hashes)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(words.text[marks.first])), pa.array(marks.hashes),
                 _lists(marks.before), _lists(marks.after), pa.nulls(n, pa.int64()),
                 pa.nulls(n, pa.int32())], names)
            lengths = np.bincount(words.text, minlength=len(batch))
            for length in np.unique(lengths[(0 < lengths) & (lengths < size)]):
                whole, first = word_windows(words, int(length))
                own = lengths[words.text[first]] == length
                n = int(own.sum())
                none = pa.nulls(n, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(words.text[first[own]])), pa.nulls(n, pa.int64()), none, none,
                     pa.array(whole[own].astype(np.int64)), pa.array(np.full(n, length, np.int32))], names)

    names = ["item_id", "mark", "before", "after", "window", "short"]
    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        find, f"item_id {kind}, mark long, before array<long>, after array<long>, window long, short int")


def _filter(marks: DataFrame) -> np.ndarray:
    """A bit for every fingerprint and short item of the benchmark."""
    spots = marks.select(F.coalesce("mark", "window").alias("hash")).select(
        (F.col("hash").bitwiseAND(FILTER_BITS - 1)).alias("bit"))
    words = (spots.groupBy(F.shiftright("bit", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 AS int))")).alias("bits")))
    table = words.toArrow()  # FILTER_BITS / 32 rows at most
    packed = np.zeros(FILTER_BITS // 32, np.uint32)
    packed[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.uint32)
    return packed


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                   run: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, items, contaminated``.

    A benchmark item's windows are its runs of ``size`` consecutive words, or the whole item if it has
    fewer.  ``n_hit`` counts the document's words inside any occurrence of a window,
    ``items`` lists the item_ids with such windows in order of their text form.  Words are runs of
    letters, digits and characters beyond ASCII; A-Z compare as a-z.

    A null or wordless text or item has no windows; items without item_id mark
    words but are not listed.  Equal rows get equal results.
    """
    marks = stored(_benchmark_marks(benchmark, size, run), "benchmark-fingerprints")
    # Fewer than ``size`` lengths.
    lengths = [r[0] for r in marks.select("short").dropna().distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(_filter(marks))

    def find(batches):
        packed = known.value

        def passes(hashes):
            spot = (hashes.astype(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)
            return (packed[spot >> 5] >> (spot & 31).astype(np.uint32) & 1).astype(bool)

        def per_text(part, text, arrays, names):
            """One list of structs per text, from rows in order of their texts."""
            bounds = np.searchsorted(text, np.arange(len(part) + 1))
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                            pa.StructArray.from_arrays(arrays, names))

        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hashed_words(part.column("text"), ALPHANUMERIC_FOLDED)
                ends = np.searchsorted(words.text, np.arange(len(part) + 1))
                found = fingerprints(words, size, run, 0)
                found = Marks(*(x[passes(found.hashes)] for x in found))
                text = words.text[found.first]
                hits = per_text(part, text, [
                    pa.array(found.hashes), pa.array(found.first - ends[text], pa.int32()),
                    _lists(found.before), _lists(found.after)], ["mark", "start", "before", "after"])
                rows = [(np.zeros(0, np.int64),) * 4]
                for length in lengths:
                    window, first = word_windows(words, length)
                    hit = passes(window)
                    text = words.text[first[hit]]
                    rows.append((text, window[hit].astype(np.int64), first[hit] - ends[text],
                                 np.full(len(text), length)))
                text, window, start, length = (np.concatenate(x) for x in zip(*rows, strict=True))
                order = np.argsort(text, kind="stable")
                short = per_text(part, text[order], [
                    pa.array(window[order]), pa.array(start[order], pa.int32()),
                    pa.array(length[order], pa.int32())], ["window", "start", "size"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("version"), pa.array(np.diff(ends), pa.int64()),
                     hits, short], ["doc_id", "version", "n_words", "hits", "short"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        find, f"doc_id {kind}, version long, n_words long, hits array<struct<{_MARK}>>, "
              f"short array<struct<{_SHORT}>>"), "scanned")
    key = [F.col("doc_id"), F.col("version")]

    def agreeing(mine, theirs):
        """How many words next to a fingerprint are the same, counted outwards."""
        differs = F.array_position(F.zip_with(mine, theirs, lambda a, b: a != b), True)
        return F.when(differs == 0, size - run).otherwise(differs - 1).cast("int")

    ours = (scanned.filter(F.size("hits") > 0).select(*key, F.explode("hits").alias("hit"))
            .select(*key, "hit.*").distinct())
    theirs = marks.filter("mark IS NOT NULL").select(
        "item_id", "mark", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    extended = (ours.join(theirs.distinct(), "mark")
                .withColumn("left", agreeing("before", "item_before"))
                .withColumn("size", F.col("left") + run + agreeing("after", "item_after"))
                .filter(F.col("size") >= size)
                .select(*key, (F.col("start") - F.col("left")).alias("start"), "size", "item_id"))
    whole_items = (scanned.filter(F.size("short") > 0).select(*key, F.explode("short").alias("hit"))
                   .select(*key, "hit.*").distinct()
                   .join(marks.select("item_id", "window", F.col("short").alias("size")).distinct(),
                         ["window", "size"])
                   .select(*key, "start", "size", "item_id"))
    joined = extended.unionByName(whole_items)
    # Words covered by a document's windows, taken in order of their start.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "size"))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda so_far, w: F.struct(
            F.greatest(so_far["end"], w["start"] + w["size"]).alias("end"),
            (so_far["words"] + F.greatest(
                F.lit(0), w["start"] + w["size"] - F.greatest(so_far["end"], w["start"]))
             ).alias("words")),
        lambda total: total["words"].cast("long"))
    hits = joined.groupBy(*key).agg(
        covered.alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    clean = scanned.select(*key, "n_words").alias("d")
    hits = hits.alias("h")
    return (clean.join(hits, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
                       & (F.col("d.version") == F.col("h.version")), "left")
            .select("d.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def document_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents: counts per document and a digest of the items found."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
