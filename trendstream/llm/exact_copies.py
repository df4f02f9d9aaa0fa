"""Exact copies of texts, found by counting quotient filters and confirmed on the texts.

Each text has a 64-bit fingerprint.  Every partition counts its fingerprints in quotient filters, one
per slice of the hash range: the high bits of a fingerprint (the quotient) are its place in a bit
map, and only the low bits (the remainder) are stored, in sorted order, with a counter where
the count is above one.  Filters of one slice merge without loss, as sorted remainders do, so a table
of filters can also be kept and merged with that of later documents.

A fingerprint counted once has no copy.  The texts of all others are compared byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.hot_keys import is_common, join_by_key
from trendstream.llm.word_arrays import text_bytes, text_slices
from trendstream.session import stored
from trendstream.sources.tables import read_table

# Fingerprints that a partition counts before it writes filters, and those meant for a merged filter.
COUNTED_AT_ONCE = 1 << 22
IN_A_SLICE = 1 << 20
LEAST_SLICE_BITS = 4

FILTER_SCHEMA = "slice int, quotient_bits int, used binary, run_ends binary, remainders binary, " \
                "repeated binary, counters binary"


def filter_columns(values: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """The quotient filter of sorted distinct ``values`` of ``bits`` bits with their counts.

    ``used`` marks the quotients that occur and ``run_ends`` the last remainder of each; ``repeated``
    marks the values with a counter.
    """
    quotient_bits = max(1, min(len(values).bit_length(), bits - 1))
    low = np.uint64(bits - quotient_bits)
    quotients = (values >> low).astype(np.int64)
    used = np.zeros(1 << quotient_bits, bool)
    used[quotients] = True
    width = -(-int(low) // 8)
    remainders = (values & ((np.uint64(1) << low) - np.uint64(1))).astype(">u8")
    return {"quotient_bits": quotient_bits,
            "used": np.packbits(used).tobytes(),
            "run_ends": np.packbits(np.diff(quotients, append=-1) != 0).tobytes(),
            "remainders": remainders.view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes(),
            "repeated": np.packbits(counts > 1).tobytes(),
            "counters": counts[counts > 1].astype(np.int64).tobytes()}


def filter_values(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted values in a filter and their counts."""
    low = bits - row["quotient_bits"]
    width = -(-low // 8)
    remainders = np.frombuffer(row["remainders"], np.uint8).reshape(-1, width)
    n = len(remainders)
    padded = np.zeros((n, 8), np.uint8)
    padded[:, 8 - width:] = remainders

    def marks(name):
        return np.unpackbits(np.frombuffer(row[name], np.uint8))

    ends = marks("run_ends")[:n]
    quotients = np.flatnonzero(marks("used"))[np.cumsum(ends) - ends]
    counts = np.ones(n, np.int64)
    counts[marks("repeated")[:n] > 0] = np.frombuffer(row["counters"], np.int64)
    return (quotients.astype(np.uint64) << np.uint64(low)) | padded.view(">u8").ravel(), counts


def _summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values with the sums of their counts."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.diff(values, prepend=values[:1] ^ np.uint64(1)))
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def fingerprint_filters(rows: DataFrame, slice_bits: int) -> DataFrame:
    """Counting quotient filters of the ``fingerprint`` column (long), several per partition.

    The first ``slice_bits`` bits of a fingerprint name its slice.  Null fingerprints are not counted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters(held):
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            bits = 64 - slice_bits
            slices = (values >> np.uint64(bits)).astype(np.int64)
            found, first = np.unique(slices, return_index=True)
            rows = []
            for i, low, high in zip(found, first, [*first[1:], len(values)], strict=True):
                own = values[low:high] & ((np.uint64(1) << np.uint64(bits)) - np.uint64(1))
                rows.append({"slice": i, **filter_columns(own, counts[low:high], bits)})
            return pa.RecordBatch.from_pylist(rows, schema)

        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).drop_null().to_numpy().view(np.uint64))
            size += len(held[-1])
            if size >= COUNTED_AT_ONCE:
                yield filters(held)
                held, size = [], 0
        if size:
            yield filters(held)

    schema = _arrow_schema()
    return rows.select("fingerprint").mapInArrow(run, FILTER_SCHEMA)


def _arrow_schema() -> pa.Schema:
    return pa.schema([(name, pa.int32() if kind == "int" else pa.binary())
                      for name, kind in (c.split() for c in FILTER_SCHEMA.split(", "))])


def merge_filters(filters: DataFrame, slice_bits: int) -> DataFrame:
    """One filter per slice with the counts of all ``filters`` (made with the same ``slice_bits``)."""
    bits = 64 - slice_bits
    schema = _arrow_schema()

    def run(pieces: pa.Table) -> pa.Table:
        parts = [filter_values(row, bits) for row in pieces.to_pylist()]
        values, counts = _summed(*map(np.concatenate, zip(*parts, strict=True)))
        merged = {"slice": pieces["slice"][0].as_py(), **filter_columns(values, counts, bits)}
        return pa.Table.from_pylist([merged], schema)

    return filters.groupBy("slice").applyInArrow(run, FILTER_SCHEMA)


def repeated_fingerprints(filters: DataFrame, slice_bits: int) -> DataFrame:
    """``fingerprint, times``: the fingerprints that merged filters have counted more than once."""
    bits = 64 - slice_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, counts = filter_values(row, bits)
                whole = values | (np.uint64(row["slice"]) << np.uint64(bits) if slice_bits
                                  else np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[counts > 1].view(np.int64)), pa.array(counts[counts > 1])],
                    ["fingerprint", "times"])

    return filters.mapInArrow(run, "fingerprint long, times long")


def folded(texts: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z and all other characters as they are; null is empty."""
    data, offsets = text_bytes(texts)
    data = data[offsets[0]:offsets[-1]].copy()
    data[(data >= 65) & (data <= 90)] += 32
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer((offsets - offsets[0]).astype(np.int64)), pa.py_buffer(data))


def _fingerprints(texts: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t.as_buffer() or b"") for t in texts],
                    np.uint64).view(np.int64)


def _digests(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, text_sha256`` of every row."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = folded(part.column("text"))
                sums = [hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(_fingerprints(texts)), pa.array(sums)],
                    ["doc_id", "fingerprint", "text_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, fingerprint long, text_sha256 string")


def _folded_texts(docs: DataFrame, common: Collection[int], wanted: bool) -> DataFrame:
    """``doc_id, fingerprint, text`` of the rows whose fingerprint is in ``common``, or is not."""
    common = np.array(sorted(common), np.int64)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = folded(part.column("text"))
                fingerprints = _fingerprints(texts)
                found = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(fingerprints), texts.cast(pa.string())],
                    ["doc_id", "fingerprint", "text"])
                yield found.filter(pa.array(np.isin(fingerprints, common) == wanted))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, fingerprint long, text string")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical after A-Z are lower-cased; a null text counts as
    empty.  Of equal texts the largest doc_id stays (``keep_id``), and ``group_size`` rows
    have that text.  Other columns of ``docs`` are ignored.

    Repeated rows count each time and are marked alike.  A row without doc_id gives way to
    one with; where no row of a text has one, ``keep_id`` is null and all are kept, as nothing
    tells them apart.  An empty table gives an empty result.
    """
    rows = stored(_digests(docs), "digests")
    total = rows.count()
    slice_bits = max(LEAST_SLICE_BITS, (total // IN_A_SLICE).bit_length())
    filters = merge_filters(fingerprint_filters(rows, slice_bits), slice_bits)
    repeated = stored(repeated_fingerprints(filters, slice_bits), "repeated")
    # Copies of a common text are compared where they are read: grouping combines them before the
    # shuffle.  Only the texts of other fingerprints move to meet the table of repeated ones.
    common = {r[0] for r in repeated.filter(is_common("times", total)).select("fingerprint").collect()}
    texts = _folded_texts(docs, common, False).join(repeated, "fingerprint", "left_semi")
    if common:
        texts = texts.unionByName(_folded_texts(docs, common, True))
    groups = stored(texts.groupBy("text").agg(F.max("doc_id").alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size"))
                    .filter("group_size > 1")
                    .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
                    "groups")
    found = join_by_key(rows.drop("fingerprint"), groups, "text_sha256", "group_size", total)
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (found.withColumn("keep_id", keep_id)
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among the documents, the largest doc_id of each text kept."""
    return exact_copies(read_table(spark, data_dir, "documents"))
