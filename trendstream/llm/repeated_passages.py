"""Removal of lines and passages that repeat across documents.

Lines are compared by the digest of their words: the document ranked first keeps a line, and the others lose it.
A passage is any run of words with a given least length, wherever its lines break.  Comparing the runs from every word of a
corpus would take far more room than its text, so a few shorter runs per text, its anchors, are
compared first.  Words alone decide which runs are anchors, and every passage holds one, so texts
that share a passage share an anchor.  Only the passages around shared anchors are then compared,
each as a whole.  The document ranked first keeps a passage; elsewhere exactly its words are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstream.llm.hot_keys import join_by_key
from trendstream.llm.word_arrays import (
    SPACED_FOLDED,
    Words,
    hashed_words,
    mix,
    text_bytes,
    text_slices,
)
from trendstream.session import stored
from trendstream.sources.tables import read_table

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)

# Shorter lines are often right to repeat, like headings, answers and license notices.
LINE_WORDS = 25

_REMOVED = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()))


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, whatever texts they belong to."""
    n = max(0, len(hashes) - size + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), _BASE, np.uint64)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * np.cumprod(np.full(n, _INVERSE, np.uint64))) if n \
        else np.zeros(0, np.uint64)


def _sliding(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def _within(words: Words, size: int) -> np.ndarray:
    """Whether the ``size`` words from each word on belong to one text."""
    n = max(0, len(words.text) - size + 1)
    return words.text[:n] == words.text[size - 1:size - 1 + n]


def anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors and the index of each one's first word.

    An anchor is half a passage long and has the least hash of all such runs in some passage.
    """
    size = (min_words + 1) // 2
    reach = min_words - size + 1
    within = _within(words, min_words)
    if not within.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = _run_hashes(words.hashes, size)
    least = np.where(within, _sliding(np.minimum, runs, reach), np.uint64(0))
    around = np.zeros(reach - 1, np.uint64)
    most = _sliding(np.maximum, np.concatenate((around, least, around)), reach)
    first = np.flatnonzero((most == runs) & (most > 0))
    return runs[first], first


def lines(words: Words, texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of ``least`` words or more: digest of the words, and index of the first and past the last."""
    data, offsets = text_bytes(texts)
    base = int(offsets[0])
    breaks = np.cumsum(data[base:int(offsets[-1])] == ord("\n"))
    line = breaks[offsets[words.text] - base + words.start] if len(words.text) else words.text
    edge = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0))
    end = np.append(edge[1:], len(line))
    first, last = edge[end - edge >= least], end[end - edge >= least]
    sums = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(words.hashes * np.cumprod(np.full(len(line), _BASE, np.uint64)), out=sums[1:])
    back = np.cumprod(np.full(len(line), _INVERSE, np.uint64))
    # The length keeps a line apart from an anchor or passage with its words.
    return mix((sums[last] - sums[first]) * back[first] ^ mix(last - first)), first, last


def _once(digests: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Indexes of the first of each digest in each text."""
    _, once = np.unique(mix(digests ^ mix(text)), return_index=True)
    once.sort()
    return once


def _listed(digests: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each digest is in the list of its text."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).astype(np.uint64)
    return np.isin(mix(digests ^ mix(text)), mix(known ^ mix(np.repeat(np.arange(len(lists)), sizes))))


def _candidates(docs: DataFrame, min_words: int, line_words: int) -> DataFrame:
    """``digest, doc_id, line``: each text's distinct anchors and lines."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hashed_words(part.column("text"), SPACED_FOLDED)
                for is_line, (digests, first, *_) in (
                        (False, anchors(words, min_words)),
                        (True, lines(words, part.column("text"), line_words))):
                    text = words.text[first]
                    once = _once(digests, text)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digests[once].astype(np.int64)),
                         part.column("doc_id").take(pa.array(text[once])),
                         pa.array(np.full(len(once), is_line))], ["digest", "doc_id", "line"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"digest long, doc_id {kind}, line boolean")


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``digest, doc_id``: each text's distinct passages that hold one of the anchors in ``digests``."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hashed_words(part.column("text"), SPACED_FOLDED)
                digests, first = anchors(words, min_words)
                if len(first):
                    shared = first[_listed(digests, words.text[first], part.column("digests"))]
                    reach = min_words // 2 + 1
                    steps = np.bincount(np.maximum(shared - reach + 1, 0), minlength=len(words.text) + 1) \
                        - np.bincount(shared + 1, minlength=len(words.text) + 1)
                    within = _within(words, min_words)
                    first = np.flatnonzero(within & (np.cumsum(steps)[:len(within)] > 0))
                    digests = _run_hashes(words.hashes, min_words)[first]
                text = words.text[first]
                once = _once(digests, text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[once].astype(np.int64)),
                     part.column("doc_id").take(pa.array(text[once]))], ["digest", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"digest long, doc_id {kind}")


def _repeats(found: DataFrame) -> DataFrame:
    """The rows of ``found`` (``digest, doc_id``, stored) whose digest several documents have, with the
    ``first`` of them."""
    known = stored(found.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("first") < F.col("last")).drop("last"), "repeated-digests")
    return join_by_key(found, known, "digest", "n", found.count()).filter("first IS NOT NULL")


def _repeated_words(words: Words, texts: pa.Array, lists: pa.Array, min_words: int,
                    line_words: int) -> np.ndarray:
    """Whether each word belongs to a line or passage in its text's list or to one that its text has before.

    The words of a passage's first place in a text stay, also where later places overlap it.
    """
    n = len(words.text)
    digests, begin, end = lines(words, texts, line_words)
    text = words.text[begin]
    again = np.ones(len(digests), bool)
    again[_once(digests, text)] = False
    again |= _listed(digests, text, lists)
    in_lines = np.bincount(begin[again], minlength=n + 1) - np.bincount(end[again], minlength=n + 1)
    start = np.flatnonzero(_within(words, min_words))
    digests, text = _run_hashes(words.hashes, min_words)[start], words.text[start]
    _, index, group = np.unique(mix(digests ^ mix(text)), return_index=True, return_inverse=True)
    first = start[index[group]]
    listed = _listed(digests, text, lists)
    cut = listed | (first < start)
    low = np.where(listed, start, np.maximum(start, first + min_words))[cut]
    steps = np.bincount(low, minlength=n + 1) - np.bincount(start[cut] + min_words, minlength=n + 1)
    return (np.cumsum(steps)[:n] > 0) | (np.cumsum(in_lines)[:n] > 0)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50,
                             line_words: int = LINE_WORDS) -> DataFrame:
    """``docs`` with repeated lines of ``line_words`` words or more, and repeated passages of
    ``min_words`` or more, cut from ``text``.

    The document with the smallest doc_id keeps a line or passage, and within one document its first
    place does.  Words are compared without regard to white space and the case of A-Z.  The new
    column ``removed`` lists what was cut as character ranges ``(start, end)`` of the original
    text; a column of that name is replaced.  Every word that is cut belongs to such a line or to ``min_words``
    consecutive words that one earlier document, or the same text before, has too, and no such
    word stays.

    A null text stays null.  Rows without doc_id are not compared with others; only
    repeats inside their own text are cut.  Rows that share a doc_id are one document and do
    not count as each other's repeats.  A text that is all repeats becomes empty; no row is dropped.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    repeats = stored(_repeats(stored(_candidates(texts, min_words, line_words), "candidates")), "repeats")
    anchored = repeats.filter("NOT line").groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))
    passages = _repeats(stored(_passages(texts.join(anchored, "doc_id"), min_words), "passages"))
    repeated = (passages.select("digest", "doc_id", "first")
                .unionByName(repeats.filter("line").select("digest", "doc_id", "first"))
                .filter(F.col("doc_id") > F.col("first"))
                .groupBy("doc_id").agg(F.collect_set("digest").alias("digests")))
    columns = [c for c in docs.columns if c != "removed"]

    def run(batches):
        for batch in batches:
            rows = batch.column("row")
            texts, known = rows.field(columns.index("text")), batch.column("digests")
            work = pa.RecordBatch.from_arrays([texts, known], ["text", "digests"])
            new_texts, removed = [], []
            for part in text_slices(work, "text"):
                words = hashed_words(part.column("text"), SPACED_FOLDED)
                cut = _repeated_words(words, part.column("text"), part.column("digests"), min_words,
                                      line_words)
                # Runs of words to cut, each inside one text.
                new = np.diff(words.text, prepend=-1, append=-1) != 0
                before, after = np.append(False, cut), np.append(cut, False)
                first = np.flatnonzero(after & (~before | new))
                last = np.flatnonzero(before & (~after | new))
                ends = np.searchsorted(words.text[first], np.arange(len(part) + 1))
                data, offsets = text_bytes(part.column("text"))
                for i in range(len(part)):
                    text = data[offsets[i]:offsets[i + 1]]
                    kept, spans, at = [], [], 0
                    if ends[i] < ends[i + 1]:
                        chars = np.cumsum((text & 0xC0) != 0x80)
                    for a, b in zip(first[ends[i]:ends[i + 1]], last[ends[i]:ends[i + 1]], strict=True):
                        start = int(words.start[a])
                        end = len(text) if new[b] else int(words.start[b])
                        kept.append(text[at:start])
                        spans.append({"start": int(chars[start]) - 1,
                                      "end": int(chars[end - 1])})
                        at = end
                    kept.append(text[at:])
                    new_texts.append(np.concatenate(kept).tobytes().decode("utf-8")
                                     if part.column("text")[i].is_valid else None)
                    removed.append(spans)
            arrays = [pa.array(new_texts, pa.string()) if c == "text" else rows.field(i)
                      for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(removed, pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32())])))], [*columns, "removed"])

    whole = docs.select(F.struct(*columns).alias("row"))
    schema = docs.select(*columns).schema.add("removed", _REMOVED)
    return (whole.join(repeated, F.col("row.doc_id") == F.col("doc_id"), "left")
            .select("row", "digests").mapInArrow(run, schema))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines, and passages of 50 or more words, that an earlier document has too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, min_words=50)
