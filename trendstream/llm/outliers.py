"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Each document becomes a short vector of transformed text statistics.  For every language and
source the minimum-covariance-determinant estimate describes the bulk of its documents:
concentration steps keep refitting mean and covariance to the three quarters of the rows
that lie closest.  Documents too far from their bulk by Mahalanobis distance are rejected.

A step is one aggregation over all documents: sums per distance bin, of which a
group has a bounded number whatever its size.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.word_arrays import (
    SPACED,
    WordRule,
    hashed_words,
    mix,
    text_bytes,
    text_slices,
    word_windows,
)
from trendstream.session import stored
from trendstream.sources.tables import read_table

LINES = WordRule("\n")
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_marks")

# The estimate of a language and source with this many documents is half its own and half that of its
# language; more documents give it more weight.  Languages share no centre, only covariances.
STEADY = 100
BULK = 0.75
STEPS = 6
# Chance of a larger distance among normally distributed rows.
TAIL = 1e-9
# Least standard deviation of each transformed statistic: below it, differences say nothing about
# quality.  The last two are what one chance repeat adds: a three-word run found twice among 400
# words, and one line that comes again.
SPREADS = (0.1, 0.5, 0.4, 0.3, 0.9, 0.7)
P = len(SPREADS)
_PAIRS = [(i, j) for i in range(P) for j in range(i, P)]


def _flags(characters: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[np.frombuffer(characters.encode("ascii"), np.uint8)] = True
    return flags


_CLASSES = {"n_symbols": _flags(SYMBOLS),
            "n_capitals": _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            "n_marks": _flags("!\"'()+,-./:;=?@[\\]^_`{}~")}


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    n = len(texts)
    data, offsets = text_bytes(texts)
    low = int(offsets[0])
    data, offsets = data[low:int(offsets[-1])], offsets - low

    def per_text(flags):
        return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))

    words = hashed_words(texts, SPACED)
    lines = hashed_words(texts, LINES)
    at_word, at_line = offsets[words.text] + words.start, offsets[lines.text]
    with_word = np.searchsorted(at_word, at_line + lines.end) > \
        np.searchsorted(at_word, at_line + lines.start)
    line_text = lines.text[with_word]
    _, kept = np.unique(mix(lines.hashes[with_word] ^ mix(line_text)), return_index=True)
    runs, first = word_windows(words, 3)
    _, same, times = np.unique(mix(runs ^ mix(words.text[first])), return_inverse=True,
                               return_counts=True)
    again = first[times[same] > 1]
    repeated = np.zeros(len(words.text), bool)
    for i in range(3):
        repeated[again + i] = True
    size = np.bincount(words.text, words.end - words.start, n)
    return {"n_words": np.bincount(words.text, minlength=n),
            "word_chars": size - per_text((data & 0xC0) == 0x80),
            "n_dup_lines": np.bincount(line_text, minlength=n)
            - np.bincount(line_text[kept], minlength=n),
            "n_repeat_words": np.bincount(words.text[repeated], minlength=n),
            **{name: per_text(flags[data]) for name, flags in _CLASSES.items()}}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, a hash of the text (``version``) and the text's counts."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts = _counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                    [*part.schema.names[:4], *COUNTS])

    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"),
                       F.xxhash64("text").alias("version"), "text")
    kinds = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in rows.schema[:4])
    return rows.mapInArrow(run, f"{kinds}, " + ", ".join(f"{c} long" for c in COUNTS))


def _vector() -> list[Column]:
    def share(count):
        return F.log1p(1000 * F.col(count) / F.greatest("word_chars", F.lit(1)))

    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words), share("n_symbols"),
            share("n_capitals"), share("n_marks"),
            F.log1p(100 * F.col("n_repeat_words") / words), F.log1p(F.col("n_dup_lines"))]


def _chi2_cdf(x: float, freedom: int) -> float:
    """Of an even number of degrees of freedom."""
    term = total = math.exp(-x / 2)
    for i in range(1, freedom // 2):
        term *= x / 2 / i
        total += term
    return 1 - total


def _chi2_quantile(p: float, freedom: int) -> float:
    """By halving; exact enough for cut-offs."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, freedom) < p else (low, middle)
    return high


# Scales the covariance of the bulk of a normal distribution up to that of the whole.
_CONSISTENCY = BULK / _chi2_cdf(_chi2_quantile(BULK, P), P + 2)
CUTOFF = _chi2_quantile(1 - TAIL, P)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` by the matrix ``inverse``."""
    d = [F.col("x")[i] - F.col("centre")[i] for i in range(P)]
    total = F.lit(0.0)
    for k, (i, j) in enumerate(_PAIRS):
        total = total + d[i] * d[j] * F.col("inverse")[k] * (1.0 if i == j else 2.0)
    return total


def _fit(bins: pd.DataFrame) -> pd.DataFrame:
    """Mean and covariance of a group's closest rows, from its sums per distance bin."""
    bins = bins.sort_values("bin")
    total = bins["n"].cumsum().to_numpy()
    upto = int(np.searchsorted(total, BULK * total[-1])) + 1
    sums = bins.iloc[:upto].sum()
    mean = np.array([sums[f"s{i}"] for i in range(P)]) / sums["n"]
    cov = [sums[f"q{i}_{j}"] / sums["n"] - mean[i] * mean[j] for i, j in _PAIRS]
    return pd.DataFrame({"pool": [bins["pool"].iloc[0]], "n": [int(total[-1])],
                         "centre": [mean.tolist()], "covariance": [[float(c) for c in cov]]})


def _drawn(n: int, own, towards) -> np.ndarray:
    """``own``, estimated from ``n`` documents, drawn ``towards`` a steadier estimate."""
    share = n / (n + STEADY)
    return share * np.asarray(own) + (1 - share) * np.asarray(towards)


def _inverse(covariance: np.ndarray) -> list[float]:
    """Inverse of a bulk's covariance scaled up to all rows, with variances of SPREADS squared at least."""
    full = np.zeros((P, P))
    for (i, j), c in zip(_PAIRS, covariance * _CONSISTENCY, strict=True):
        full[i, j] = full[j, i] = c
    full += np.diag(np.maximum(np.square(SPREADS) - np.diag(full), 0) + 1e-6)
    inverse = np.linalg.inv(full)
    return [float(inverse[i, j]) for i, j in _PAIRS]


def _within(fits: DataFrame) -> np.ndarray:
    """The average covariance within pools."""
    sums = fits.agg(*[F.sum(F.col("n") * F.col("covariance")[k]) / F.sum("n")
                      for k in range(len(_PAIRS))]).first()
    return np.array([c or 0.0 for c in sums])


def _inverted(fits: DataFrame) -> DataFrame:
    """``pool, centre, inverse``: covariances are drawn towards the average one within pools."""
    within = _within(fits)

    def run(frames):
        for frame in frames:
            yield frame[["pool", "centre"]].assign(inverse=[
                _inverse(_drawn(n, own, within))
                for n, own in zip(frame["n"], frame["covariance"], strict=True)])

    return fits.mapInPandas(run, "pool string, centre array<double>, inverse array<double>")


def _settled(fits: DataFrame, groups: DataFrame) -> DataFrame:
    """``pool, centre, inverse`` of each of ``groups`` (``pool, language``), drawn towards its language."""
    within = _within(fits)
    languages = fits.select(*[F.col(c).alias(f"language_{c}") for c in fits.columns])

    def run(frames):
        for frame in frames:
            centres, inverses = [], []
            for row in frame.itertuples():
                language = _drawn(row.language_n, row.language_covariance, within)
                centres.append(_drawn(row.n, row.centre, row.language_centre).tolist())
                inverses.append(_inverse(_drawn(row.n, row.covariance, language)))
            yield frame[["pool"]].assign(centre=centres, inverse=inverses)

    return (groups.join(fits, "pool").join(languages, F.col("language") == F.col("language_pool"))
            .mapInPandas(run, "pool string, centre array<double>, inverse array<double>"))


def _estimates(rows: DataFrame) -> DataFrame:
    """``pool, n, centre, covariance``: the bulk of each pool of ``rows`` (``pool, x``)."""
    start = rows.groupBy("pool").agg(*[
        F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
        .alias(f"m{i}") for i in range(P)])
    spread = [F.pow((F.col(f"m{i}")[2] - F.col(f"m{i}")[0]) / 1.35, 2) + SPREADS[i] ** 2
              for i in range(P)]
    estimates = stored(start.select(
        "pool", F.array(*[F.col(f"m{i}")[1] for i in range(P)]).alias("centre"),
        F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("inverse")),
        "estimates")
    for step in range(STEPS):
        near = rows.join(estimates, "pool").select(
            "pool", "x", F.floor(16 * F.log2(_distance() + 1e-3)).alias("bin"))
        x = F.col("x")
        sums = near.groupBy("pool", "bin").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(P)],
            *[F.sum(x[i] * x[j]).alias(f"q{i}_{j}") for i, j in _PAIRS])
        fits = stored(sums.groupBy("pool").applyInPandas(
            _fit, "pool string, n long, centre array<double>, covariance array<double>"), "estimates")
        if step < STEPS - 1:
            estimates = _inverted(fits)
    return fits


def quality(docs: DataFrame, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Per row of ``docs``: ``doc_id, version``, the text's counts, ``base_failed``, ``distance``
    and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of
    them inside three-word runs that the text has twice.  ``distance`` is the squared
    Mahalanobis distance from the bulk of the document's language and source; ``kept`` is false beyond
    ``CUTOFF`` and where ``base_failed``.  ``version`` is the xxhash64 of the text.

    Null and empty texts have no words and fail.  Null languages or sources are groups like others.  The
    estimate of each group is drawn towards that of its whole language, the more the fewer documents
    it has.  Equal rows get equal results.
    """
    failed = (F.col("n_words") < min_words) | \
        (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    def named(*columns):
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    rows = stored(text_statistics(docs).withColumn("base_failed", failed)
                  .withColumn("x", F.array(*_vector()))
                  .withColumn("pool", named("lang", "source")).withColumn("language", named("lang")),
                  "statistics")
    usable = rows.filter("NOT base_failed")
    fits = _estimates(usable.select(F.explode(F.array("pool", "language")).alias("pool"), "x"))
    estimates = stored(_settled(fits, usable.select("pool", "language").distinct()), "estimates")
    return (rows.join(estimates, "pool", "left").withColumn("distance", _distance())
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
            .select("doc_id", "version", *COUNTS, "base_failed", "distance", "kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' text counts with the verdict of the fixed limits and of the outlier test."""
    found = quality(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "distance")
