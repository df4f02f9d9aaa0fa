"""Toxicity by classifier chains.

One linear model per category, in order: each model sees which words a text has and the
probabilities that the models before it gave.  For training, those probabilities come from
models that did not see the row (out of fold), as they will in use.

The models are fitted to a bounded sample of labelled rows on the driver; every document is then scored
where it lies.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.word_arrays import ALPHANUMERIC_FOLDED, hashed_words, text_slices
from trendstream.sources.tables import read_table

FEATURES = 1 << 18
FOLDS = 3
#: About how many labelled rows are used for training, chosen by a hash of their ids.
TRAINING_ROWS = 12_000
# Training rows that must have a word before it counts.
MIN_ROWS = 5


class Presence(NamedTuple):
    """Which hashed words ``n`` texts have: pairs of text and word, each once."""

    text: np.ndarray
    word: np.ndarray
    n: int


def word_presence(texts: pa.Array) -> Presence:
    words = hashed_words(texts, ALPHANUMERIC_FOLDED)
    pairs = np.unique(words.text * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64))
    return Presence(pairs // FEATURES, pairs % FEATURES, len(texts))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


class LinearModel(NamedTuple):
    """Logistic regression over word presence and earlier categories' probabilities."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, has: Presence, earlier: np.ndarray) -> np.ndarray:
        total = np.bincount(has.text, self.words[has.word], has.n) + self.bias \
            + _logit(earlier) @ self.earlier
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))

    @classmethod
    def fit(cls, has: Presence, earlier: np.ndarray, label: np.ndarray, steps: int = 150,
            penalty: float = 1e-4) -> LinearModel:
        """By gradient steps.  Words are scaled by how much their presence tells the classes apart
        (log ratio of their frequencies), so rare words of no meaning stay small."""
        rate = label.mean() if len(label) else 0.0
        if rate in (0.0, 1.0):  # one class only
            return cls(np.zeros(FEATURES), np.zeros(earlier.shape[1]), 20.0 * (2 * rate - 1))
        with_label = np.bincount(has.word, label[has.text], FEATURES)
        without = np.bincount(has.word, minlength=FEATURES) - with_label
        scale = np.log((with_label + 5 * rate) / (without + 5 * (1 - rate)) * (1 - rate) / rate)
        scale[with_label + without < MIN_ROWS] = 0
        use = scale[has.word] != 0
        text, word = has.text[use], has.word[use]
        columns, place = np.unique(word, return_inverse=True)
        value = scale[word]
        more = _logit(earlier)
        weights = np.zeros(len(columns) + more.shape[1] + 1)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        k = len(columns)
        for step in range(1, steps + 1):
            total = np.bincount(text, value * weights[:k][place], has.n) \
                + more @ weights[k:-1] + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(total, -40, 40))) - label) / has.n
            slope = np.concatenate((np.bincount(place, value * error[text], k), more.T @ error,
                                    [error.sum()])) + penalty * weights
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            weights -= 0.05 * (mean / (1 - 0.9 ** step)) / \
                (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        words = np.zeros(FEATURES)
        words[columns] = weights[:k] * scale[columns]
        return cls(words, weights[k:-1], float(weights[-1]))


def _rows(has: Presence, chosen: np.ndarray) -> Presence:
    """The texts marked in ``chosen``, numbered anew."""
    number = np.cumsum(chosen) - 1
    keep = chosen[has.text]
    return Presence(number[has.text[keep]], has.word[keep], int(chosen.sum()))


def fit_chain(has: Presence, labels: np.ndarray, folds: np.ndarray) -> list[LinearModel]:
    """A model per column of ``labels``, the earlier columns' out-of-fold probabilities as input."""
    models, earlier = [], np.zeros((has.n, 0))
    for i in range(labels.shape[1]):
        label = labels[:, i].astype(float)
        models.append(LinearModel.fit(has, earlier, label))
        if i + 1 < labels.shape[1]:
            unseen = np.zeros(has.n)
            for fold in np.unique(folds):
                out = folds == fold
                model = LinearModel.fit(_rows(has, ~out), earlier[~out], label[~out])
                unseen[out] = model.predict(_rows(has, out), earlier[out])
            earlier = np.column_stack((earlier, unseen))
    return models


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
          training_rows: int = TRAINING_ROWS) -> list[LinearModel]:
    """Fit the chain to about ``training_rows`` rows of ``labels`` (``doc_id`` and a 0/1 column
    per category).

    Rows with a null label, id or text are not used.  A category with one class only, or
    no rows at all, gets a constant model.
    """
    known = labels.select("doc_id", *categories).dropna()
    share = min(1.0, training_rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000))
    sample = F.broadcast(known.filter(place < int(1_000_000 * share)))

    def find(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                has = word_presence(part.column("text"))
                ends = np.searchsorted(has.text, np.arange(len(part) + 1))
                words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(has.word, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], words],
                                                 [*part.schema.names[1:], "words"])

    schema = "fold long, " + ", ".join(f"`{c}` double" for c in categories) + ", words array<int>"
    rows = (docs.select("doc_id", "text").dropna().join(sample, "doc_id")
            .select("text", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"),
                    *[F.col(c).cast("double").alias(c) for c in categories])
            .mapInArrow(find, schema)).toArrow()
    lists = rows["words"].combine_chunks()
    has = Presence(np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())),
                   lists.flatten().to_numpy().astype(np.int64), len(lists))
    return fit_chain(has, np.column_stack([rows[c].to_numpy() for c in categories]),
                     rows["fold"].to_numpy())


def score(docs: DataFrame, models: Sequence[LinearModel], categories: Sequence[str]) -> DataFrame:
    """``doc_id`` and a probability per category for every row of ``docs``; a null text counts
    as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(list(models))  # FEATURES numbers each

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                has = word_presence(part.column("text"))
                found = np.zeros((len(part), 0))
                for model in shared.value:
                    found = np.column_stack((found, model.predict(has, found)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x) for x in found.T)],
                    ["doc_id", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"`{c}` double" for c in categories))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of being low in quality and of being toxic, and whether it
    is called toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    categories = ["low_quality", "toxicity"]
    models = train(docs, labels, categories)
    return score(docs, models, categories).withColumn("toxic", F.col("toxicity") >= 0.5)
