"""A trained place recogniser: country of a free-text location from a text classifier.

The gazetteer rule only knows the names it lists.  This model learns from locations that
people read and assigned to a country, ``Unknown`` included.  A multinomial Naive Bayes
classifier is trained on character n-grams and word tokens of the lower-cased text, so it also
places misspellings and towns that no list names.  Differing judgements of one text all count.

Training is a distributed aggregation (feature counts per class) and scoring
is a per-row JVM transform; no row-at-a-time Python runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.functions.text import tokens
from trendstream.operators.geo import UNKNOWN

# Hashed feature space; the model holds one weight per feature and country.
FEATURES = 1 << 16
SMOOTHING = 0.1


def _terms(df: DataFrame, location: str) -> DataFrame:
    """Add ``_chars`` and ``_words`` term arrays for the feature pipeline."""
    text = F.concat(F.lit(" "), F.lower(F.trim(F.coalesce(F.col(location), F.lit("")))), F.lit(" "))
    return (df.withColumn("_chars", F.split(text, ""))
              .withColumn("_words", F.coalesce(tokens(location), F.array().cast("array<string>"))))


def _pipeline() -> Pipeline:
    bigrams = NGram(n=2, inputCol="_chars", outputCol="_bigrams")
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    terms = SQLTransformer(
        statement="SELECT *, concat(_bigrams, _trigrams, _words) AS _terms FROM __THIS__")
    hashing = HashingTF(inputCol="_terms", outputCol="features", numFeatures=FEATURES)
    bayes = NaiveBayes(modelType="multinomial", smoothing=SMOOTHING)
    return Pipeline(stages=[bigrams, trigrams, terms, hashing, bayes])


@dataclass
class PlaceModel:
    """A fitted recogniser (none without training rows) and the country of each class index."""

    pipeline: PipelineModel | None
    countries: list[str]


def train(labels: DataFrame) -> PlaceModel:
    """Fit the recogniser on ``location, country`` judgements; undecided (NULL) ones are left out."""
    decided = labels.filter(F.col("location").isNotNull() & F.col("country").isNotNull()) \
        .select("location", "country")
    if decided.isEmpty():
        return PlaceModel(None, [])
    indexer = StringIndexer(inputCol="country", outputCol="label",
                            stringOrderType="alphabetAsc").fit(decided)
    pipeline = _pipeline().fit(_terms(indexer.transform(decided), "location"))
    return PlaceModel(pipeline, list(indexer.labels))


def predict(model: PlaceModel, df: DataFrame, location: str = "location",
            country: str = "country") -> DataFrame:
    """``df`` with the model's ``country`` for its ``location``; NULL gives ``Unknown``."""
    if model.pipeline is None:
        return df.withColumn(country, F.lit(UNKNOWN))
    scored = model.pipeline.transform(_terms(df, location))
    named = IndexToString(inputCol="prediction", outputCol="_predicted",
                          labels=model.countries).transform(scored)
    out = named.withColumn(country, F.when(F.col(location).isNull(), F.lit(UNKNOWN))
                           .otherwise(F.col("_predicted")))
    return out.select(*df.columns, country)


def attach_guess(posts: DataFrame, guesses: DataFrame, location: str = "location") -> DataFrame:
    """``posts`` with the ``country`` guessed for their location, from one guess per distinct text."""
    known = guesses.select(F.col(location).alias("_text"), "country")
    return posts.join(known, F.col(location).eqNullSafe(F.col("_text")), "left").drop("_text")


def accuracy(model: PlaceModel, labels: DataFrame) -> float | None:
    """Share of the decided judgements in ``labels`` whose country the model guesses."""
    decided = labels.filter(F.col("country").isNotNull()) \
        .select("location", F.col("country").alias("judged"))
    return predict(model, decided).agg(
        F.avg((F.col("country") == F.col("judged")).cast("double"))).first()[0]
