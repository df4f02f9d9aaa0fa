"""Languages of web pages from several kinds of evidence.

Letter trigrams give each language's likelihood for a page's text.  Bayes' rule joins it with the
language the page declares, the suffix of its address, and what the other pages of its host are
written in.  How far declarations and suffixes can be trusted is learned from the pages
themselves; a host with few pages leans on its domain, and a domain on all pages.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.main_text import blocks, host
from trendstream.llm.word_arrays import text_bytes, text_slices
from trendstream.session import stored
from trendstream.sources.tables import read_table

BUCKETS = 1 << 14
# Trigrams overlap, so a page's evidence counts for less than their product.
TEXT_WEIGHT = 0.2
# Pages that the level above counts for in a host's, domain's or declaration's frequencies.
SMOOTHING = 5.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32

_DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams that have a letter, and the text of each."""
    data, offsets = text_bytes(texts)
    low = int(offsets[0])
    x = _FOLD[data[low:int(offsets[-1])]]
    if len(x) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = (text[:-2] == text[2:]) & ((x[:-2] != 32) | (x[1:-1] != 32)) & (x[1:-1] != 32)
    hashed = (code[keep] * np.uint32(2654435761)) >> np.uint32(18)
    return hashed.astype(np.int64), text[:-2][keep]


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and the log probability of each trigram in each of them.

    Every document with a text and a language code counts; ``en-GB`` is ``en``.  Codes have two or three
    letters, so the table's size doesn't depend on what else the column holds.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                names = np.array(part.column("lang").to_pylist(), object)
                grams, text = _trigrams(part.column("text"))
                for name in set(names):
                    own = grams[(names == name)[text]]
                    totals[name] = totals.get(name, 0) + np.bincount(own, minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(total[used], pa.int64())], ["lang", "gram", "n"])

    code = F.regexp_extract(F.lower(F.trim(F.col("lang"))), r"^([a-z]{2,3})(?:[-_]|$)", 1)
    known = docs.select(code.alias("lang"), "text").filter("lang != ''").dropna()
    table = known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram") \
        .agg(F.sum("n").alias("n")).toArrow()  # BUCKETS rows per language at most
    languages = sorted(set(table["lang"].to_pylist()))
    counts = np.full((len(languages), BUCKETS), 0.5)
    row = np.searchsorted(np.array(languages), np.array(table["lang"].to_pylist(), str)) \
        if languages else np.zeros(0, np.int64)
    counts[row, table["gram"].to_numpy()] += table["n"].to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """The pages' narrow columns with ``likelihood``: the log likelihood of each language."""
    shared = pages.sparkSession.sparkContext.broadcast(table.T.astype(np.float32).copy())

    def run(batches):
        for batch in batches:
            texts = pa.array([" ".join(b.text for b in blocks(page.as_py() or "") if not b.aside)
                              for page in batch.column("html")], pa.string())
            found = []
            for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                grams, text = _trigrams(part.column("text"))
                scores = shared.value[grams]
                found.append(np.column_stack(
                    [np.bincount(text, scores[:, i], len(part)) for i in range(scores.shape[1])]))
            found = TEXT_WEIGHT * np.concatenate(found) if found else np.zeros((0, len(languages)))
            found -= found.max(axis=1, keepdims=True, initial=-np.inf)
            ends = np.arange(len(batch) + 1) * len(languages)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(found.ravel(), pa.float64()))],
                [*batch.schema.names[:-1], "likelihood"])

    kinds = ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in pages.schema[:-1])
    return pages.mapInArrow(run, f"{kinds}, likelihood array<double>")


def _normalised(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def page_language(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared, host`` for every row of ``pages``.

    ``docs`` (``text, lang``) teach the languages.  ``text_lang`` is what the text alone says.
    A page without text, declaration or address relies on what is left, down to the mix of
    languages over all pages.  Without any taught language, ``lang`` is null.  Repeated rows are
    judged each, and count each in their host.  An empty table gives an empty result.
    """
    languages, table = train(docs)
    address = host(F.col("url"))
    rows = pages.select(
        "page_id", address.alias("host"),
        F.regexp_extract(address, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(address, r"\.([^.]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1)).alias("declared"),
        "html")
    if not languages:
        none = F.lit(None).cast("string")
        return rows.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"),
                           none.alias("text_lang"), "declared", "host")
    n = range(len(languages))
    rows = stored(_text_evidence(rows, languages, table).withColumn(
        "alone", _normalised(F.transform("likelihood", lambda x: F.exp(x)))), "page-evidence")

    def sums(*keys):
        return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("alone")[i]) for i in n]).alias("sum"))

    everywhere = [x or 0.0 for x in sums().first()["sum"]]
    total = sum(everywhere)
    base = F.array(*[F.lit((x + 1) / (total + len(languages))) for x in everywhere])

    def likelihood(key):
        """How often pages of each language have this value of ``key``."""
        values = max(1, rows.select(key).distinct().count())
        return stored(sums(key).select(F.col(key), F.array(*[
            F.log((F.col("sum")[i] + SMOOTHING / values) / (everywhere[i] + SMOOTHING))
            for i in n]).alias(f"{key}_evidence")), "page-evidence")

    hosts = stored(sums("host", "domain").withColumnRenamed("sum", "host_sum"), "hosts")
    domains = hosts.groupBy("domain").agg(
        F.array(*[F.sum(F.col("host_sum")[i]) for i in n]).alias("domain_sum"))
    priors = stored(hosts.join(domains, "domain").drop("domain"), "hosts")
    joined = (rows.join(priors, "host").join(likelihood("declared"), "declared")
              .join(likelihood("suffix"), "suffix"))

    def smoothed(sums_here, above):
        """Frequencies without the page itself, drawn towards those of the level above."""
        others = [F.greatest(F.lit(0.0), F.col(sums_here)[i] - F.col("alone")[i]) for i in n]
        size = sum(others[1:], others[0])
        return F.array(*[(others[i] + SMOOTHING * above[i]) / (size + SMOOTHING) for i in n])

    joined = joined.withColumn("domain_prior", smoothed("domain_sum", base))
    joined = joined.withColumn("prior", smoothed("host_sum", F.col("domain_prior")))
    scores = F.array(*[F.col("likelihood")[i] + F.log(F.col("prior")[i])
                       + F.col("declared_evidence")[i] + F.col("suffix_evidence")[i] for i in n])
    joined = joined.withColumn("scores", scores).withColumn(
        "chances", _normalised(F.transform("scores", lambda x: F.exp(x - F.array_max("scores")))))
    names = F.array(*[F.lit(x) for x in languages])

    def best(column):
        return F.element_at(names, F.array_position(column, F.array_max(column)).cast("int"))

    return joined.select("page_id", best("chances").alias("lang"),
                         F.array_max("chances").alias("probability"),
                         best("alone").alias("text_lang"), "declared", "host")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, learned from the documents' languages."""
    return page_language(read_table(spark, data_dir, "pages"),
                         read_table(spark, data_dir, "documents"))
