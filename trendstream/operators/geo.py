"""Country of a free-text profile location, by gazetteer lookup.

Rule, for a gazetteer of ``(name, kind, country, priority)`` rows whose names
are lower-case tokens joined by single spaces:

1. lower-case the location and split it into maximal runs of Unicode letters
   and digits (tokens);
2. match every run of consecutive tokens against ``name``;
3. drop a match whose token span lies inside a strictly longer match, so
   'New Mexico' does not also yield Mexico;
4. prefer kind ``country``, then the earliest start, the lowest priority and
   the smallest country name;
5. a NULL location, or one with no match, is ``Unknown``.

Each distinct location is resolved once.  Its n-grams are exploded and equi-joined with the gazetteer,
which is broadcast if small.  Containment and the choice of match then run in one
partition-local window over the location, with no extra shuffle.  Streams join countries to each
micro-batch as it lands, as a streaming count can't follow a join-and-aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendstream.functions.text import tokens
from trendstream.session import BROADCAST_MAX_ROWS

UNKNOWN = "Unknown"
COUNTRY_KIND = "country"


def _gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    """Distinct gazetteer rows with their token count and kind rank (0 for a country)."""
    return (gazetteer
            .select("name", "kind", "country", "priority")
            .dropDuplicates()
            .select("name", "country", "priority",
                    F.when(F.col("kind") == COUNTRY_KIND, 0).otherwise(1).alias("kind_rank"),
                    F.size(F.split(F.col("name"), " ")).alias("n_tokens")))


def _ngrams(toks: Column, max_tokens: int) -> Column:
    """Array of struct(start, len, gram) for every run of up to ``max_tokens`` tokens."""
    def runs_of(n):
        starts = F.when(F.size(toks) >= n, F.sequence(F.lit(0), F.size(toks) - n)) \
                  .otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.struct(
            s.alias("start"), n.alias("len"),
            F.array_join(F.slice(toks, s + 1, n), " ").alias("gram")))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(max_tokens)), runs_of))


def _best_matches(distinct_locs: DataFrame, gazetteer: DataFrame,
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``_loc, _country`` for every location in ``distinct_locs`` that has a match.

    ``distinct_locs`` holds column ``_loc`` once per value and is hash-partitioned
    by it, so the window and the final aggregation need no further shuffle.
    The outer explode keeps the optimizer from inferring a not-NULL filter on
    the location and pushing it into the scan, which would stop the caller's
    shuffle from being reused.
    """
    entries = _gazetteer_entries(gazetteer)
    # One small job gives both the longest name and the size check for the broadcast.
    rows, max_tokens = entries.agg(F.count(F.lit(1)), F.max("n_tokens")).first()
    if not max_tokens:
        return distinct_locs.select("_loc", F.lit(None).cast("string").alias("_country")) \
            .filter(F.lit(False))
    grams = (distinct_locs
             .select("_loc", F.explode_outer(_ngrams(tokens("_loc"), max_tokens)).alias("g"))
             .filter(F.col("g").isNotNull())
             .select("_loc", F.col("g.start").alias("_s"),
                     (F.col("g.start") + F.col("g.len")).alias("_e"),
                     F.col("g.gram").alias("_gram")))
    lookup = F.broadcast(entries) if rows <= broadcast_max_rows else entries
    matches = grams.join(lookup, grams["_gram"] == lookup["name"], "inner")

    by_start = Window.partitionBy("_loc").orderBy("_s").rangeBetween(Window.unboundedPreceding, -1)
    same_start = Window.partitionBy("_loc", "_s")
    contained = ((F.max("_e").over(by_start) >= F.col("_e"))
                 | (F.max("_e").over(same_start) > F.col("_e")))
    return (matches
            .withColumn("_contained", F.coalesce(contained, F.lit(False)))
            .filter(~F.col("_contained"))
            .groupBy("_loc")
            .agg(F.min(F.struct("kind_rank", "_s", "priority", "country")).alias("_best"))
            .select("_loc", F.col("_best.country").alias("_country")))


def resolve_locations(locations: DataFrame, gazetteer: DataFrame, location: str = "location",
                      country: str = "country",
                      broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Country of each distinct location: ``location, country``, one row per value, NULL included."""
    distinct_locs = locations.select(F.col(location).alias("_loc")).distinct()
    best = _best_matches(distinct_locs, gazetteer, broadcast_max_rows)
    return (distinct_locs
            .join(best, "_loc", "left")
            .select(F.col("_loc").alias(location),
                    F.coalesce(F.col("_country"), F.lit(UNKNOWN)).alias(country)))


def attach_country(df: DataFrame, gazetteer: DataFrame, location: str = "location",
                   country: str = "country", locations: DataFrame | None = None) -> DataFrame:
    """``df`` with a ``country`` column resolved from its ``location`` column.

    Every row is kept.  Each distinct location is resolved once and joined
    back; a location without a match, or NULL, gets ``Unknown``.  The optimizer
    broadcasts the resolved table when its runtime size is small and otherwise
    splits skewed location partitions.

    ``locations`` (same ``location`` column) may name the rows to take the
    distinct locations from, when ``df`` is an aggregate whose shuffle should be
    reused rather than recomputed from the scan.
    """
    source = df if locations is None else locations
    distinct_locs = source.select(F.col(location).alias("_loc")).distinct()
    best = _best_matches(distinct_locs, gazetteer)
    # Null-safe equality: a plain key would let the optimizer infer a not-NULL
    # filter on the resolved side and push it into that side's scan, which
    # stops the shuffle shared with ``df`` from being reused.
    joined = df.join(best, df[location].eqNullSafe(best["_loc"]), "left")
    return (joined
            .withColumn(country, F.coalesce(F.col("_country"), F.lit(UNKNOWN)))
            .drop("_loc", "_country"))


def posts_of_country(posts: DataFrame, gazetteer: DataFrame, country: str) -> DataFrame:
    """The rows of ``posts`` whose ``location`` resolves to ``country``.

    Only the country's distinct locations are joined with the posts.
    """
    wanted = (resolve_locations(posts, gazetteer).filter(F.col("country") == country)
              .select(F.col("location").alias("_wanted")))
    return posts.join(wanted, F.col("location").eqNullSafe(F.col("_wanted")), "left_semi")
