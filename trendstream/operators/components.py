"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: each linked node with the smallest node it can reach.

    ``links`` has two columns of comparable ids; direction, repeats and self-links
    do not matter, links with a null end are ignored, and nodes without links are not
    in the result.

    In each round every node moves to the first of itself and its neighbours, and links follow
    their ends until none is left.  The smallest id is first in one round, which settles stars at
    once; the next round's order is random, so that a long chain shrinks by a constant
    share.  Neighbours are compared before the shuffle, so a node with very many
    links is no single task's work.
    """
    a, b = links.columns
    edges = links.filter(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b"))
    placed = None
    turn = 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def order(node, turn=turn):
            return F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)

        best = both.groupBy("a").agg(F.min_by("b", order("b")).alias("b"),
                                     F.min(order("b")).alias("rank"))
        moves = stored(best.select(F.col("a").alias("at"), F.when(
            F.col("rank") < order("a"), F.col("b")).otherwise(F.col("a")).alias("to")), "moves")
        placed = moves.select(F.col("at").alias("node"), F.col("to").alias("place")) \
            if placed is None else placed.join(moves, F.col("place") == F.col("at"), "left") \
            .select("node", F.coalesce("to", "place").alias("place"))
        first, second = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        edges = stored(edges.join(first, "a").join(second, "b").filter("new_a != new_b")
                       .select(F.least("new_a", "new_b").alias("a"),
                               F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        turn += 1
        if edges.isEmpty():
            break
        if turn % 4 == 0:
            placed = stored(placed, "places")
    placed = stored(placed, "places")
    return placed.join(placed.groupBy("place").agg(F.min("node").alias("component")), "place") \
        .select("node", "component")
