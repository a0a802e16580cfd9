"""Connected components of an edge list, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.a", "e.b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``) to the smallest node it is linked with.

    Returns ``node`` and ``component``.  Each round links every neighbour of a
    node to the smallest one, first among larger, then among smaller
    neighbours; the edges end as one star per component after a number of
    rounds that grows with the logarithm of the longest chain.  The smallest
    neighbour is an aggregate joined back to the edges, so a node with very
    many edges is combined before the shuffle and split by adaptive execution.
    Self-links are ignored; an empty edge list gives an empty result.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").distinct())
    state = None
    while True:
        ways = _both_ways(stars)
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = ways.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.filter("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = materialize(small.filter("a <> b").distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
