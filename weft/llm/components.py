"""Connected components of a large graph by alternating star contractions.

Each round links every vertex's larger neighbours, then its smaller ones, to the smallest
vertex it knows.  Components turn into stars around their smallest vertex after a number
of rounds that grows with the logarithm of their size.  Every round is a partial
aggregation and a join, and is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint_root


def _linked_to_least(directed: DataFrame) -> DataFrame:
    """``(u, v, least)``: each row with the smallest of ``u`` and its neighbours ``v``."""
    least = directed.groupBy("u").agg(F.min("v").alias("least"))
    return directed.join(least.select("u", F.least("u", "least").alias("least")), "u")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(vertex, component)`` for every vertex with an edge to another one.

    ``component`` is the smallest vertex reachable.  Edges with a null end and loops are
    left out; repeated edges change nothing; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, state = links.distinct().checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_least(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _linked_to_least(large.where("u != v").distinct())
        links = (
            small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(small.select("u", F.col("least").alias("v")))
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        # The links' number and a sum of their hashes stand for the whole set of links.
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if found == state:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        state = found
