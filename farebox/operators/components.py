"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage


def _with_least(pairs: DataFrame) -> DataFrame:
    # Each node u with every neighbour v, and the least of u and all its neighbours.
    least = pairs.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return pairs.join(least, "u")


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until the links no longer change: every node's larger
    neighbours are linked to the smallest node it knows, then its smaller ones.
    The graph shrinks to one star per component in a number of rounds that
    grows with the logarithm of the longest chain, not with its length.  Links
    to itself and null ends are ignored.
    """
    stars = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        both = stars.union(stars.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        stars = cut_lineage(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
