"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, component).

    ``links`` has columns ``a`` and ``b``. Each pass ties a node's larger
    neighbours to its smallest one, then its smaller neighbours to the smallest,
    until every component is a star. Passes grow with the logarithm of the
    largest component. Neighbour lists are never gathered; the smallest neighbour
    comes from an aggregate that is joined back.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = written(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                        .select("e.a", "e.b").where("a != b").distinct(), "edges")
        after = _state(edges)
        if after == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = after


def _state(edges: DataFrame) -> tuple:
    """A number for the set of edges, to see when it no longer changes."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("b", "a"), 24))).first())
