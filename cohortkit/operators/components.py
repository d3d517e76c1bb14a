"""Connected components of an undirected graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import settled


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang each node's larger neighbours on its smallest one, then
    each node and its smaller neighbours on the smallest of those."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return small.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) for every node ``a`` but the smallest of its component ``b``.

    ``edges`` holds columns a and b, numbers or texts, in any direction; loops and
    repeated edges are allowed.  Rounds run until the edges stop changing,
    about the logarithm of the longest path.  A node's neighbours are never
    gathered in one row: minima combine before the shuffle, and the joins are
    ones whose skewed partitions Spark can split.
    """
    state = F.struct(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"))
    edges = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = edges.agg(state).first()
    while True:
        edges = settled(_stars(edges))
        after = edges.agg(state).first()
        if after == before:
            return edges
        before = after
