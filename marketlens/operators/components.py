"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.store import stage


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``links`` (``a``, ``b``, of one type).

    Each pass links a node's larger neighbours to the least node around it, then
    does the same among its smaller ones, until every component is a star. The
    number of passes grows with the logarithm of the longest chain. Minima are
    written to ``folder`` before they are joined, so that a node with very many
    links is a plain skewed join, which Spark splits. A component of one node
    has no row.
    """
    spark = links.sparkSession

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = stage(spark, ordered(links), folder), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        least = stage(spark, edges.select(F.col("a").alias("u"), F.col("b").alias("m")).union(edges.select("b", "b")).groupBy("u").agg(F.min("m").alias("m")), folder)
        large = edges.join(least, edges.b == least.u).select("a", F.col("m").alias("b"))
        large = stage(spark, large.distinct(), folder)
        smallest = stage(spark, large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")), folder)
        small = large.join(smallest, large.a == smallest.u).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stage(spark, ordered(small.union(smallest.select("u", "m"))), folder)
