"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayclose.session import freeze


def stars(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """One round: point neighbours (``a``'s ``b``) at the smallest of their common node.

    Every node ``a`` finds the smallest of itself and its neighbours. With ``larger_only`` its larger
    neighbours are linked to that one, otherwise the node itself and all the neighbours given.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(smallest, "a")
    if larger_only:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``. Rounds of large and small stars shorten all paths until every
    node points at its root. Each round is stored, so a lost executor repeats one round at most.
    """
    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = freeze(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before, now = None, fingerprint(edges)
    while now != before and now[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = freeze(stars(freeze(stars(both, True), "links"), False), "links")
        before, now = now, fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
