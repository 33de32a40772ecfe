"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges(a, b)`` the smallest node that it reaches.

    Returns ``node`` and ``component``, one row per node; loops, repeated edges
    and either direction are fine. Each round hooks the larger neighbours of a
    node, then the smaller ones, to its smallest neighbour, until the graph is
    one star per component, which takes a logarithmic number of rounds. A node
    with very many neighbours is no hot spot: its minimum is combined before the
    shuffle, and the join that spreads it can split its rows.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    given = cut_lineage(edges.select("a", "b"))  # its source may be costly, and it is read three times
    nodes = given.select("a").union(given.select("b")).distinct()
    edges = cut_lineage(given.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        hooked = both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")
        )
        hooked = hooked.where("a <> b").distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("m"))
        edges = cut_lineage(
            hooked.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", "m")).where("a <> b").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(edges, "a", "left").select(
        F.col("a").alias("node"), F.coalesce("b", "a").alias("component")
    )
