"""Connected components of a large undirected graph, as DataFrame rounds.

Alternates the large-star and small-star steps of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014): each round is a
few aggregations and joins keyed by node, so a node with a huge degree costs
partial aggregates and a skew-split join, never one task holding all its
neighbours; no step emits all pairs of a neighbourhood. The number of rounds
grows with the logarithm of the graph size. Lineage is cut with a reliable
checkpoint after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import shared_dir


def _normalized(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _normalized(d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"),
                                                                               F.col("m").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    spokes = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalized(spokes.unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to the smallest node of its component.

    Returns ``node`` and ``component``. Requires a checkpoint folder on the
    session (``spark.checkpoint.dir``).
    """
    shared_dir(edges.sparkSession)
    current = _normalized(edges).checkpoint()
    while True:
        nxt = small_star(large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    d = _both_ways(current)
    return d.groupBy(F.col("u").alias("node")).agg(F.least(F.col("u"), F.min("v")).alias("component"))
