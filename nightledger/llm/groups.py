"""Connected groups of a large table of links, by repeated joins on written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.tables import written


def linked_groups(links: DataFrame) -> DataFrame:
    """Per node of the links (a, b): ``node`` and ``root``, the smallest node it is linked to through others.

    First every node hangs its smaller neighbours, and itself, below the smallest of them, until each has one
    smaller neighbour. A node meets only its smaller neighbours, so the center of a large group is no burden.
    The trees that remain are then flattened by following parents twice as far each time.
    """
    down = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
                   .distinct(), "links")
    while True:
        lowest = written(down.groupBy("node").agg(F.min("parent").alias("lowest"), F.count(F.lit(1)).alias("n")), "lowest")
        if lowest.where("n > 1").isEmpty():
            break
        others = down.join(lowest, "node").where("parent != lowest").select(F.col("parent").alias("node"), F.col("lowest").alias("parent"))
        down = written(lowest.select("node", F.col("lowest").alias("parent")).unionAll(others).distinct(), "links")
    trees = lowest.select("node", F.col("lowest").alias("root"))
    while True:
        above = trees.select(F.col("node").alias("root"), F.col("root").alias("above"))
        trees = written(trees.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"),
                                                                  F.col("above").isNotNull().alias("moved")), "trees")
        if trees.where("moved").isEmpty():
            break
        trees = trees.select("node", "root")
    return trees.select("node", "root").unionAll(trees.select(F.col("root").alias("node"), "root").distinct())
