"""Joins in which one key may hold a large share of the rows.

The few keys that do are found first. Their rows are dealt to several parts by their content, and the rows they match
are repeated once per part, so no task receives a busy key as a whole. All other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is heavy if it holds at least one row in this many, so there are never more heavy keys than that.
HEAVY_SHARE = 256
PARTS = 32


def heavy_keys(rows: DataFrame, key: Column) -> list[str]:
    """Keys that each hold at least one in ``HEAVY_SHARE`` of the rows that have a key."""
    counts = rows.select(key.alias("key")).where(F.col("key").isNotNull()).groupBy("key").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r["key"] for r in counts.where(F.col("count") * HEAVY_SHARE >= F.lit(total)).collect())


def spread_join(rows: DataFrame, matches: DataFrame, key: str, heavy: list[str], how: str = "inner") -> DataFrame:
    """``rows.join(matches, key, how)`` for an inner or left join, with the ``heavy`` keys split into ``PARTS``."""
    if not heavy:
        return rows.join(matches, key, how)
    busy = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")
    dealt = rows.withColumn("_part", F.when(busy, part).otherwise(0))
    every = F.when(busy, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(matches.withColumn("_part", F.explode(every)), [key, "_part"], how).drop("_part")
