"""Approximate profiles of the loaded transactions, each with a stated error bound."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators import sketches
from nightledger.plans.defaults import LOAD_DAY
from nightledger.plans.replay import WarehouseReplay


def approx_distinct_cards_per_terminal(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Per terminal: fact rows (exact) and distinct cards (theta sketch; exact below 4096 cards)."""
    fact = WarehouseReplay(spark, source_dir).fact_transactions(day).where(F.col("terminal").isNotNull())
    return fact.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("n_tx"),
        sketches.approx_distinct(F.rtrim("card_num")).alias("approx_cards"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Per operation type: amounts counted exactly, median and 90th/99th percentiles approximately."""
    fact = WarehouseReplay(spark, source_dir).fact_transactions(day).where(F.col("amt").isNotNull())
    q = sketches.approx_quantiles(F.col("amt").cast("double"), [0.5, 0.9, 0.99])
    return (fact.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("oper_type", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitter_cards(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Cards on more than ``share`` of all valid lines, with counts within 0.0005 N."""
    lines = WarehouseReplay(spark, source_dir).valid_lines
    return sketches.heavy_hitters(lines, "card_num", share).select(
        "card_num", F.col("approx").alias("approx_lines"))
