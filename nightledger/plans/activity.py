"""Activity and data-profile queries over the loaded facts and raw lines.

All are grouped aggregates with partial (map-side) aggregation, so a hot
card or terminal costs one partial row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.plans.defaults import LOAD_DAY
from nightledger.plans.replay import WarehouseReplay

DEC18 = "decimal(18,3)"


def is_reject(result: Column) -> Column:
    """An operation result that reads REJECT once blanks are trimmed and case is ignored."""
    return F.coalesce(F.upper(F.trim(result)) == F.lit("REJECT"), F.lit(False))


def op_date() -> Column:
    return F.to_date("trans_date").alias("op_date")


def card_daily_activity(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Per card and operation date: operations, rejects, total and largest amount."""
    fact = WarehouseReplay(spark, source_dir).fact_transactions(day)
    return fact.groupBy("card_num", op_date()).agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if(is_reject(F.col("oper_result"))).alias("n_reject"),
        F.sum("amt").cast(DEC18).alias("amt_total"), F.max("amt").alias("amt_max"))


def terminal_daily_activity(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Per terminal and operation date: operations, distinct cards, rejects and amount.

    Two grouped aggregates (per card first) give the distinct card count
    without expanding every row for a distinct aggregate.
    """
    fact = WarehouseReplay(spark, source_dir).fact_transactions(day)
    per_card = fact.groupBy("terminal", op_date(), "card_num").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_reject(F.col("oper_result"))).alias("_r"),
        F.sum("amt").alias("_a"))
    return per_card.groupBy("terminal", "op_date").agg(
        F.sum("_n").alias("n_tx"), F.count("card_num").alias("n_cards"), F.sum("_r").alias("n_reject"),
        F.sum("_a").cast(DEC18).alias("amt_total"))


def reject_rate_by_city(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Share of rejected operations per terminal city and operation type."""
    wh = WarehouseReplay(spark, source_dir)
    cities = wh.dimension("terminals", day).select("terminal_id", "terminal_city")
    # counted per terminal first, so a busy one is a few rows when it meets its city
    per_terminal = wh.fact_transactions(day).groupBy("terminal", "oper_type").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_reject(F.col("oper_result"))).alias("_r"))
    return (per_terminal.join(cities, F.col("terminal") == F.col("terminal_id"), "left").groupBy("terminal_city", "oper_type")
            .agg(F.sum("_n").alias("n_tx"), F.sum("_r").alias("n_reject"))
            .withColumn("reject_rate", F.col("n_reject") / F.col("n_tx")))


def late_transaction_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines by file date and lag in days between the file date and the operation date."""
    lines = WarehouseReplay(spark, source_dir).valid_lines
    lag = F.datediff(F.col("file_dt"), F.to_date("trans_date")).cast("int").alias("lag_days")
    return lines.groupBy("file_dt", lag).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amt").cast(DEC18).alias("amt_total"))


def resent_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids sent in two or more files, with how many versions of them were sent.

    Few ids are. They are found first, so that only their lines are compared version by version.
    """
    every = WarehouseReplay(spark, source_dir).valid_lines
    resent = (every.groupBy("trans_id").agg(F.min("file_name").alias("_first"), F.max("file_name").alias("_last"))
              .where(F.col("_first") < F.col("_last")).select("trans_id"))
    lines = every.join(resent, "trans_id", "left_semi")
    version = F.struct("trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal")
    return (lines.groupBy("trans_id").agg(
                F.min("file_dt").alias("first_file_dt"), F.count_distinct("file_name").alias("n_files"),
                F.count(F.lit(1)).alias("n_lines"), F.count_distinct(version).alias("n_versions"))
            .where(F.col("n_files") >= 2))


def duplicate_lines_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated lines per transaction file, and ids used on several of its lines."""
    raw = WarehouseReplay(spark, source_dir).table("card_transactions")
    lines = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("file_name").agg(
        F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
    ids = (raw.where(F.col("trans_id").isNotNull()).groupBy("file_name", "trans_id")
           .agg(F.count(F.lit(1)).alias("_n"))
           .groupBy("file_name").agg(F.count_if(F.col("_n") >= 2).alias("n_ids_repeated")))
    return (lines.join(ids, "file_name", "left")
            .select("file_name", "n_lines", "n_distinct", (F.col("n_lines") - F.col("n_distinct")).alias("n_repeated"),
                    F.coalesce("n_ids_repeated", F.lit(0)).alias("n_ids_repeated")))


def daily_volume_by_oper_type(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Daily operations and amount per operation type and result, as stored."""
    fact = WarehouseReplay(spark, source_dir).fact_transactions(day)
    return fact.groupBy(op_date(), "oper_type", "oper_result").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("amt").cast(DEC18).alias("amt_total"))


def top_cards_by_amount(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY, k: int = 10) -> DataFrame:
    """The ``k`` cards with the largest total amount on each operation date (ties by card number).

    The rank filter sits right on the window, which lets Spark keep only
    the top ``k`` per date in each task before the shuffle.
    """
    fact = WarehouseReplay(spark, source_dir).fact_transactions(day)
    totals = (fact.where(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull())
              .groupBy(op_date(), "card_num")
              .agg(F.sum("amt").cast(DEC18).alias("amt_total"), F.count(F.lit(1)).alias("n_tx"))
              .where(F.col("amt_total").isNotNull()))
    w = Window.partitionBy("op_date").orderBy(F.col("amt_total").desc(), F.col("card_num").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("op_date", F.col("rank").cast("int").alias("rank"), "card_num", "amt_total", "n_tx"))


def card_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file date: valid lines and the share of the busiest card."""
    lines = WarehouseReplay(spark, source_dir).valid_lines
    per_card = lines.groupBy("file_dt", "card_num").agg(F.count(F.lit(1)).alias("_n"))
    busiest = F.min(F.when(F.col("card_num").isNotNull(), F.struct((-F.col("_n")).alias("neg"), "card_num")))
    per_file = per_card.groupBy("file_dt").agg(F.sum("_n").alias("n_lines"), busiest.alias("_top"))
    return per_file.select("file_dt", "n_lines", F.col("_top.card_num").alias("top_card"),
                           (-F.col("_top.neg")).alias("top_lines"),
                           ((-F.col("_top.neg")) / F.col("n_lines")).alias("top_share"))


def dormant_cards(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Cards of the card dimension that no loaded transaction used."""
    wh = WarehouseReplay(spark, source_dir)
    used = wh.fact_transactions(day).where(F.col("card_num").isNotNull()).select("card_num").distinct()
    return wh.dimension("cards", day).join(used, "card_num", "left_anti").select(
        "card_num", "account_num", "create_dt")


def client_portfolio(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Per client: accounts held, contracts ended before ``day`` and cards on those accounts."""
    wh = WarehouseReplay(spark, source_dir)
    cards = wh.dimension("cards", day).groupBy("account_num").agg(F.count(F.lit(1)).alias("_cards"))
    accounts = wh.dimension("accounts", day).join(cards, "account_num", "left")
    per_client = accounts.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(F.col("valid_to") < F.lit(day)).alias("n_ended"),
        F.sum(F.coalesce("_cards", F.lit(0))).alias("n_cards"))
    return (wh.dimension("clients", day).select("client_id")
            .join(per_client, F.col("client_id") == F.col("client"), "left")
            .select("client_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("n_accounts", "n_ended", "n_cards")]))


def client_monthly_spend(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Per client and calendar month of operation: operations, rejects and amount."""
    wh = WarehouseReplay(spark, source_dir)
    rows = wh.enriched(day).where(F.col("client_id").isNotNull() & F.col("trans_date").isNotNull())
    return rows.groupBy("client_id", F.trunc(F.to_date("trans_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if(is_reject(F.col("oper_result"))).alias("n_reject"),
        F.sum("amt").cast(DEC18).alias("amt_total"))
