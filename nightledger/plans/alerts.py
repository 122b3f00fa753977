"""Fraud findings beyond the daily report: card-use patterns, missed listings, and how long each alert held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators import card_series, fraud, history
from nightledger.operators.heavy_keys import heavy_keys, spread_join
from nightledger.plans.defaults import FIRST_DAY, REPORT_DAY
from nightledger.plans.fraud import expired_passports_as_of
from nightledger.plans.replay import WarehouseReplay
from nightledger.schemas import AMOUNTS_RULE, CITIES_RULE


def _with_client(wh: WarehouseReplay, found: DataFrame, day: dt.date, rule: str, *more: str) -> DataFrame:
    profiles = fraud.card_profiles(*(wh.dimension(name, day) for name in ("cards", "accounts", "clients")))
    return fraud.enrich(found, profiles).select(
        "trans_id", "card_num", F.col("trans_date").alias("event_dt"), *more, F.col("passport_num").alias("passport"),
        "fio", "phone", F.lit(rule).alias("event_type"), F.lit(day).alias("report_dt"))


def distant_cities_fraud_rule(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Transactions of a card that was used in another city within the hour before (event type '3')."""
    wh = WarehouseReplay(spark, source_dir)
    cities = wh.dimension("terminals", day).select(
        F.col("terminal_id").alias("terminal"), F.col("terminal_city").alias("city"))
    busy = heavy_keys(wh.table("card_transactions"), F.col("terminal"))
    lines = wh.fact_transactions(day).select("trans_id", "card_num", "trans_date", "terminal")
    used = spread_join(lines, cities, "terminal", busy).select("trans_id", "card_num", "trans_date", "city")
    return _with_client(wh, card_series.distant_cities(used), day, CITIES_RULE)


def amount_guessing_fraud_rule(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Successes after two or more rejected attempts with falling amounts within 20 minutes (event type '4')."""
    wh = WarehouseReplay(spark, source_dir)
    tried = wh.fact_transactions(day).withColumn("result", F.upper(F.trim("oper_result")))
    return _with_client(wh, card_series.guessed_amounts(tried), day, AMOUNTS_RULE, "amt", "n_attempts")


def fraud_alert_history(spark: SparkSession, source_dir: str, first_day: dt.date = FIRST_DAY,
                        last_day: dt.date = REPORT_DAY) -> DataFrame:
    """Per transaction and rule, the first and last report day that flagged it."""
    wh = WarehouseReplay(spark, source_dir)
    spans = history.rule_spans(wh.fact_transactions(last_day), *wh.judging_inputs(last_day), first_day, last_day, wh.busy_cards)
    return spans.groupBy("trans_id", "event_type").agg(
        F.min("d0").alias("first_report_dt"), F.max("d1").alias("last_report_dt"))


def missed_blacklist_findings(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Clients with transactions whose blacklist entry was never loaded, or spells the passport differently."""
    wh = WarehouseReplay(spark, source_dir)
    listings = (wh.staged_blacklist.where((F.col("sheet_dt") <= F.lit(day)) & (F.col("entry_dt") <= F.lit(day))
                                          & F.col("passport_num").isNotNull())
                .groupBy(F.col("passport_num").alias("_listed")).agg(F.min("entry_dt").alias("entry_dt")))
    clients = (wh.dimension("clients", day).select("client_id", "passport_num")
               .join(expired_passports_as_of(spark, source_dir, day).select("client_id"), "client_id", "left_anti"))
    same = F.regexp_replace("passport_num", r"\s", "") == F.regexp_replace("_listed", r"\s", "")
    missed = clients.join(listings, same).groupBy("client_id", "passport_num").agg(
        F.min("entry_dt").alias("first_entry_dt"),
        F.when(F.bool_or(F.col("passport_num") == F.col("_listed")), "not_loaded").otherwise("spelling").alias("reason"))
    # counted per card first, so a busy card is one row when it meets its client
    per_card = wh.fact_transactions(day).groupBy("card_num").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"))
    holders = (wh.dimension("cards", day).select("card_num", "account_num")
               .join(wh.dimension("accounts", day).select("account_num", F.col("client").alias("client_id")), "account_num"))
    spent = per_card.join(holders, "card_num").groupBy("client_id").agg(
        F.sum("n").alias("n_tx"), F.sum("amt").cast("decimal(18,3)").alias("amt_total"))
    return missed.join(spent, "client_id").select(
        "client_id", "passport_num", "first_entry_dt", "reason", "n_tx", "amt_total")
