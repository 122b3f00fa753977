"""Fraud queries: enrichment, the two rules, the daily report and views around it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators import fraud, history
from nightledger.plans.defaults import FIRST_DAY, LOAD_DAY, REPORT_DAY, STAGE_DAY
from nightledger.plans.replay import WarehouseReplay
from nightledger.schemas import CONTRACT_RULE, PASSPORT_RULE
from nightledger.session import new_work_dir, written_table


def enrich_transactions(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Every fact transaction through ``day`` with its card, account and client attributes."""
    wh = WarehouseReplay(spark, source_dir)
    return wh.enriched(day).select(*fraud.ENRICHED_COLUMNS)


def _rule_rows(spark: SparkSession, source_dir: str, day: dt.date, rule: str) -> DataFrame:
    wh = WarehouseReplay(spark, source_dir)
    keep = fraud.passport_rule(day) if rule == PASSPORT_RULE else fraud.contract_rule()
    return (wh.enriched(day).where(keep)
            .select(F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
                    "fio", "phone", F.lit(rule).alias("event_type"), F.lit(day).alias("report_dt")))


def contract_fraud_rule(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Fact transactions made after their account contract ended (event type '2')."""
    return _rule_rows(spark, source_dir, day, CONTRACT_RULE)


def passport_fraud_rule(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Fact transactions of clients whose passport expired before ``day`` or was listed by it (type '1')."""
    return _rule_rows(spark, source_dir, day, PASSPORT_RULE)


def fraud_report_day(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The report of one day: a row per fact transaction and rule it breaks, widths checked."""
    wh = WarehouseReplay(spark, source_dir)
    return fraud.checked_widths(wh.report(day))


def _flagged(wh: WarehouseReplay, day: dt.date) -> DataFrame:
    """Enriched fact rows with both rule flags."""
    return wh.enriched(day).select(
        "*", fraud.passport_rule(day).alias("_rule1"), fraud.contract_rule().alias("_rule2"))


def blacklist_as_of(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Passports counted as blacklisted on ``day``, with their first entry date and entry count."""
    wh = WarehouseReplay(spark, source_dir)
    rows = wh.fact_blacklist(day).where((F.col("entry_dt") <= F.lit(day)) & F.col("passport_num").isNotNull())
    return rows.groupBy("passport_num").agg(F.min("entry_dt").alias("first_entry_dt"),
                                            F.count(F.lit(1)).alias("n_entries"))


def expired_passports_as_of(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Clients whose passport is invalid on ``day``: expired before it or blacklisted by it."""
    wh = WarehouseReplay(spark, source_dir)
    listed = blacklist_as_of(spark, source_dir, day).select(
        F.col("passport_num").alias("_listed"), F.lit(True).alias("_on_list"))
    clients = wh.dimension("clients", day)
    expired = F.coalesce(F.col("passport_valid_to") < F.lit(day), F.lit(False))
    blacklisted = F.coalesce(F.col("_on_list"), F.lit(False))
    return (clients.join(listed, F.col("passport_num") == F.col("_listed"), "left")
            .select("client_id", "passport_num", "passport_valid_to", expired.alias("expired"),
                    blacklisted.alias("blacklisted"))
            .where(F.col("expired") | F.col("blacklisted")))


def expired_contracts_as_of(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Accounts whose contract ended before ``day``, with their cards and the operations after the end."""
    wh = WarehouseReplay(spark, source_dir)
    ended = wh.dimension("accounts", day).where(F.col("valid_to") < F.lit(day)).select(
        "account_num", "valid_to", "client")
    cards = wh.dimension("cards", day).select("card_num", "account_num").join(
        ended.select("account_num", "valid_to"), "account_num")
    n_cards = cards.groupBy("account_num").agg(F.count(F.lit(1)).alias("n_cards"))
    late = (wh.fact_transactions(day).select("card_num", "trans_date")
            .join(cards, "card_num")
            .where(F.col("trans_date") > F.col("valid_to").cast("timestamp_ntz"))
            .groupBy("account_num").agg(F.count(F.lit(1)).alias("n_late_tx")))
    return (ended.join(n_cards, "account_num", "left").join(late, "account_num", "left")
            .select("account_num", "valid_to", "client",
                    F.coalesce("n_cards", F.lit(0)).alias("n_cards"),
                    F.coalesce("n_late_tx", F.lit(0)).alias("n_late_tx")))


def client_fraud_exposure(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Per client: fact rows flagged on ``day`` under each rule, their amount and latest time."""
    wh = WarehouseReplay(spark, source_dir)
    flagged = _flagged(wh, day).where((F.col("_rule1") | F.col("_rule2")) & F.col("client_id").isNotNull())
    return flagged.groupBy("client_id").agg(
        F.count_if(F.col("_rule1")).alias("n_rule1"),
        F.count_if(F.col("_rule2")).alias("n_rule2"),
        F.count(F.lit(1)).alias("n_flagged"),
        F.sum("amt").cast("decimal(18,3)").alias("amt_flagged"),
        F.max("trans_date").alias("last_event_dt"))


def fraud_by_terminal_city(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Flagged fact rows of ``day`` by terminal city and rule."""
    wh = WarehouseReplay(spark, source_dir)
    per_rule = wh.enriched(day).select("terminal", "amt", F.explode(fraud.rule_codes(day)).alias("event_type"))
    cities = wh.dimension("terminals", day).select("terminal_id", "terminal_city")
    per_terminal = per_rule.groupBy("terminal", "event_type").agg(F.count(F.lit(1)).alias("_n"), F.sum("amt").alias("_a"))
    return (per_terminal.join(cities, F.col("terminal") == F.col("terminal_id"), "left")
            .groupBy("terminal_city", "event_type")
            .agg(F.sum("_n").alias("n_rows"), F.sum("_a").cast("decimal(18,3)").alias("amt_total")))


def blacklisted_passports_without_client(spark: SparkSession, source_dir: str,
                                         day: dt.date = REPORT_DAY) -> DataFrame:
    """Blacklisted passports matching no client exactly, with a client they match ignoring blanks."""
    wh = WarehouseReplay(spark, source_dir)
    listed = blacklist_as_of(spark, source_dir, day).select("passport_num")
    clients = wh.dimension("clients", day).where(F.col("passport_num").isNotNull()).select(
        "client_id", "passport_num")
    unmatched = listed.join(clients, "passport_num", "left_anti")
    squeezed = clients.select("client_id", F.regexp_replace("passport_num", " ", "").alias("_bare"))
    near = squeezed.groupBy("_bare").agg(F.min("client_id").alias("near_client_id"))
    return (unmatched.join(near, F.regexp_replace(F.col("passport_num"), " ", "") == F.col("_bare"), "left")
            .select("passport_num", "near_client_id"))


def orphan_references(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """References that point at nothing: unknown cards, accounts and clients (all files and extracts)."""
    wh = WarehouseReplay(spark, source_dir)
    fact = wh.fact_transactions(day)
    cards = wh.dimension("cards", day)
    accounts = wh.dimension("accounts", day)
    clients = wh.dimension("clients", day)

    def orphans(kind: str, refs: DataFrame, col: str, targets: DataFrame, key: str) -> DataFrame:
        counted = refs.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        missing = counted.join(targets.select(F.col(key).alias("_ref")), "_ref", "left_anti")
        return missing.agg(F.lit(kind).alias("kind"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
                           F.count(F.lit(1)).alias("n_values"))

    return (orphans("transaction_card", fact, "card_num", cards, "card_num")
            .unionByName(orphans("card_account", cards, "account_num", accounts, "account_num"))
            .unionByName(orphans("account_client", accounts, "client", clients, "client_id")))


def _history(spark: SparkSession, source_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    wh = WarehouseReplay(spark, source_dir)
    segments, listed = wh.judging_inputs(last_day)
    return history.report_history(wh.fact_transactions(last_day), segments, listed, first_day, last_day, wh.busy_cards)


def fraud_report_history(spark: SparkSession, source_dir: str, first_day: dt.date = FIRST_DAY,
                         last_day: dt.date = REPORT_DAY) -> DataFrame:
    """The report of every day from ``first_day`` to ``last_day``, each as that day's run wrote it."""
    return _history(spark, source_dir, first_day, last_day)


def maintain_fraud_report(spark: SparkSession, source_dir: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = REPORT_DAY,
                          report_dir: str | None = None) -> DataFrame:
    """What each day's report adds to the day before and what it drops, with the cause of every change.

    Below ``report_dir`` (a new folder under the shared folder by default), ``findings`` keeps each finding once with
    the days over which it stands unchanged, and ``rep_fraud/report_dt=<day>`` holds each day's full report.
    """
    wh, target = WarehouseReplay(spark, source_dir), report_dir or new_work_dir(spark, "fraud-report")
    found = history.findings(wh.fact_transactions(last_day), *wh.judging_inputs(last_day), first_day, last_day, wh.busy_cards)
    found = written_table(found, f"{target}/findings")
    reports = found.select("event_dt", "passport", "fio", "phone", "event_type", F.explode(F.sequence("d0", "d1")).alias("report_dt"))
    fraud.checked_widths(reports).hint("rebalance", "report_dt").write.mode("overwrite").partitionBy("report_dt").parquet(f"{target}/rep_fraud")
    added = F.when(F.col("cause").isNotNull(), F.struct(F.col("d0").alias("report_dt"), F.lit("added").alias("change"), F.col("cause").alias("why")))
    removed = F.when(F.col("lost"), F.struct(F.date_add("d1", 1).alias("report_dt"), F.lit("removed").alias("change"), F.lit("master_data").alias("why")))
    changes = found.withColumn("_change", F.explode(F.array_compact(F.array(added, removed))))
    return changes.select("_change.report_dt", "_change.change", "trans_id", "event_dt", "event_type", "passport", "fio", "phone",
                          F.col("_change.why").alias("cause"))


def fraud_summary_by_day(spark: SparkSession, source_dir: str, first_day: dt.date = FIRST_DAY,
                         last_day: dt.date = REPORT_DAY) -> DataFrame:
    """Report rows per report date and event type over the report history."""
    rows = _history(spark, source_dir, first_day, last_day)
    return rows.groupBy("report_dt", "event_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("passport").alias("n_passports"),
        F.count_if(F.col("fio").isNull()).alias("n_null_fio"),
        F.count_if(F.col("passport").isNull()).alias("n_null_passport"))


def new_fraud_findings(spark: SparkSession, source_dir: str, day: dt.date = STAGE_DAY) -> DataFrame:
    """Findings of ``day`` that the previous day's report did not already hold (multiset difference)."""
    previous = day - dt.timedelta(days=1)
    return history.multiset_difference(_history(spark, source_dir, previous, day), day, previous)
