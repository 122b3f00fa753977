"""Fraud rules over the transaction fact and the current dimensions.

* passport rule (event type '1'): the client's passport expired before the
  report day, or was blacklisted on or before it;
* contract rule (event type '2'): the operation happened after the day the
  account contract ended (compared with that day at 00:00:00).

The dimensions are joined together first into one row per card, so the large
fact is shuffled (or streamed past a broadcast) once, and both rules are
judged in the same pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions import full_name, midnight, width
from nightledger.operators.heavy_keys import spread_join
from nightledger.schemas import CONTRACT_RULE, PASSPORT_RULE, REPORT_WIDTHS

ENRICHED_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "account_num", "valid_to", "client_id",
                    "passport_num", "passport_valid_to", "fio", "phone"]
TOO_LONG = "value too long for"
REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]


def card_profiles(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card with its account and client attributes; unmatched levels are NULL."""
    c = cards.select("card_num", F.col("account_num").alias("_card_account"))
    a = accounts.select("account_num", "valid_to", F.col("client").alias("_client"))
    p = clients.select("client_id", "passport_num", "passport_valid_to",
                       full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"),
                       "phone")
    return (c.join(a, F.col("_card_account") == F.col("account_num"), "left")
            .join(p, F.col("_client") == F.col("client_id"), "left")
            .drop("_card_account", "_client"))


def listed_passports(blacklist: DataFrame, day: dt.date) -> DataFrame:
    """Passports blacklisted by ``day``: the fact's entries loaded and dated on or before it."""
    return (blacklist.where((F.col("entry_dt") <= F.lit(day)) & (F.col("load_dt") <= F.lit(day))
                            & F.col("passport_num").isNotNull())
            .groupBy("passport_num").agg(F.min("entry_dt").alias("first_listed")))


def with_listing(profiles: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``first_listed`` to each card profile by the client's passport (exact text)."""
    lp = listed.select(F.col("passport_num").alias("_listed_passport"), "first_listed")
    return (profiles.join(lp, F.col("passport_num") == F.col("_listed_passport"), "left")
            .drop("_listed_passport"))


def enrich(fact: DataFrame, profiles: DataFrame, busy_cards: list[str] | None = None) -> DataFrame:
    """Each fact row with its card profile; fact rows matching nothing are kept. Rows of ``busy_cards`` are spread."""
    return spread_join(fact, profiles, "card_num", busy_cards or [], "left")


def _day(day: dt.date | Column) -> Column:
    return day if isinstance(day, Column) else F.lit(day)


def passport_rule(day: dt.date | Column) -> Column:
    """True when the client's passport expired before ``day`` or was listed by it.

    ``day`` may be a column (each row judged as of its own day); ``first_listed``
    must then hold the first listing date, compared with that day.
    """
    expired = F.coalesce(F.col("passport_valid_to") < _day(day), F.lit(False))
    return expired | F.coalesce(F.col("first_listed") <= _day(day), F.lit(False))


def contract_rule() -> Column:
    """True when the operation is later than the contract end date at 00:00:00."""
    return F.coalesce(F.col("trans_date") > midnight(F.col("valid_to")), F.lit(False))


def rule_codes(day: dt.date | Column) -> Column:
    """Event types a row breaks, as an array: both rules give two report rows."""
    return F.array_compact(F.array(F.when(passport_rule(day), F.lit(PASSPORT_RULE)),
                                   F.when(contract_rule(), F.lit(CONTRACT_RULE))))


def report_rows(enriched: DataFrame, day: dt.date) -> DataFrame:
    """Report rows of one day: one per fact row and rule broken."""
    return (enriched.select(F.col("trans_date").alias("event_dt"),
                            F.col("passport_num").alias("passport"), "fio", "phone",
                            F.explode(rule_codes(day)).alias("event_type"))
            .withColumn("report_dt", F.lit(day)))


def checked_widths(df: DataFrame, widths: dict[str, int] = REPORT_WIDTHS) -> DataFrame:
    """Fail, naming the column, when a value is longer than its report width."""
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in widths:
            limit = widths[name]
            c = F.when(width(c) > F.lit(limit),
                       F.raise_error(F.concat(F.lit(f"{TOO_LONG} {name} (limit {limit}): "), c))
                       ).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)
