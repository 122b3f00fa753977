"""Fraud report history without replaying the job day by day.

Every dimension key, once inserted, stays; its versions tile the days from
its first snapshot onward. Joining card, account and client versions on
overlapping validity gives, per card, *profile segments*: day ranges over
which its account and client attributes are constant. Each fact row then
joins its card's segments once, and each (row, segment, rule) becomes the
range of report days on which the rule flags it:

* the contract rule does not depend on the day, so it holds over the whole
  segment (from the row's load date on);
* the passport rule holds from the day after the passport expiry or from the
  first listing date, whichever is earlier.

Ranges are expanded with ``sequence`` + ``explode``; the output size is the
report history itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import full_name, midnight
from nightledger.operators import fraud
from nightledger.operators.heavy_keys import spread_join
from nightledger.schemas import CONTRACT_RULE, PASSPORT_RULE

OPEN_END = dt.date(9999, 12, 31)


def _until(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(OPEN_END))


def profile_segments(card_versions: DataFrame, account_versions: DataFrame,
                     client_versions: DataFrame) -> DataFrame:
    """Per card: ``[seg_from, seg_until)`` day ranges with constant account and client attributes.

    Only ranges where the card's account is known appear (no rule can flag
    a card without an account); ranges before the account's client appears
    carry NULL client attributes.
    """
    cv = card_versions.select("card_num", F.col("account_num").alias("_acc"),
                              F.col("valid_from").alias("cf"), _until("valid_until").alias("cu"))
    av = account_versions.select("account_num", "valid_to", F.col("client").alias("_client"),
                                 F.col("valid_from").alias("af"), _until("valid_until").alias("au"))
    ca = (cv.join(av, (F.col("_acc") == F.col("account_num")) & (F.col("cf") < F.col("au"))
                  & (F.col("af") < F.col("cu")))
          .select("card_num", "valid_to", "_client", F.greatest("cf", "af").alias("s"),
                  F.least("cu", "au").alias("e")))
    pv = client_versions.select(
        F.col("client_id").alias("_cid"), "passport_num", "passport_valid_to",
        full_name(F.col("last_name"), F.col("first_name"), F.col("patronymic")).alias("fio"), "phone",
        F.col("valid_from").alias("pf"), _until("valid_until").alias("pu"))
    with_client = (ca.join(pv, (F.col("_client") == F.col("_cid")) & (F.col("s") < F.col("pu"))
                           & (F.col("pf") < F.col("e")))
                   .select("card_num", "valid_to", "passport_num", "passport_valid_to", "fio", "phone",
                           F.greatest("s", "pf").alias("seg_from"), F.least("e", "pu").alias("seg_until")))
    first_seen = client_versions.groupBy(F.col("client_id").alias("_cid")).agg(F.min("valid_from").alias("_first"))
    before_client = (ca.join(first_seen, F.col("_client") == F.col("_cid"), "left")
                     .select("card_num", "valid_to", F.col("s").alias("seg_from"),
                             F.least("e", F.coalesce("_first", F.lit(OPEN_END))).alias("seg_until"))
                     .where(F.col("seg_from") < F.col("seg_until")))
    nulls = [F.lit(None).cast(t).alias(n) for n, t in
             [("passport_num", "string"), ("passport_valid_to", "date"), ("fio", "string"), ("phone", "string")]]
    return with_client.unionByName(before_client.select("card_num", "valid_to", *nulls, "seg_from", "seg_until"))


def rule_spans(fact: DataFrame, segments: DataFrame, first_listed: DataFrame,
               first_day: dt.date, last_day: dt.date, busy_cards: list[str] | None = None) -> DataFrame:
    """The report days, ``d0`` to ``d1``, on which each fact row breaks a rule; one row per unbroken span.

    ``fact`` carries ``load_dt``; ``first_listed`` maps a passport to the first
    day it counts as blacklisted. Rows of ``busy_cards`` are spread over tasks.
    """
    lp = first_listed.select(F.col("passport_num").alias("_lp"), "first_listed")
    seg = segments.join(lp, F.col("passport_num") == F.col("_lp"), "left").drop("_lp")
    rows = spread_join(fact.select("trans_id", "trans_date", "card_num", "load_dt"), seg, "card_num", busy_cards or [])
    lo = F.greatest(F.col("seg_from"), F.col("load_dt"), F.lit(first_day))
    hi = F.least(F.date_sub(F.col("seg_until"), 1), F.lit(last_day))
    expiry_start = F.date_add(F.col("passport_valid_to"), 1)
    passport_from = F.least(F.coalesce(expiry_start, F.col("first_listed")),
                            F.coalesce(F.col("first_listed"), expiry_start))
    contract = F.coalesce(F.col("trans_date") > midnight(F.col("valid_to")), F.lit(False))
    spans = F.array_compact(F.array(
        F.when(contract & (lo <= hi), F.struct(F.lit(CONTRACT_RULE).alias("event_type"), lo.alias("d0"),
                                               hi.alias("d1"))),
        F.when(passport_from.isNotNull() & (F.greatest(lo, passport_from) <= hi),
               F.struct(F.lit(PASSPORT_RULE).alias("event_type"), F.greatest(lo, passport_from).alias("d0"),
                        hi.alias("d1")))))
    per_rule = rows.select("trans_id", "trans_date", "passport_num", "fio", "phone", F.explode(spans).alias("_span"))
    return per_rule.select("*", "_span.*").drop("_span")


def report_history(fact: DataFrame, segments: DataFrame, first_listed: DataFrame,
                   first_day: dt.date, last_day: dt.date, busy_cards: list[str] | None = None) -> DataFrame:
    """Report rows of every day from ``first_day`` to ``last_day``; the inputs are those of ``rule_spans``."""
    return rule_spans(fact, segments, first_listed, first_day, last_day, busy_cards).select(
        F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone", "event_type",
        F.explode(F.sequence("d0", "d1")).alias("report_dt"))


def findings(fact: DataFrame, segments: DataFrame, first_listed: DataFrame, first_day: dt.date, last_day: dt.date,
             busy_cards: list[str] | None = None) -> DataFrame:
    """Findings as unbroken spans of report days, with what began and ended them; the inputs are those of ``rule_spans``.

    A fact row is judged once per profile segment of its card, however many days that holds. Columns: trans_id,
    event_dt, event_type, passport, fio, phone, d0 and d1 (first and last day), cause (why the finding is new on
    ``d0``: ``transaction``, ``master_data``, ``listing`` or ``expiry``; NULL if it stood the same the day before) and
    lost (whether it is gone, or different, on the day after ``d1``). Neighbouring segments tell both, so no row meets
    its other spans.
    """
    lp = first_listed.select(F.col("passport_num").alias("_lp"), "first_listed")
    values = ["passport_num", "passport_valid_to", "valid_to", "fio", "phone", "first_listed"]
    by_card = Window.partitionBy("card_num").orderBy("seg_from")
    seg = segments.join(lp, F.col("passport_num") == F.col("_lp"), "left").select("card_num", "seg_from", "seg_until", F.struct(*values).alias("_now"))
    seg = seg.select("*", F.when(F.lag("seg_until").over(by_card) == F.col("seg_from"), F.lag("_now").over(by_card)).alias("_before"),
                     F.when(F.lead("seg_from").over(by_card) == F.col("seg_until"), F.lead("_now").over(by_card)).alias("_after"))
    rows = spread_join(fact.select("trans_id", "trans_date", "card_num", "load_dt"), seg, "card_num", busy_cards or [])
    start = F.greatest("seg_from", "load_dt", F.lit(first_day))
    end = F.least(F.date_sub("seg_until", 1), F.lit(last_day))

    def breaks(rule: str, state: str, day: Column) -> Column:
        """Whether the row breaks a rule on a day, with the profile in ``state``."""
        value = F.col(state)
        if rule == CONTRACT_RULE:
            return F.coalesce(F.col("trans_date") > midnight(value["valid_to"]), F.lit(False))
        return F.coalesce(value["passport_valid_to"] < day, F.lit(False)) | F.coalesce(value["first_listed"] <= day, F.lit(False))

    def same(state: str, names: tuple[str, ...]) -> Column:
        return reduce(lambda a, b: a & b, [F.col("_now")[n].eqNullSafe(F.col(state)[n]) for n in names])

    def span(rule: str) -> Column:
        begin = start
        if rule == PASSPORT_RULE:
            # ``least`` and ``greatest`` skip NULLs
            begin = F.greatest(start, F.least(F.date_add(F.col("_now")["passport_valid_to"], 1), F.col("_now")["first_listed"]))
        matched = ("valid_to",) if rule == CONTRACT_RULE else ("passport_num", "passport_valid_to")
        turned = (begin == F.col("seg_from")) & (begin > F.col("load_dt")) & (begin > F.lit(first_day))
        stood = turned & breaks(rule, "_before", F.date_sub(begin, 1))
        shown = ("passport_num", "fio", "phone")
        cause = (F.when(stood & same("_before", shown), F.lit(None)).when(F.col("load_dt") == begin, F.lit("transaction"))
                 .when(stood | (turned & ~same("_before", matched)), F.lit("master_data"))
                 .when((F.col("_now")["first_listed"] == begin) if rule == PASSPORT_RULE else F.lit(False), F.lit("listing"))
                 .otherwise(F.lit("expiry")))
        lost = (end < F.lit(last_day)) & ~(breaks(rule, "_after", F.date_add(end, 1)) & same("_after", shown))
        return F.when((begin <= end) & breaks(rule, "_now", end), F.struct(
            F.lit(rule).alias("event_type"), begin.alias("d0"), end.alias("d1"), cause.alias("cause"), lost.alias("lost")))

    found = rows.select("trans_id", F.col("trans_date").alias("event_dt"), F.col("_now")["passport_num"].alias("passport"), F.col("_now")["fio"].alias("fio"),
                        F.col("_now")["phone"].alias("phone"), F.explode(F.array_compact(F.array(span(CONTRACT_RULE), span(PASSPORT_RULE)))).alias("_span"))
    return found.select("trans_id", "event_dt", "_span.event_type", "passport", "fio", "phone", "_span.d0", "_span.d1", "_span.cause", "_span.lost")


def judge_as_of_load(rows: DataFrame, segments: DataFrame, first_listed: DataFrame) -> DataFrame:
    """Each row (with ``load_dt``) with the rule codes it breaks as of its own load date.

    An as-of join: the row meets its card's profile segment holding on that
    day; rows whose card has no account that day break no rule.
    """
    lp = first_listed.select(F.col("passport_num").alias("_lp"), "first_listed")
    seg = segments.join(lp, F.col("passport_num") == F.col("_lp"), "left").drop("_lp")
    seg = seg.withColumnRenamed("card_num", "_seg_card")
    joined = rows.join(seg, (F.col("card_num") == F.col("_seg_card")) & (F.col("seg_from") <= F.col("load_dt"))
                       & (F.col("load_dt") < F.col("seg_until")))
    return joined.withColumn("_codes", fraud.rule_codes(F.col("load_dt")))


def multiset_difference(report: DataFrame, day: dt.date, previous: dt.date) -> DataFrame:
    """Rows of ``day`` not already in ``previous``: k copies minus j copies, never negative."""
    keys = ["event_dt", "passport", "fio", "phone", "event_type"]
    counts = report.where(F.col("report_dt").isin(day, previous)).groupBy(*keys).agg(
        F.count_if(F.col("report_dt") == F.lit(day)).alias("_k"),
        F.count_if(F.col("report_dt") == F.lit(previous)).alias("_j"))
    extra = counts.where(F.col("_k") > F.col("_j"))
    return extra.select(*keys, F.explode(F.array_repeat(F.lit(1), (F.col("_k") - F.col("_j")).cast("int"))).alias("_c")
                        ).select(*keys, F.lit(day).alias("report_dt"))
