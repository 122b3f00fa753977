"""Warehouse load queries: facts, SCD1 dimensions and their change logs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.operators import dimensions as dims
from nightledger.operators import facts, staging
from nightledger.plans.defaults import FIRST_DAY, LOAD_DAY, REPORT_DAY, STAGE_DAY
from nightledger.plans.replay import DIMENSIONS, WarehouseReplay
from nightledger.session import new_work_dir, written_table
from nightledger.sources.feeds import feed_name


def load_fact_transactions(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """The transaction fact after loading every file up to ``day``, with each row's load date."""
    return WarehouseReplay(spark, source_dir).fact_transactions(day)


def load_fact_blacklist(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The blacklist fact after every workbook up to ``day``: entries dated on their workbook's date."""
    return WarehouseReplay(spark, source_dir).fact_blacklist(day)


def _dimension(name: str):
    def query(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
        return WarehouseReplay(spark, source_dir).dimension(name, day).select(*DIMENSIONS[name].columns)
    return query


def upsert_dim_terminals(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Terminal dimension after the daily sheets up to ``day`` (audit dates stamped with the sheet date)."""
    return _dimension("terminals")(spark, source_dir, day)


def upsert_dim_cards(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Card dimension after the card extracts up to ``day`` (update_dt is the load time)."""
    return _dimension("cards")(spark, source_dir, day)


def upsert_dim_accounts(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Account dimension after the account extracts up to ``day``."""
    return _dimension("accounts")(spark, source_dir, day)


def upsert_dim_clients(spark: SparkSession, source_dir: str, day: dt.date = LOAD_DAY) -> DataFrame:
    """Client dimension after the client extracts up to ``day``."""
    return _dimension("clients")(spark, source_dir, day)


def dimension_change_set(spark: SparkSession, source_dir: str, extract_dt: dt.date = REPORT_DAY) -> DataFrame:
    """Each client key of one extract against the dimension built from the earlier extracts."""
    wh = WarehouseReplay(spark, source_dir)
    snaps = wh.staged_snapshots("clients")
    earlier = dims.replay(dims.CLIENTS, snaps.where(F.col("version_dt") < F.lit(extract_dt)))
    current = snaps.where(F.col("version_dt") == F.lit(extract_dt))
    return dims.change_set(dims.CLIENTS, earlier, current)


def unseen_transaction_ids(spark: SparkSession, source_dir: str, day: dt.date = STAGE_DAY) -> DataFrame:
    """Valid lines of ``day``'s file whose ids no earlier file loaded."""
    wh = WarehouseReplay(spark, source_dir)
    batch = wh.valid_lines.where(F.col("file_name") == feed_name("transactions", day))
    before = wh.fact_transactions(day - dt.timedelta(days=1))
    return facts.unseen_lines(batch, before).select("trans_id", "trans_date", "card_num", "amt")


def terminal_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute changes of each terminal between consecutive sheets listing it."""
    wh = WarehouseReplay(spark, source_dir)
    changes = dims.attribute_changes(dims.TERMINALS, wh.staged_snapshots("terminals"), "version_dt")
    return changes.select("terminal_id", F.col("version_dt").alias("change_dt"),
                          "column_name", "old_value", "new_value")


def client_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of tracked personal data between consecutive extracts holding a client."""
    wh = WarehouseReplay(spark, source_dir)
    changes = dims.attribute_changes(dims.CLIENTS, wh.staged_snapshots("clients"), "version_dt")
    return changes.select("client_id", F.col("version_dt").alias("extract_dt"),
                          "column_name", "old_value", "new_value")


def backdated_blacklist_entries(spark: SparkSession, source_dir: str,
                                first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Blacklist entries no workbook lists on their own date, so the daily load never takes them.

    ``first_day`` is the date of the first workbook; older entries can never load.
    """
    wh = WarehouseReplay(spark, source_dir)
    staged = wh.staged_blacklist.where(F.col("sheet_dt").isNotNull())
    entries = staged.groupBy("passport_num", "entry_dt").agg(
        F.min("sheet_dt").alias("first_seen"),
        F.bool_or(F.col("sheet_dt") == F.col("entry_dt")).alias("_on_date"))
    missed = entries.where(~F.coalesce(F.col("_on_date"), F.lit(False)))
    reason = (F.when(F.col("entry_dt").isNull(), F.lit("no_date"))
              .when(F.col("entry_dt") < F.lit(first_day), F.lit("before_first_workbook"))
              .otherwise(F.lit("listed_late")))
    return missed.select("passport_num", "entry_dt", "first_seen", reason.alias("reason"))


def build_dimension_history(spark: SparkSession, source_dir: str, history_dir: str | None = None) -> DataFrame:
    """Every version of each client, account and card; keys that vanish from a full extract are closed.

    Writes one table per dimension below ``history_dir`` (a new folder under the shared folder by default) and
    returns all of them.
    """
    wh, target = WarehouseReplay(spark, source_dir), history_dir or new_work_dir(spark, "dimension-history")
    found = []
    for name in ("clients", "accounts", "cards"):
        extracts = wh.conformed_extract(name)
        # one row per extract ever taken
        in_order = Window.partitionBy(F.lit(0)).orderBy("extract_dt")
        dates = extracts.select("extract_dt").distinct().select(
            "extract_dt", F.row_number().over(in_order).alias("_at"), F.lead("extract_dt").over(in_order).alias("_next"))
        spans = dims.presence_spans(DIMENSIONS[name], staging.judged_extract_rows(extracts, name), dates)
        found.append(written_table(spans.select(F.lit(name).alias("table"), "*"), f"{target}/{name}"))
    return reduce(DataFrame.unionAll, found)
