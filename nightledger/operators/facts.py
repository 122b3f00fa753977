"""Append-only facts: transactions (first file of an id wins) and blacklist entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.schemas import FACT_TRANSACTIONS

FACT_COLUMNS = FACT_TRANSACTIONS.fieldNames()


def first_file_lines(valid: DataFrame) -> DataFrame:
    """Valid lines from the earliest file holding each trans_id, repeats included.

    Loading files one by one in date order and skipping ids already loaded
    keeps exactly these lines. One window per id settles all files in a single
    pass, so every line is read, parsed and moved once. An id has few lines,
    and a window that outgrows its memory spills.
    """
    lines = valid.where(F.col("trans_id").isNotNull() & F.col("file_dt").isNotNull())
    # in order of the files the first date is known at once, without looking ahead in the id's lines
    by_file = Window.partitionBy("trans_id").orderBy("file_dt")
    return (lines.withColumn("_first_dt", F.first("file_dt").over(by_file))
            .where(F.col("file_dt") == F.col("_first_dt")).drop("_first_dt"))


def transaction_fact(valid: DataFrame, through: dt.date | None = None) -> DataFrame:
    """The transaction fact after loading every file dated up to ``through`` (all files when None)."""
    lines = valid if through is None else valid.where(F.col("file_dt") <= F.lit(through))
    return first_file_lines(lines).select(*FACT_COLUMNS, F.col("file_dt").alias("load_dt"))


def unseen_lines(batch: DataFrame, fact: DataFrame, null_aware: bool = False) -> DataFrame:
    """Lines of a batch whose trans_id the fact has not loaded.

    By default a plain anti join. With ``null_aware`` the result follows SQL
    ``NOT IN``: a NULL id on either side makes the comparison unknown, so NULL
    batch ids never pass and a NULL id in the fact lets nothing pass. The
    loads validate ids first, so both forms agree there.
    """
    ids = fact.select("trans_id")
    if not null_aware:
        return batch.join(ids, "trans_id", "left_anti")
    fact_has_null = ids.where(F.col("trans_id").isNull()).limit(1).select(F.lit(1).alias("_blocked"))
    return (batch.where(F.col("trans_id").isNotNull())
            .join(ids, "trans_id", "left_anti")
            .withColumn("_blocked", F.lit(1))
            .join(F.broadcast(fact_has_null), "_blocked", "left_anti")
            .drop("_blocked"))


def blacklist_fact(staged: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Blacklist entries dated exactly on their workbook's date, for workbooks up to ``through``."""
    rows = staged.where(F.col("entry_dt") == F.col("sheet_dt"))
    if through is not None:
        rows = rows.where(F.col("sheet_dt") <= F.lit(through))
    return rows.select("passport_num", "entry_dt", F.col("sheet_dt").alias("load_dt"))
