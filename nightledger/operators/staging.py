"""Staging: bind raw feed rows to warehouse columns, validate them and set bad rows aside.

Every check is a column expression, so validation runs inside whole-stage
code generation in the same pass as the scan. Rows are never dropped
silently: each operator has a matching quarantine view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions import amount, blank_to_null, operation_time, too_wide, width
from nightledger.schemas import PASSPORT_WIDTH, RAW_TRANSACTION_COLUMNS, TERMINAL_WIDTHS, TRANSACTION_WIDTHS
from nightledger.sources.feeds import feed_date

# ---------------------------------------------------------------- transactions

# Order of the transaction checks; the first failing one names the line's fault.
TRANSACTION_CHECK_ORDER = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal"]


def check_transaction_lines(raw: DataFrame) -> DataFrame:
    """Validate raw transaction lines.

    ``raw`` has the seven text fields and ``file_name``. The result keeps the
    raw fields and adds ``file_dt`` (date named by the file), the parsed
    ``op_time`` and ``op_amt``, and ``failed_column``: NULL for a valid line,
    else the raw column of the first failing check.
    """
    tid = blank_to_null(F.col("trans_id"))
    tdate = blank_to_null(F.col("trans_date"))
    tamt = blank_to_null(F.col("amt"))
    op_time, op_amt = F.col("op_time"), F.col("op_amt")
    # parsed in a step of their own, so that the checks reuse the values
    parsed = raw.select("file_name", *RAW_TRANSACTION_COLUMNS, operation_time(tdate).alias("op_time"), amount(tamt).alias("op_amt"))
    failed = (F.when(tid.isNull(), F.lit("trans_id"))
              .when(too_wide(tid, TRANSACTION_WIDTHS["trans_id"]), F.lit("trans_id"))
              .when(tdate.isNotNull() & op_time.isNull(), F.lit("trans_date"))
              .when(tamt.isNotNull() & op_amt.isNull(), F.lit("amt")))
    for name in ("card_num", "oper_type", "oper_result", "terminal"):
        failed = failed.when(too_wide(F.col(name), TRANSACTION_WIDTHS[name]), F.lit(name))
    return parsed.select(
        F.col("file_name"),
        feed_date(F.col("file_name"), "transactions").alias("file_dt"),
        *[F.col(c) for c in RAW_TRANSACTION_COLUMNS],
        op_time,
        op_amt,
        failed.alias("failed_column"),
    )


def valid_transaction_lines(checked: DataFrame) -> DataFrame:
    """Typed rows of the valid lines: text as given, blanks as NULL, card numbers right-trimmed.

    Valid rows are kept by exploding a one-element array, or NULL, rather
    than by a filter: a filter would be pushed below the parsing projection
    and parse every field twice. The array is built without a lambda, which
    would leave generated code.
    """
    row = F.struct(
        blank_to_null(F.col("trans_id")).alias("trans_id"),
        F.col("op_time").alias("trans_date"),
        F.col("op_amt").alias("amt"),
        F.rtrim(blank_to_null(F.col("card_num"))).alias("card_num"),
        blank_to_null(F.col("oper_type")).alias("oper_type"),
        blank_to_null(F.col("oper_result")).alias("oper_result"),
        blank_to_null(F.col("terminal")).alias("terminal"),
        F.col("file_name"),
        F.col("file_dt"),
    )
    return checked.select(F.inline(F.when(F.col("failed_column").isNull(), F.array(row))))


def quarantined_transaction_lines(checked: DataFrame) -> DataFrame:
    """Invalid lines: file, raw id, the failing column and its raw text."""
    raw_value = reduce(lambda acc, c: acc.when(F.col("failed_column") == c, F.col(c)),
                       TRANSACTION_CHECK_ORDER[1:],
                       F.when(F.col("failed_column") == "trans_id", F.col("trans_id")))
    return checked.where(F.col("failed_column").isNotNull()).select(
        "file_name", "trans_id", "failed_column", raw_value.alias("raw_value"), "file_dt")


# ------------------------------------------------------------------- blacklist

def fitted(c: Column, limit: int) -> Column:
    """Text fitted to a width: blanks beyond it are cut, anything else is kept for rejection."""
    return F.when((F.length(c) > limit) & (width(c) <= limit), F.substring(c, 1, limit)).otherwise(c)


def check_blacklist_rows(raw: DataFrame) -> DataFrame:
    """Bind workbook rows (entry date, passport) and flag passports too long for the fact."""
    passport = blank_to_null(F.col("passport_num"))
    conformed = fitted(passport, PASSPORT_WIDTH)
    return raw.select(
        F.col("file_name"),
        feed_date(F.col("file_name"), "blacklist").alias("sheet_dt"),
        F.col("entry_dt"),
        conformed.alias("passport_num"),
        F.when(F.length(conformed) > PASSPORT_WIDTH, F.lit("passport_num")).alias("failed_column"),
    )


def staged_blacklist_rows(checked: DataFrame) -> DataFrame:
    """Kept workbook rows, repeats and NULLs included."""
    return checked.where(F.col("failed_column").isNull()).select("sheet_dt", "entry_dt", "passport_num")


def quarantined_blacklist_rows(checked: DataFrame) -> DataFrame:
    """Workbook rows whose passport is too long for the fact, with the reason."""
    return checked.where(F.col("failed_column").isNotNull()).select(
        "sheet_dt", "entry_dt", "passport_num", F.concat(F.lit("too_long:"), "failed_column").alias("reason"))


# ------------------------------------------------------------------- terminals

TERMINAL_COLUMNS = list(TERMINAL_WIDTHS)


def unique_key_rows(rows: DataFrame, group_cols: list[str], key: str) -> DataFrame:
    """One aggregate per ``group_cols`` and ``key``: whether the key holds one distinct row, and that row.

    Returns the grouping columns, ``_n`` (1 when every row of the key is the
    same, else 2) and ``_row`` (the smallest row). The smallest and largest
    rows differ exactly when two distinct rows share the key; both aggregate
    partially before the shuffle, so a hot key costs one row per map task.
    """
    row = F.struct(*[F.col(c) for c in rows.columns])
    grouped = rows.groupBy(*group_cols, key).agg(F.min(row).alias("_row"), F.max(row).alias("_max"))
    return grouped.select(*group_cols, key, F.when(F.col("_row").eqNullSafe(F.col("_max")), F.lit(1))
                          .otherwise(F.lit(2)).alias("_n"), "_row")


def judged_rows(rows: DataFrame, group_cols: list[str], key: str, null_reason: str, fault: Column) -> DataFrame:
    """Each distinct row once, with ``n_rows`` (how often it occurs) and ``reason`` (NULL for a row to stage).

    A row is rejected for a null key, for sharing its key with a different row of the same group, or for its ``fault``,
    in this order. Repeats are folded before anything moves, and only keys in conflict are looked up again.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_rows"))
    shared = (counted.where(F.col(key).isNotNull()).groupBy(*group_cols, key).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).withColumn("_conflict", F.lit(True)).drop("_n"))
    reason = (F.when(F.col(key).isNull(), F.lit(null_reason)).when(F.col("_conflict"), F.lit("conflict")).otherwise(fault))
    return counted.join(shared, [*group_cols, key], "left").select(*rows.columns, "n_rows", reason.alias("reason"))


def _terminal_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        feed_date(F.col("file_name"), "terminals").alias("sheet_dt"),
        *[fitted(blank_to_null(F.col(c)), limit).alias(c) for c, limit in TERMINAL_WIDTHS.items()])


def _width_fault(columns: dict[str, int]) -> Column:
    fault = F.lit(None).cast("string")
    for name, limit in reversed(list(columns.items())):
        fault = F.when(too_wide(F.col(name), limit), F.lit(f"too_long:{name}")).otherwise(fault)
    return fault


def staged_terminal_rows(raw: DataFrame) -> DataFrame:
    """One row per terminal and sheet date, for terminals staged without fault."""
    rows = _terminal_rows(raw)
    grouped = unique_key_rows(rows, ["sheet_dt"], "terminal_id")
    return (grouped.where((F.col("_n") == 1) & F.col("terminal_id").isNotNull())
            .select("_row.*")
            .where(_width_fault(TERMINAL_WIDTHS).isNull()))


def judged_terminal_rows(raw: DataFrame) -> DataFrame:
    """Distinct sheet rows with the reason for rejecting them: null_id, conflict or too_long:<column>."""
    return judged_rows(_terminal_rows(raw), ["sheet_dt"], "terminal_id", "null_id", _width_fault(TERMINAL_WIDTHS))


def quarantined_terminal_rows(raw: DataFrame) -> DataFrame:
    """Rejected sheet rows, each with its reason and how often it occurs."""
    return judged_terminal_rows(raw).where(F.col("reason").isNotNull())


# -------------------------------------------------------------------- extracts

# Per source extract: its key and the renames into warehouse columns.
EXTRACTS = {
    "clients": {"key": "client_id", "rename": {}},
    "accounts": {"key": "account_num", "rename": {"account": "account_num"}},
    "cards": {"key": "card_num", "rename": {"account": "account_num"}},
}


def conform_extract(raw: DataFrame, table: str) -> DataFrame:
    """Rename an extract to warehouse columns; card numbers lose trailing blanks, other keys are kept as given."""
    spec = EXTRACTS[table]
    cols = []
    for name in raw.columns:
        target = spec["rename"].get(name, name)
        c = F.col(name)
        if target == "card_num":
            c = F.rtrim(c)
        cols.append(c.alias(target))
    return raw.select(*cols)


def staged_extract_rows(conformed: DataFrame, table: str) -> DataFrame:
    """Rows of each extract whose key is non-null and held by one distinct row."""
    key = EXTRACTS[table]["key"]
    grouped = unique_key_rows(conformed, ["extract_dt"], key)
    return grouped.where((F.col("_n") == 1) & F.col(key).isNotNull()).select("_row.*")


def judged_extract_rows(conformed: DataFrame, table: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Distinct extract rows with the reason for rejecting them: null_key, conflict or, given ``limits`` for the raw
    columns, too_long:<column>."""
    spec = EXTRACTS[table]
    widths = {spec["rename"].get(name, name): limit for name, limit in (limits or {}).items()}
    return judged_rows(conformed, ["extract_dt"], spec["key"], "null_key", _width_fault(widths))


def quarantined_extract_rows(conformed: DataFrame, table: str) -> DataFrame:
    """Rejected extract rows, each with its reason and how often it occurs."""
    return judged_extract_rows(conformed, table).where(F.col("reason").isNotNull())


def extract_key_problems(conformed: DataFrame, table: str) -> DataFrame:
    """Null keys and keys shared by two or more distinct rows of one extract."""
    key = EXTRACTS[table]["key"]
    row = F.struct(*[F.col(c) for c in conformed.columns])
    stats = conformed.groupBy("extract_dt", key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("_versions"))
    problem = F.when(F.col(key).isNull(), F.lit("null")).when(F.col("_versions") > 1, F.lit("conflict"))
    return (stats.select(F.lit(table).alias("table"), "extract_dt", F.col(key).alias("key_value"),
                         problem.alias("problem"), "n_rows")
            .where(F.col("problem").isNotNull()))


def extract_in_force(conformed: DataFrame, day) -> DataFrame:
    """The rows of the latest extract dated on or before ``day``."""
    latest = (conformed.where(F.col("extract_dt") <= F.lit(day))
              .agg(F.max("extract_dt").alias("_in_force")))
    return conformed.join(F.broadcast(latest), F.col("extract_dt") == F.col("_in_force")).drop("_in_force")


# ---------------------------------------------------------------------- widths

def width_violations(raw: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Columns of one table holding values over their width: one scan, one global aggregate."""
    aggs = []
    for name, limit in limits.items():
        over = too_wide(F.col(name), limit)
        aggs += [F.count_if(over).alias(f"n__{name}"), F.max(F.when(over, width(F.col(name)))).alias(f"w__{name}")]
    totals = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(limit).alias("max_width"),
                              F.col(f"n__{name}").alias("n_values"), F.col(f"w__{name}").alias("longest"))
                     for name, limit in limits.items()])
    return (totals.select(F.inline(rows))
            .where(F.col("n_values") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("max_width").cast("int").alias("max_width"), "n_values",
                    F.col("longest").cast("int").alias("longest")))
