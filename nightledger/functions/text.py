"""Text column expressions: blanks, widths, names and phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """An empty or all-blank field counts as NULL; other text is kept as given."""
    return F.when(F.rtrim(c) == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def width(c: Column) -> Column:
    """Characters (Unicode code points) after removing trailing blanks."""
    return F.length(F.rtrim(c))


def too_wide(c: Column, limit: int) -> Column:
    """True when the value is longer than ``limit``; NULL never violates."""
    return F.coalesce(width(c) > F.lit(limit), F.lit(False))


def full_name(last: Column, first: Column, patronymic: Column) -> Column:
    """Last, first and patronymic joined by single blanks; NULL if any part is NULL."""
    return F.concat(last, F.lit(" "), first, F.lit(" "), patronymic)


def phone_digits(phone: Column) -> Column:
    """Digits of a phone with a leading 8 turned into 7; NULL when no digit is left.

    Both formats in the feeds (``+7...`` and ``8 (0xx) ...``) normalise to
    the same key.
    """
    digits = F.regexp_replace(phone, "[^0-9]", "")
    fixed = F.when(digits.startswith("8"), F.concat(F.lit("7"), F.substring(digits, 2, 1 << 20)))
    fixed = fixed.otherwise(digits)
    return F.when(digits == F.lit(""), F.lit(None).cast("string")).otherwise(fixed)
