"""Daily feed file names: which feed a file is and which report date it names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.temporal import report_token_date, token_of

# The three daily feeds: file name prefix and extension; the date token sits between.
FEEDS = {
    "transactions": ("transactions_", ".txt"),
    "terminals": ("terminals_", ".xlsx"),
    "blacklist": ("passport_blacklist_", ".xlsx"),
}


def file_part(path: Column) -> Column:
    """The file name: the part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def feed_name(kind: str, day: dt.date) -> str:
    """File name of one feed for one report day."""
    prefix, ext = FEEDS[kind]
    return f"{prefix}{token_of(day)}{ext}"


def feed_date(name: Column, kind: str) -> Column:
    """Report date named by a file of the given feed; NULL for any other name.

    The token is taken by its place: every line carries its file's name, so extracting by pattern would cost more
    than reading the rest of the line.
    """
    prefix, ext = FEEDS[kind]
    named = (F.length(name) == len(prefix) + 8 + len(ext)) & name.startswith(prefix) & name.endswith(ext)
    return F.when(named, report_token_date(F.substring(name, len(prefix) + 1, 8)))
