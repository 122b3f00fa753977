"""Null-safe comparisons used by the dimension upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column) -> Column:
    """True when two values differ; NULL against a value differs, NULL against NULL does not."""
    return ~left.eqNullSafe(right)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any pair differs null-safely."""
    return reduce(lambda a, b: a | b, [differs(a, b) for a, b in pairs], F.lit(False))
