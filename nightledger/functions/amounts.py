"""Amount parsing: decimal comma text to ``decimal(8,3)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(8,3)"
# After every ',' becomes '.': an optional '-', digits, optionally '.' and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def decimal_point(text: Column) -> Column:
    """Replace every decimal comma by a point."""
    return F.replace(text, F.lit(","), F.lit("."))


def amount(text: Column) -> Column:
    """The amount rounded half away from zero to 3 decimals.

    NULL when the text is malformed or the rounded value does not fit
    ``decimal(8,3)`` (absolute value above 99999.999).
    """
    normal = decimal_point(text)
    return F.when(normal.rlike(AMOUNT_PATTERN), normal.try_cast(AMOUNT_TYPE))
