"""Column expressions shared by the operators; all are Spark built-ins."""

from nightledger.functions.amounts import AMOUNT_TYPE, amount, decimal_point
from nightledger.functions.compare import any_differs, differs
from nightledger.functions.temporal import (midnight, operation_time, report_token_date,
                                            run_time, run_time_of, token_of)
from nightledger.functions.text import (blank_to_null, full_name, phone_digits, too_wide,
                                        width)

__all__ = [
    "AMOUNT_TYPE", "amount", "decimal_point", "any_differs", "differs", "midnight",
    "operation_time", "report_token_date", "run_time", "run_time_of", "token_of",
    "blank_to_null", "full_name", "phone_digits", "too_wide", "width",
]
