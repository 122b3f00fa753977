"""Date and time column expressions for feed names and operation times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation time as the transaction files write it: four-digit year, other
# fields with one or two digits, '-' and ':' separators, one blank between.
OPERATION_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Clock time at which the nightly run loads a day (cards take it as update_dt).
RUN_CLOCK = dt.time(1, 17, 0)


def report_token_date(token: Column) -> Column:
    """A ``DDMMYYYY`` token as a date; NULL unless it is a real calendar date."""
    iso = F.concat(F.substring(token, 5, 4), F.lit("-"), F.substring(token, 3, 2), F.lit("-"), F.substring(token, 1, 2))
    return F.when(token.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def token_of(day: dt.date) -> str:
    """The ``DDMMYYYY`` token naming a report day in feed file names."""
    return day.strftime("%d%m%Y")


def operation_time(text: Column) -> Column:
    """Parse an operation time; NULL when blank, malformed or not a real time.

    One pattern match fixes the layout; Spark's string-to-timestamp cast then
    reads one- or two-digit fields in a single pass and rejects impossible
    dates and times (day 32, 29 February of a common year, second 60).
    """
    return F.when(text.rlike(OPERATION_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def midnight(day: Column) -> Column:
    """A date as a zone-free timestamp at 00:00:00."""
    return day.cast("timestamp_ntz")


def run_time(day: Column) -> Column:
    """The load time of the nightly run for a report day: the next day at 01:17."""
    return F.make_timestamp_ntz(
        F.year(F.date_add(day, 1)), F.month(F.date_add(day, 1)), F.dayofmonth(F.date_add(day, 1)),
        F.lit(RUN_CLOCK.hour), F.lit(RUN_CLOCK.minute), F.lit(RUN_CLOCK.second))


def run_time_of(day: dt.date) -> dt.datetime:
    """Python value of :func:`run_time` for one day."""
    return dt.datetime.combine(day + dt.timedelta(days=1), RUN_CLOCK)
