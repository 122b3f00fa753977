"""Default parameters of the queries: the days of the sample month of feeds."""

import datetime as dt

# First report day of the feeds.
FIRST_DAY = dt.date(2025, 5, 1)
# Day used by the single-day staging and id checks.
STAGE_DAY = dt.date(2025, 5, 15)
# Latest complete report day (its three feeds all arrived).
REPORT_DAY = dt.date(2025, 5, 29)
# Latest file day: loads through it take every file.
LOAD_DAY = dt.date(2025, 5, 30)
