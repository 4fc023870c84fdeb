"""Date expressions of the official price calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Issue days that encode the period of an official price list.
MONTHLY_ISSUE_DAY = 5
QUARTERLY_ISSUE_DAY = 15
YEARLY_ISSUE_DAY = 25


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def valid_until(issue_date: Column | str) -> Column:
    """Day 5 -> month end, day 15 -> quarter end, day 25 -> year end, else NULL."""
    d = F.col(issue_date) if isinstance(issue_date, str) else issue_date
    day = F.dayofmonth(d)
    return (F.when(day == MONTHLY_ISSUE_DAY, F.last_day(d))
            .when(day == QUARTERLY_ISSUE_DAY, F.last_day(F.add_months(F.trunc(d, "quarter"), 2)))
            .when(day == YEARLY_ISSUE_DAY, F.make_date(F.year(d), F.lit(12), F.lit(31))))
