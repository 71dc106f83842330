"""Calendar expressions shared by the jobs.

Invoice times are wall-clock values without a zone (`timestamp_ntz`), so every
expression here stays zone-free and gives the same answer in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (a Python datetime would pick up the session zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def month_index(d: Column) -> Column:
    """Months since year 0: year * 12 + month, so consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d)


def month_diff(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from `start` to `end` (31 Jan to 1 Feb is 1)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def date_key(d: Column) -> Column:
    """yyyyMMdd as an int, built arithmetically rather than by formatting."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(d, "yyyy-MM")


def is_partial_last_month(d: Column, latest: dt.datetime | dt.date) -> Column:
    """True for days in the month of `latest` when `latest` falls before that month's last day."""
    latest_date = latest.date() if isinstance(latest, dt.datetime) else latest
    next_month = (latest_date.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    month_end = next_month - dt.timedelta(days=1)
    if latest_date >= month_end:
        return F.lit(False)
    month_start = latest_date.replace(day=1)
    day = F.to_date(d)
    return (day >= date_literal(month_start)) & (day <= date_literal(month_end))
