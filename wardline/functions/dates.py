"""Time-zone-independent date arithmetic.

Spark computes timestamp differences in the session time zone, where a daylight saving transition
makes a day 23 or 25 hours long. These expressions avoid that by using calendar dates only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    floor,
    last_day,
    lit,
    make_date,
    when,
)

DAYS_PER_YEAR = 365.25


def start_of_day(date: Column) -> Column:
    """Truncate a date or timestamp to midnight, as a `timestamp_ntz`."""
    return date.cast("date").cast("timestamp_ntz")


def calendar_days_between(start_ts: Column, end_date: Column) -> Column:
    """Count calendar days from `start_ts` to `end_date`, ignoring the time of day."""
    return datediff(end_date, start_ts.cast("date"))


def full_days_between(start_ts: Column, end_date: Column) -> Column:
    """Count full 24-hour days from `start_ts` to the start of `end_date`, truncated toward zero."""
    days = calendar_days_between(start_ts, end_date)
    return when((days > 0) & (start_ts > start_of_day(start_ts)), days - 1).otherwise(
        days
    )


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age at `as_of` in completed 365.25-day years, so 365 days is still age 0."""
    return floor(-full_days_between(as_of, birth_date) / DAYS_PER_YEAR).cast("int")


def parse_yyyymmdd(value: Column) -> Column:
    """Parse an eight-digit yyyymmdd number as a date, returning null if it is invalid."""
    year = floor(value / 10_000)
    month = floor(value / 100) % 100
    day = value % 100
    month_start = make_date(year.cast("int"), month.cast("int"), lit(1))
    parsed_date = when(
        day.between(1, F.day(last_day(month_start))),
        date_add(month_start, day.cast("int") - 1),
    )
    return when(year.between(1000, 9999) & month.between(1, 12), parsed_date)
