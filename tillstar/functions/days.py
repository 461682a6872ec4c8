"""Business calendar helpers. Dates outside the calendar range come from reset or faulty clocks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc, weekday, when

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2028, 1, 1)


def in_calendar(day: Column) -> Column:
    return (day >= CALENDAR_START) & (day < CALENDAR_END)


def calendar_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp, or null if it is outside the calendar range."""
    day = to_date(time)
    return when(in_calendar(day), day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5
