"""Date and timestamp column expressions."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    greatest,
    lit,
    month,
    sequence,
    weekday,
    when,
    year,
)


def parse_day(text: Column) -> Column:
    """Parse ``Y``, ``Y-M`` or ``Y-M-D`` as a date, or return null, regardless of ANSI mode.

    Ignores surrounding whitespace and anything after a space or ``T`` that follows the day.
    """
    return text.try_cast("date")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing month differences."""
    return year(day) * 12 + month(day) - 1


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return an inclusive array of dates, or null if ``end_date`` is before ``start_date``."""
    return when(start_date <= end_date, sequence(start_date, end_date))


def first_expected_day(start_date: date) -> Column:
    """Return the date a city should start reporting: the later of ``start_date`` and ``opened_on``."""
    return greatest("opened_on", lit(start_date))


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal that is unaffected by time zone settings."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")
