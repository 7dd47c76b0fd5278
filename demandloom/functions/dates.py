"""Date arithmetic, parsing and calendar features. Invalid input returns null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    dayofmonth,
    dayofyear,
    lit,
    make_date,
    regexp_replace,
    trim,
    trunc,
    weekday,
    when,
)

from demandloom.functions import ColumnOrName, as_column

MIN_YEAR = 1900
MAX_YEAR = 2100

# Upper bound on the length of a monthly series, regardless of sales volume. This makes it safe
# to process a whole series in one task and to broadcast a table with one row per month.
MAX_MONTHS = 12 * (MAX_YEAR - MIN_YEAR + 1)


def is_valid_year(year: ColumnOrName) -> Column:
    """Check whether the year is between ``MIN_YEAR`` and ``MAX_YEAR``, inclusive."""
    return as_column(year).between(MIN_YEAR, MAX_YEAR)


def is_valid_month(month: ColumnOrName) -> Column:
    """Check whether the month is between 1 and 12, inclusive."""
    return as_column(month).between(1, 12)


def month_from_parts(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return when(
        is_valid_year(year) & is_valid_month(month), make_date(year, month, lit(1))
    )


def month_floor(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def add_periods(date: ColumnOrName, periods: ColumnOrName | int, unit: str) -> Column:
    """Add ``periods`` to a date, where ``unit`` is ``"day"`` or ``"month"``."""
    return {"day": date_add, "month": add_months}[unit](date, periods)


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy`` (optionally zero-padded) or ``yyyy-MM-dd``. Return null if invalid."""
    trimmed = trim(text)
    day_first_pattern = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
    normalized = when(trimmed.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), trimmed).when(
        trimmed.rlike(day_first_pattern),
        regexp_replace(trimmed, day_first_pattern, "$3-$2-$1"),
    )
    return normalized.try_cast("date")


def format_date(date: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy`` to match the local spreadsheet convention."""
    return date_format(date, "dd/MM/yyyy")


def is_weekend(date: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(date) >= 5).cast("int")


# Calendar features available to forecasting models, keyed by name. Monday is day 0.
CALENDAR_FEATURES = {
    "day_of_week": weekday,
    "is_weekend": is_weekend,
    "day_of_year": dayofyear,
    "day_of_month": dayofmonth,
    "month_no": F.month,
    "year_no": F.year,
}
