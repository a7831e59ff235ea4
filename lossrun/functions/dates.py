"""Calendar attributes and date ranges for period-over-period comparisons."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    dayofmonth,
    explode,
    expr,
    last_day,
    lit,
    month,
    sequence,
    trunc,
    weekofyear,
    when,
    year,
)

from lossrun.config import Calendar
from lossrun.functions import ColumnOrName, column
from lossrun.functions.arithmetic import or_zero


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a ``yyyyMMdd`` integer, or 0 for null."""
    return or_zero(year(day) * 10_000 + month(day) * 100 + dayofmonth(day))


def year_month(day: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_start(day: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(day) * 12 + month(day) - 1


# Maps each calendar dimension column to the function that derives it from a date.
CALENDAR_COLUMNS: dict[str, Callable[[ColumnOrName], Column]] = {
    "calendar_date": column,
    "date_key": date_key,
    "calendar_year": year,
    "calendar_quarter": lambda day: date_format(day, "'Q'Q"),
    "month_number": month,
    "month_name": lambda day: date_format(day, "MMMM"),
    "month_short": lambda day: date_format(day, "MMM"),
    "year_month": year_month,
    "year_month_sort": lambda day: year(day) * 100 + month(day),
    "iso_week": weekofyear,
    "day_of_month": dayofmonth,
    "day_name": lambda day: date_format(day, "EEEE"),
    "is_month_end": lambda day: (column(day) == last_day(day)).cast("int"),
}

DATE_ATTRIBUTES = {
    **CALENDAR_COLUMNS,
    "year_quarter": lambda day: date_format(day, "yyyy-'Q'Q"),
}

# Attributes that are constant within a month.
MONTHLY_ATTRIBUTES = frozenset(
    {
        "calendar_year",
        "calendar_quarter",
        "year_quarter",
        "month_number",
        "month_name",
        "month_short",
        "year_month",
        "year_month_sort",
    }
)


def in_calendar(day: ColumnOrName, calendar: Calendar) -> Column:
    """True if the date is within the calendar's range, inclusive."""
    return column(day).between(calendar.start, calendar.as_of)


def explode_days(calendar: Calendar) -> Column:
    """Generate one row per date in the calendar."""
    return explode(sequence(lit(calendar.start), lit(calendar.as_of)))


def explode_months(start: Column | date, end: Column | date) -> Column:
    """Generate one row with the first day of each month from ``start`` to ``end``, inclusive."""
    step = expr("interval 1 month")
    return explode(sequence(month_start(lit(start)), month_start(lit(end)), step))


def in_year_to_date(day: ColumnOrName, as_of: date, years_back: int = 0) -> Column:
    """True from 1 January through ``as_of``, with the period shifted by ``years_back`` years."""
    period_end = subtract_months(lit(as_of), 12 * years_back)
    return column(day).between(trunc(period_end, "year"), period_end)


def subtract_months(day: Column, months: int) -> Column:
    """Subtract ``months`` from a date, mapping month-end dates to month-end dates."""
    shifted = add_months(day, -months)
    return when(day == last_day(day), last_day(shifted)).otherwise(shifted)


def trailing_window_start(end_date: Column, months: int) -> Column:
    """Return the first day of the trailing window of ``months`` months ending on ``end_date``."""
    return date_add(subtract_months(end_date, months), 1)
