"""Calendar arithmetic on date and ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these timestamps through the session time zone, which
shifts values that fall in a daylight-saving gap. These helpers read only the timestamp's date and time fields.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = date(1970, 1, 1)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a ``weekday()`` number, where Monday is 0."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def week_of_year(date_col: Column, first_weekday: str) -> Column:
    """Return the week number, where week 1 starts on 1 January and later weeks start on ``first_weekday``."""
    first_week_offset = F.pmod(
        F.weekday(F.trunc(date_col, "year")) - WEEKDAYS.index(first_weekday), F.lit(7)
    )
    return _week_number(F.dayofyear(date_col) - 1 + first_week_offset)


def week_since(date_col: Column, anchor: date) -> Column:
    """Return the week number, where week 1 starts on ``anchor``. Earlier dates give 0 or a negative number."""
    return _week_number(F.datediff(date_col, F.lit(anchor)))


def _week_number(days_elapsed: Column) -> Column:
    return (F.floor(days_elapsed / 7) + 1).cast("int")


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range filter to allow predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def epoch_month(date_col: Column) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - _EPOCH.year) * 12 + F.month(date_col) - 1


def month_start(months_since_epoch: Column) -> Column:
    """Return the first day of an :func:`epoch_month`."""
    return F.add_months(F.lit(_EPOCH), months_since_epoch)


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def hour_start(hours_since_epoch: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour`."""
    return F.timestamp_add(
        "HOUR", hours_since_epoch, F.lit(_EPOCH).cast("timestamp_ntz")
    )


def epoch_minute(timestamp: Column) -> Column:
    """Return the number of whole minutes since 1970-01-01 00:00."""
    return epoch_hour(timestamp) * 60 + F.minute(timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed: 10:00:50 to 10:10:05 gives 10, although less than ten minutes elapse."""
    return epoch_minute(end) - epoch_minute(start)
