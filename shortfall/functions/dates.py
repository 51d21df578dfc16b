"""Date helpers for working days and weekly timetables. Weekdays are numbered from Monday = 0."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

FRIDAY = 4


def working_day_cutoff(date_expr: str, horizon: int) -> str:
    """Return SQL that adds ``horizon`` working days (Mon-Fri) to a date, ignoring holidays.

    Horizon 0 is the next calendar day, even on a weekend. The offset depends only on the
    weekday, so each row needs just one lookup in an array of seven constants.
    """
    offsets = ", ".join(str(_days_to_cutoff(weekday, horizon)) for weekday in range(7))
    return f"date_add({date_expr}, array({offsets})[weekday({date_expr})])"


def _days_to_cutoff(weekday: int, horizon: int) -> int:
    if horizon <= 0:
        return 1
    start = min(weekday, FRIDAY)
    weekends = (start + horizon) // 5
    return horizon + 2 * weekends - (weekday - start)


def working_days_between(start_date: date, end_date: date) -> list[date]:
    """Return all Monday-to-Friday dates from ``start_date`` to ``end_date``, inclusive."""
    days = map(
        date.fromordinal, range(start_date.toordinal(), end_date.toordinal() + 1)
    )
    return [day for day in days if day.weekday() <= FRIDAY]


def week_start(date_expr: str) -> Column:
    """Return the Monday on or before the given date."""
    return F.expr(f"date_sub({date_expr}, weekday({date_expr}))")


def utc_date(timestamp_expr: str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"
    )
