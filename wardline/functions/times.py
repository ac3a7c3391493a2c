"""Event timestamp parsing and date/time arithmetic. The session time zone must be UTC."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_HOUR = HOUR / MICROSECOND

# Sentinel end time for open-ended intervals, greater than any event's ``unix_micros``.
MAX_MICROS = 2**63 - 1

# An ISO 8601 date with optional time, fractional seconds and UTC offset.
_ISO_8601 = (
    r"^\s*\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\s*\z"
)
_MINUTES_BEFORE_ZONE = r"([T ]\d{2}:\d{2})(?=[Z+-])"


def parse_event_time(col_name: str) -> Column:
    """Parse an ISO 8601 string, returning null for other formats and invalid dates or times.

    A plain cast would also accept ``2025``, ``2025-3-4`` and a time without a date, and would
    reject an offset that directly follows the minutes.
    """
    text = F.col(col_name)
    with_seconds = F.regexp_replace(text, _MINUTES_BEFORE_ZONE, "$1:00")
    return F.when(
        text.rlike(_ISO_8601),
        F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end - start`` in ``unit`` as a double, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit / MICROSECOND)


def to_clamped_date(time_col: Column | str) -> Column:
    """Convert to a date clamped to the years 1 to 9999, the range that Python supports.

    Source systems use these bounds as placeholders, and a UTC offset or a window can exceed them.
    """
    min_date = F.expr("DATE '0001-01-01'")
    max_date = F.expr("DATE '9999-12-31'")
    day = F.to_date(time_col)
    return (
        F.when(day < min_date, min_date).when(day > max_date, max_date).otherwise(day)
    )


def epoch_day(time_col: Column | str) -> Column:
    """Return :func:`to_clamped_date` as days since the Unix epoch."""
    return F.unix_date(to_clamped_date(time_col))


def is_in_days(epoch_day_col: Column, days: Collection[date | None]) -> Column:
    """Check whether an :func:`epoch_day` value is in ``days``, where ``None`` matches null.

    A pushed-down date filter would be converted via the Julian calendar, which lacks some dates.
    """
    is_match = epoch_day_col.isin(
        [(day - date(1970, 1, 1)).days for day in days if day is not None]
    )
    return is_match | epoch_day_col.isNull() if None in days else is_match


def month_start(time_col: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(time_col, "month")


def month_contains_any(month_col: str, days: Collection[date | None]) -> Column:
    """Check whether any of ``days`` falls within the month in ``month_col``."""
    month_starts = {day and day.replace(day=1) for day in days}
    return is_in_days(
        F.unix_date(month_start(to_clamped_date(month_col))), month_starts
    )


def event_order(time_col: str) -> list[Column | str]:
    """Return the library-wide event sort keys: time, then event ID with nulls last."""
    return [time_col, F.isnull("event_id"), "event_id"]
