"""Date and timestamp arithmetic.

All timestamps are ``timestamp_ntz``. Nothing here converts to a time-zone-aware timestamp, so
results do not depend on the session or system time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.columns import ColumnOrName, column

GRAINS = ("day", "week", "month", "quarter", "year")
_MAX_DAYS_PER_GRAIN = dict(zip(GRAINS, (1, 7, 31, 92, 366)))

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.expr(f"timestamp_ntz '{value.isoformat()}'")


def date_of(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (from Monday), month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return date_of(timestamp) if grain == "day" else F.trunc(date_of(timestamp), grain)


def next_period_start(timestamp: ColumnOrName, grain: str) -> Column:
    return period_start(
        F.date_add(period_start(timestamp, grain), _MAX_DAYS_PER_GRAIN[grain]), grain
    )


def month_start(timestamp: ColumnOrName) -> Column:
    return period_start(timestamp, "month")


def iso_weekday(timestamp: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(date_of(timestamp)) + 1).cast("bigint")


def is_weekend(timestamp: ColumnOrName) -> Column:
    return iso_weekday(timestamp) >= 6


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(date_of(end), date_of(start)).cast("bigint")


def week_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seven-day periods from the date of ``start`` to the date of ``end``, floored."""
    return F.floor(days_between(start, end) / 7)


def month_offset(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of month boundaries crossed from ``start`` to ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        "bigint"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (column(end) - column(start)).cast("bigint")


def elapsed_periods(
    start: ColumnOrName, end: ColumnOrName, period_seconds: int
) -> Column:
    """Return the elapsed periods of ``period_seconds``, floored: an ``end`` just before ``start`` gives -1."""
    seconds = seconds_between(start, end)
    floor_adjustment = (add_seconds(start, seconds) > column(end)).cast("int")
    return F.floor((seconds - floor_adjustment) / period_seconds)


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return column(timestamp) + F.expr("interval 1 second") * seconds


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add whole days to ``timestamp``, preserving the time of day."""
    return add_seconds(timestamp, days * SECONDS_PER_DAY)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(date.min), timestamp) / bucket_seconds
    )


def local_to_utc(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to UTC.

    Ambiguous times in the autumn DST overlap resolve to the earlier instant. Nonexistent times in
    the spring DST gap use the standard-time offset.
    """
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), timestamp)


def date_sequence(start: Column, end: Column, step: str) -> Column:
    """Return an array from ``start`` to ``end`` inclusive by ``step`` (e.g. ``1 month``), or null if start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr(f"interval {step}")))
