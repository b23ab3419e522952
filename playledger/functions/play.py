"""Business rules for gameplay sessions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.dates import days_between
from playledger.settings import Settings


def is_valid_session(settings: Settings) -> Column:
    """Check that ``duration_seconds`` is within the configured range. A crash doesn't make a session invalid."""
    min_seconds = settings.min_session_seconds
    max_seconds = settings.max_session_seconds
    return F.expr(
        f"coalesce(duration_seconds between {min_seconds} and {max_seconds}, false)"
    )


def session_minutes() -> Column:
    """Convert ``duration_seconds`` to minutes with two decimals; null on overflow (about 19,000 years).

    One second is 5/3 hundredths of a minute, so a rounding tie never occurs. Floating-point
    rounding is therefore exact and avoids a decimal division for every session.
    """
    hundredths_sql = "try_cast(try_cast(rint(duration_seconds * (5 / 3)) as bigint) as decimal(12,0))"
    return F.expr(f"cast({hundredths_sql} * 0.01 as decimal(12,2))")


def days_since(timestamp_col: str, settings: Settings) -> Column:
    """Return the calendar days from ``timestamp_col`` to the analysis date, negative for later dates."""
    return days_between(timestamp_col, F.lit(settings.as_of))
