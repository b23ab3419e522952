"""Configurable dates and thresholds used by the business rules."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.playledger."


@dataclass(frozen=True)
class Settings:
    """Business parameters. Recency is measured from ``as_of``, never from the system clock."""

    # The reporting window is inclusive at both ends; calendar_end is exclusive.
    window_start: date = date(2025, 8, 1)
    window_end: date = date(2026, 8, 5)
    calendar_end: date = date(2026, 11, 3)
    as_of: date = date(2026, 8, 5)

    # Storefronts report local time in this time zone; all other feeds are in UTC.
    transaction_zone: str = "America/New_York"

    # Valid session durations. Longer sessions are clients left running; shorter ones are clock errors.
    min_session_seconds: int = 1
    max_session_seconds: int = 21_600

    # Days of inactivity before a player counts as churned, and the equivalent threshold for dormant accounts.
    churn_days: int = 30
    dormant_days: int = 90
    last_retention_week: int = 8

    # Minimum lifetime live-service spend for each payer tier.
    whale_floor_usd: Decimal = Decimal("300")
    dolphin_floor_usd: Decimal = Decimal("50")
    minnow_floor_usd: Decimal = Decimal("0.01")

    # Title lifecycle thresholds.
    launch_window_days: int = 90
    growth_days: int = 365
    sunset_idle_days: int = 60
    min_active_players: int = 5

    # A release counts as a regression if it exceeds any of these thresholds.
    crash_rate_jump: Decimal = Decimal("0.05")
    crash_rate_ceiling: Decimal = Decimal("0.15")
    schedule_overrun: Decimal = Decimal("0.30")

    # Revision written to the storefront tables. An override may raise it but never lower it.
    pinned_revision: int = 3
    revision_override: int | None = None

    def __post_init__(self) -> None:
        if not self.window_start <= self.window_end < self.calendar_end:
            raise ValueError(
                "dates must satisfy window_start <= window_end < calendar_end"
            )
        if not self.minnow_floor_usd <= self.dolphin_floor_usd <= self.whale_floor_usd:
            raise ValueError("payer floors must rise from minnow to dolphin to whale")
        if not 1 <= self.min_session_seconds <= self.max_session_seconds:
            raise ValueError(
                "valid session lengths must be a range of positive seconds"
            )
        if type(self.pinned_revision) is not int or self.pinned_revision < 1:
            raise ValueError(
                f"the pinned revision must be a positive whole number, not {self.pinned_revision!r}"
            )
        if type(self.revision) is not int or self.revision < self.pinned_revision:
            raise ValueError(
                f"the revision override must be a whole number of at least {self.pinned_revision}"
            )

    @classmethod
    def parse(cls, raw_values: Mapping[str, str]) -> "Settings":
        """Parse settings from string values, using the defaults for any that are omitted."""
        types = {field.name: field.type for field in fields(cls)}
        parsers = {date: date.fromisoformat, int | None: int}
        overrides = {}
        for name, value in raw_values.items():
            if name not in types:
                raise ValueError(
                    f"unknown setting {name!r}; choose from {', '.join(types)}"
                )
            try:
                overrides[name] = parsers.get(types[name], types[name])(value)
            except (ValueError, ArithmeticError):
                raise ValueError(f"{value!r} is not a valid {name}") from None
        return cls(**overrides)

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Load settings from the ``spark.playledger.<name>`` config keys, using the defaults for any that are unset."""
        raw_values = {
            field.name: spark.conf.get(CONF_PREFIX + field.name, None)
            for field in fields(cls)
        }
        return cls.parse(
            {name: value for name, value in raw_values.items() if value is not None}
        )

    @property
    def revision(self) -> int:
        return (
            self.pinned_revision
            if self.revision_override is None
            else self.revision_override
        )

    @property
    def horizon(self) -> tuple[date, date]:
        """The date range expected to contain nearly all activity."""
        return self.window_start, self.calendar_end

    def days_back(self, days: int) -> date:
        """Return the date ``days`` days before ``as_of``."""
        return self.as_of - timedelta(days=days)


DEFAULTS = Settings()
