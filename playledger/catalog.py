"""Registry of query entry points and streaming jobs, keyed by name for the CLI."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from playledger.streaming.job import StreamJob
from playledger.streaming.play import (
    CrashAlertsStream,
    SessionFactsStream,
    VisitsStream,
)
from playledger.streaming.revenue import (
    DailyRevenueStream,
    InSessionPurchasesStream,
    PayerSegmentsStream,
)
from playledger.streaming.scores import LeaderboardTopStream

PACKAGES = (
    "plans",
    "sources",
    "warehouse",
    "metrics",
    "quality",
    "analyses",
    "learning",
)

# Discover every function in a package's `queries` module whose first two parameters are `spark` and `data_dir`.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for package in PACKAGES
    for name, function in getmembers(
        import_module(f"playledger.{package}.queries"), isfunction
    )
    if function.__module__.endswith(".queries")
    and list(signature(function).parameters)[:2] == ["spark", "data_dir"]
}

STREAMS: dict[str, type[StreamJob]] = {
    "session_facts": SessionFactsStream,
    "crash_alerts": CrashAlertsStream,
    "play_visits": VisitsStream,
    "daily_revenue": DailyRevenueStream,
    "payer_segments": PayerSegmentsStream,
    "in_session_purchases": InSessionPurchasesStream,
    "leaderboard_top": LeaderboardTopStream,
}
