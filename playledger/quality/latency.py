"""Metrics on late-arriving data in each feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import days_between, month_start
from playledger.operators.joins import union_all

# The event-time column of each feed. Values are in UTC after cleaning.
EVENT_TIME_COLUMNS = {
    "raw_play_sessions": "session_start_at",
    "raw_transactions": "transaction_at",
    "raw_high_scores": "submitted_at",
}


def compute_feed_latency(cleaned_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count late-arriving rows per feed and load month. A row is late if it missed the next day's load.

    ``restating_rows`` counts the late rows whose event time falls in an earlier month, which change
    figures that have already been reported.
    """
    events = union_all(
        cleaned_feeds[feed].selectExpr(
            f"'{feed}' as feed", f"{time_column} as happened_at", "loaded_at"
        )
        for feed, time_column in EVENT_TIME_COLUMNS.items()
    )
    delay = days_between("happened_at", "loaded_at")
    return events.groupBy("feed", month_start("loaded_at").alias("load_month")).agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(delay > 1).alias("late_rows"),
        F.count_if(
            (delay > 1) & (month_start("happened_at") < month_start("loaded_at"))
        ).alias("restating_rows"),
        F.max(delay).alias("longest_delay_days"),
    )
