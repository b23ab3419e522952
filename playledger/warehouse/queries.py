"""Entry points that each build one warehouse table from the Parquet feeds in ``data_dir``.

Functions that write a table take the warehouse directory as ``target`` and return the written
rows. Without a target, they write to a temporary directory that lasts for the application's lifetime.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.profile import profile_columns
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse
from playledger.settings import Settings
from playledger.sources.feeds import read_feed
from playledger.warehouse.dimensions import count_rows_outside_calendar

log = logging.getLogger(__name__)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the session feed, keeping the first delivered record for each session."""
    return Studio.from_parquet(spark, data_dir).sessions


def clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player accounts with normalized country, channel, campaign and email."""
    return Studio.from_parquet(spark, data_dir).players


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with timestamps converted from storefront local time to UTC."""
    return Studio.from_parquet(spark, data_dir).transactions


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaderboard submissions with columns renamed to the warehouse schema."""
    return Studio.from_parquet(spark, data_dir).scores


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storefront reviews with columns renamed to the warehouse schema."""
    return Studio.from_parquet(spark, data_dir).reviews


def publish_cleaned_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the cleaned feeds as ``stg_`` views and return a column profile of those views."""
    views = Warehouse(spark, target).publish_cleaned_feeds(
        Studio.from_parquet(spark, data_dir)
    )
    return profile_columns({view: spark.table(view) for view in views}, "view_name")


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's lifetime play metrics, favorite title and primary platform."""
    return Studio.from_parquet(spark, data_dir).player_activity


def player_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's lifetime spend by revenue stream and their payer segment."""
    return Studio.from_parquet(spark, data_dir).player_spend


def title_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime and recent play metrics, days since last session and review scores per played title."""
    return Studio.from_parquet(spark, data_dir).title_activity


def session_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per session of a known player, with validity, cohort and release in effect."""
    return Warehouse(spark, target).store(
        "session_facts", Studio.from_parquet(spark, data_dir)
    )


def transaction_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per transaction, with UTC dates, revenue stream and signed revenue before and after fees."""
    return Warehouse(spark, target).store(
        "transaction_facts", Studio.from_parquet(spark, data_dir)
    )


def score_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per leaderboard submission, with ranks for unflagged submissions."""
    return Warehouse(spark, target).store(
        "score_facts", Studio.from_parquet(spark, data_dir)
    )


def release_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per release, with engagement and crash metrics for the ten days before and after it."""
    return Warehouse(spark, target).store(
        "release_facts", Studio.from_parquet(spark, data_dir)
    )


def calendar_dimension(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings | None = None,
    on_uncovered: Callable[[dict[str, int]], object] = dict,
) -> DataFrame:
    """Write the daily calendar dimension that reports join to, and warn about activity outside its date range.

    ``settings`` defines the reporting window and the calendar's end date. The ``on_uncovered`` callback
    receives the counts of raw sessions and transactions outside the calendar, keyed by feed.
    """
    studio = Studio.from_parquet(spark, data_dir, settings)
    uncovered_counts = count_rows_outside_calendar(
        studio.raw("raw_play_sessions"), studio.transactions, studio.settings
    )
    for feed, count in uncovered_counts.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "%d rows of %s fall outside the calendar",
            count,
            feed,
        )
    on_uncovered(uncovered_counts)
    return Warehouse(spark, target).store("calendar_dimension", studio)


def platform_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the platform dimension with storefront fee rates and the build's revision marker."""
    return Warehouse(spark, target).store(
        "platform_dimension", Studio.from_parquet(spark, data_dir)
    )


def sku_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SKU dimension with title names and legacy (pre-migration) SKU IDs."""
    return Warehouse(spark, target).store(
        "sku_dimension", Studio.from_parquet(spark, data_dir)
    )


def title_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the title dimension with platform count, recent activity, review scores and lifecycle stage."""
    return Warehouse(spark, target).store(
        "title_dimension", Studio.from_parquet(spark, data_dir)
    )


def player_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the player dimension with acquisition, lifetime activity and revenue, payer segment and churn status."""
    return Warehouse(spark, target).store(
        "player_dimension", Studio.from_parquet(spark, data_dir)
    )


def title_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write engagement, revenue and review metrics per title and month, with month-over-month deltas."""
    studio = Studio.from_parquet(spark, data_dir).computing_once("monthly_play")
    return Warehouse(spark, target).store("title_performance", studio)


def studio_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly studio KPIs: active players, revenue by stream, revenue concentration and acquisition cost."""
    studio = Studio.from_parquet(spark, data_dir).computing_once("monthly_play")
    return Warehouse(spark, target).store("studio_kpis", studio)


def monetization(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sales, refund and conversion metrics by title, purchase category and month."""
    return Warehouse(spark, target).store(
        "monetization", Studio.from_parquet(spark, data_dir)
    )


def release_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each release's impact on engagement, crashes and revenue, and flag regressions."""
    time_cols = ("session_start_at", "session_date", "session_month")
    session_cols = (
        "player_id",
        "title_id",
        *time_cols,
        "is_valid_session",
        "session_duration_minutes",
        "crashed_flag",
    )
    studio = Studio.from_parquet(spark, data_dir).computing_once(
        "enriched_sessions", *session_cols
    )
    return Warehouse(spark, target).store("release_health", studio)


def cohort_retention(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write cohort retention by registration month, acquisition channel and week offset."""
    return Warehouse(spark, target).store(
        "cohort_retention", Studio.from_parquet(spark, data_dir)
    )


def leaderboard_standings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each player's best unflagged score with its leaderboard rank and global percentile."""
    return Warehouse(spark, target).store(
        "leaderboard_standings", Studio.from_parquet(spark, data_dir)
    )
