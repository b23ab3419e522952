"""Entry points that each run one analysis on the Parquet feeds in ``data_dir``.

Queries that depend on facts or dimensions read them from a built ``warehouse`` if one is given, and
otherwise compute them from the feeds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.analyses import (
    accounts,
    acquisition,
    engagement,
    estimates,
    fair_play,
    finance,
    live_ops,
    portfolio,
    purchases,
    visits,
)
from playledger.operators.sizing import materialize_if_large
from playledger.plans.studio import Studio
from playledger.plans.warehouse import Warehouse, open_studio
from playledger.warehouse.reports import best_scores


def finance_revenue_book(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up monthly revenue by title, storefront and revenue stream, with reversals, fees and subtotals."""
    return finance.monthly_revenue_rollup(
        open_studio(spark, data_dir, warehouse).transaction_facts
    )


def top_spenders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """The ten accounts with the highest live-service spend.

    Accounts are ranked by their full totals. One of ten billion dollars or more is too wide for the list, and null.
    """
    top_accounts = finance.top_spenders(
        open_studio(spark, data_dir, warehouse).players_with_spend
    )
    amount_cols = ("live_service_net_usd", "lifetime_net_revenue_usd")
    return top_accounts.withColumns(
        {name: F.col(name).try_cast("decimal(12,2)") for name in amount_cols}
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Break down revenue by transaction type and payer tier, and report the top player's contribution."""
    studio = open_studio(spark, data_dir, warehouse)
    return finance.revenue_concentration(
        studio.transaction_facts, studio.players_with_spend
    )


def price_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fees and local amounts at list rates, to audit storefront billing."""
    studio = Studio.from_parquet(spark, data_dir)
    return finance.price_transactions(
        studio.transactions, studio.platforms, studio.players
    )


def resolve_legacy_skus(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute revenue by category after resolving pre-migration SKU ids."""
    studio = open_studio(spark, data_dir, warehouse)
    return finance.resolve_legacy_skus(studio.transaction_facts, studio.skus)


def sku_performance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report sales, repeat purchases and refunds per SKU, ranked within each title."""
    studio = open_studio(spark, data_dir, warehouse)
    return finance.sku_performance(studio.transaction_facts, studio.skus)


def flag_first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each player's first purchase, independently of the storefront-reported flag."""
    return purchases.flag_first_purchases(
        Studio.from_parquet(spark, data_dir).transactions
    )


def match_reversals_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund or chargeback to its most likely sale, and flag repeat reversals."""
    return purchases.match_reversals_to_sales(
        Studio.from_parquet(spark, data_dir).transactions
    )


def attribute_purchases_to_sessions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Attribute each in-game purchase to the player's most recent session of that title."""
    session_cols = (
        "session_id",
        "player_id",
        "title_id",
        "session_start_at",
        "session_end_at",
    )
    studio = open_studio(spark, data_dir, warehouse).computing_once(
        "enriched_sessions", *session_cols
    )
    return purchases.attribute_purchases_to_sessions(
        studio.transactions, studio.enriched_sessions
    )


def retention_by_channel(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute pooled retention in weeks 1, 2 and 4 for each acquisition channel."""
    return acquisition.retention_by_channel(
        open_studio(spark, data_dir, warehouse).cohort_retention
    )


def elapsed_week_retention(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the percentage of players retained in elapsed weeks 1, 2 and 4, per channel and overall."""
    studio = open_studio(spark, data_dir, warehouse)
    return acquisition.elapsed_week_retention(studio.players, studio.enriched_sessions)


def channel_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel rates and cost per install and registration, by channel and month."""
    studio = Studio.from_parquet(spark, data_dir)
    return acquisition.channel_acquisition_cost(studio.marketing, studio.players)


def campaign_return(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each campaign's cost with the retention and revenue of the players it acquired."""
    studio = open_studio(spark, data_dir, warehouse)
    return acquisition.campaign_roi(
        studio.marketing,
        studio.players,
        studio.enriched_sessions,
        studio.transaction_facts,
    )


def purchase_funnel(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute funnel drop-off from registration to second purchase, by cohort and channel."""
    studio = open_studio(spark, data_dir, warehouse)
    return acquisition.purchase_funnel(
        studio.players, studio.monthly_play, studio.transaction_facts
    )


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute cumulative revenue per registered player by cohort, channel and month."""
    studio = open_studio(spark, data_dir, warehouse)
    return acquisition.cohort_lifetime_value(
        studio.players, studio.transaction_facts, studio.settings
    )


def title_recency(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List titles by lifetime sessions, with lifecycle stage and days since last session, to detect inactivity."""
    return engagement.title_recency(
        open_studio(spark, data_dir, warehouse).title_dimension
    )


def sunset_shortlist(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List titles for the portfolio review: sunset candidates and those whose players and revenue both declined."""
    studio = open_studio(spark, data_dir, warehouse).computing_once(
        "enriched_sessions", *portfolio.PLAY_COLUMNS
    )
    return portfolio.sunset_shortlist(
        studio.title_dimension,
        studio.enriched_sessions,
        studio.transaction_facts,
        studio.settings,
    )


def weekend_engagement_lift(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the ratio of weekend to weekday daily engagement for each title."""
    studio = open_studio(spark, data_dir, warehouse)
    return portfolio.weekend_lift(
        studio.titles, studio.enriched_sessions, studio.settings
    )


def title_session_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's share of all sessions, including sessions from unknown players."""
    studio = Studio.from_parquet(spark, data_dir)
    return engagement.title_session_share(
        studio.sessions, studio.titles, studio.settings
    )


def daily_activity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate studio-wide players, sessions and revenue per calendar day, to show weekly and seasonal patterns."""
    studio = open_studio(spark, data_dir, warehouse)
    return engagement.daily_activity(
        studio.calendar_dimension, studio.enriched_sessions, studio.transaction_facts
    )


def play_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each player's back-to-back sessions into visits, in batch mode."""
    studio = Studio.from_parquet(spark, data_dir)
    return visits.play_visits(studio.sessions, studio.settings)


def rolling_active_players(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute daily, 7-day and 30-day active players and stickiness per title and day."""
    studio = open_studio(spark, data_dir, warehouse)
    return engagement.rolling_active_players(
        studio.enriched_sessions, studio.titles, studio.settings
    )


def monthly_player_flows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Break down each title's monthly change in active players into new, retained, returning and lapsed."""
    studio = open_studio(spark, data_dir, warehouse)
    return engagement.monthly_player_flows(studio.enriched_sessions, studio.settings)


def title_audience_overlap(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute player overlap between titles and which title was played first, to guide cross-promotion."""
    return engagement.title_audience_overlap(
        open_studio(spark, data_dir, warehouse).enriched_sessions
    )


def peak_concurrent_sessions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute peak concurrent sessions per title and day."""
    return engagement.peak_concurrent_sessions(
        open_studio(spark, data_dir, warehouse).enriched_sessions
    )


def crash_rate_by_release(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute crash rates by release, platform and device."""
    return live_ops.crash_rate_by_release(
        open_studio(spark, data_dir, warehouse).session_facts
    )


def review_shift_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store ratings in the ten days before and after each release."""
    studio = Studio.from_parquet(spark, data_dir)
    return live_ops.rating_change_by_release(
        studio.releases, studio.reviews, studio.settings
    )


def rollback_recovery(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count crashes on each reverted release and the affected players who returned after the rollback."""
    studio = open_studio(spark, data_dir, warehouse)
    return live_ops.rollback_recovery(
        studio.releases, studio.enriched_sessions, studio.settings
    )


def backfill_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's client version, backfilled from the release history where missing."""
    studio = Studio.from_parquet(spark, data_dir)
    return live_ops.backfill_app_version(
        studio.sessions, studio.releases, studio.settings
    )


def derive_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's last login and status from its sessions."""
    studio = Studio.from_parquet(spark, data_dir)
    return accounts.derive_account_status(
        studio.players, studio.sessions, studio.settings
    )


def churn_by_segment(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute churn and the associated spend by acquisition channel and payer tier."""
    return accounts.churn_by_segment(
        open_studio(spark, data_dir, warehouse).player_dimension
    )


def account_status_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the status distribution of current accounts over the next twelve extracts."""
    return accounts.status_forecast(
        Studio.from_parquet(spark, data_dir).raw("raw_player_extracts")
    )


def anti_cheat_watchlist(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List players with flagged scores, along with their best unflagged rank and account status."""
    studio = open_studio(spark, data_dir, warehouse)
    return fair_play.anti_cheat_watchlist(
        studio.scores, studio.leaderboard_standings, studio.players
    )


def cross_board_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a skill rating that is comparable across leaderboards with different score ranges."""
    return fair_play.cross_leaderboard_skill(
        Studio.from_parquet(spark, data_dir).scores
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared emails or identical cheat scores, to detect ban evasion."""
    studio = Studio.from_parquet(spark, data_dir)
    return fair_play.linked_account_groups(studio.players, studio.scores)


def approx_active_players(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Store one player sketch per title and day, and estimate active players at every grain from the sketches."""
    sketches = estimates.daily_player_sketches(
        open_studio(spark, data_dir, warehouse).enriched_sessions
    )
    return estimates.active_players_from_sketches(
        Warehouse(spark, target).table("player_sketches").replace(sketches)
    )


def approx_session_length_quantiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of session length by title and month."""
    return estimates.session_length_quantiles(
        open_studio(spark, data_dir, warehouse).enriched_sessions
    )


def approx_heavy_players(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with an outsized share of a title's sessions."""
    return estimates.heavy_hitter_players(
        open_studio(spark, data_dir, warehouse).enriched_sessions
    )


def approx_global_score_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each best score's percentile among the best scores of all leaderboards."""
    best_scores_df = materialize_if_large(
        best_scores(Studio.from_parquet(spark, data_dir).scores), "best-scores"
    )
    return estimates.global_score_percentiles(best_scores_df)
