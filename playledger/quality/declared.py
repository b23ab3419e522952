"""Data quality checks declared for every feed and built table. Add new checks here."""

from playledger import vocabulary as known
from playledger.quality.checks import (
    Check,
    accepted_values,
    grain,
    not_null,
    relationship,
    unique,
)

FEED_KEY_CHECKS = (
    unique("raw_platforms", "platform"),
    unique("raw_titles", "title_id"),
    unique("raw_title_platforms", "title_id", "platform"),
    unique("raw_skus", "sku_id"),
    unique("raw_players", "player_id"),
    unique("raw_releases", "release_id"),
    unique("raw_play_sessions", "session_id"),
    unique("raw_transactions", "transaction_id"),
    unique("raw_high_scores", "score_id"),
    unique("raw_reviews", "review_id"),
    unique("raw_marketing_spend", "campaign_id", "week_start_date"),
)

FEED_NOT_NULL_CHECKS = (
    *not_null("raw_platforms", "platform", "platform_family", "storefront_fee_rate"),
    *not_null("raw_titles", "title_id", "title_name", "launch_date", "is_live_service"),
    *not_null("raw_title_platforms", "title_id", "platform", "platform_launch_date"),
    *not_null("raw_skus", "sku_id", "title_id", "price_usd"),
    *not_null("raw_players", "player_id", "registered_at"),
    *not_null("raw_releases", "release_id", "title_id", "released_at"),
    *not_null(
        "raw_play_sessions",
        "session_id",
        "player_id",
        "title_id",
        "platform",
        "session_start_at",
    ),
    *not_null(
        "raw_transactions",
        "transaction_id",
        "player_id",
        "title_id",
        "transaction_type",
        "gross_amount_usd",
    ),
    *not_null("raw_high_scores", "score_id", "player_id", "title_id"),
    *not_null("raw_reviews", "review_id", "player_id", "title_id", "rating"),
    *not_null("raw_marketing_spend", "campaign_id", "title_id", "week_start_date"),
)

FEED_ACCEPTED_VALUES_CHECKS = (
    accepted_values("raw_platforms", "platform_family", known.PLATFORM_FAMILIES),
    accepted_values("raw_titles", "monetization_model", known.MONETIZATION_MODELS),
    accepted_values("raw_skus", "sku_category", known.SKU_CATEGORIES),
    accepted_values("raw_players", "acquisition_channel", known.CHANNELS),
    accepted_values("raw_players", "account_status", known.ACCOUNT_STATUSES),
    accepted_values("raw_releases", "release_type", known.RELEASE_TYPES),
    accepted_values("raw_play_sessions", "network_type", known.NETWORK_TYPES),
    accepted_values("raw_transactions", "transaction_type", known.TRANSACTION_TYPES),
    accepted_values("raw_transactions", "payment_method", known.PAYMENT_METHODS),
    accepted_values("raw_reviews", "rating", known.RATINGS),
    accepted_values("raw_marketing_spend", "channel", known.PAID_CHANNELS),
)

_PLAYER_FEEDS = (
    "raw_play_sessions",
    "raw_transactions",
    "raw_high_scores",
    "raw_reviews",
)
_TITLE_FEEDS = (
    "raw_title_platforms",
    "raw_skus",
    "raw_releases",
    "raw_marketing_spend",
    *_PLAYER_FEEDS,
)

FEED_RELATIONSHIP_CHECKS = (
    *(relationship(feed, "title_id", "raw_titles") for feed in _TITLE_FEEDS),
    *(relationship(feed, "player_id", "raw_players") for feed in _PLAYER_FEEDS),
    relationship("raw_title_platforms", "platform", "raw_platforms"),
    relationship("raw_play_sessions", "platform", "raw_platforms"),
    relationship("raw_transactions", "sku_id", "raw_skus"),
    relationship(
        "raw_players", "acquisition_campaign_id", "raw_marketing_spend", "campaign_id"
    ),
)

FEED_CHECKS = (
    *FEED_KEY_CHECKS,
    *FEED_NOT_NULL_CHECKS,
    *FEED_ACCEPTED_VALUES_CHECKS,
    *FEED_RELATIONSHIP_CHECKS,
)


def _primary_key_checks(table: str, column: str) -> list[Check]:
    return [unique(table, column), *not_null(table, column)]


_DIMENSION_CHECKS = (
    *_primary_key_checks("calendar_dimension", "date_day"),
    *_primary_key_checks("platform_dimension", "platform_id"),
    *_primary_key_checks("sku_dimension", "sku_id"),
    *_primary_key_checks("title_dimension", "title_id"),
    *_primary_key_checks("player_dimension", "player_id"),
    *not_null("title_dimension", "title_name"),
    *not_null("player_dimension", "registered_at"),
    accepted_values("sku_dimension", "sku_category", known.SKU_CATEGORIES),
    accepted_values("title_dimension", "monetization_model", known.MONETIZATION_MODELS),
    accepted_values("title_dimension", "lifecycle_stage", known.LIFECYCLE_STAGES),
    accepted_values("player_dimension", "acquisition_channel", known.CHANNELS),
    accepted_values("player_dimension", "account_status", known.ACCOUNT_STATUSES),
    accepted_values("player_dimension", "payer_segment", known.PAYER_SEGMENTS),
    relationship("sku_dimension", "title_id", "title_dimension"),
    relationship(
        "player_dimension", "favorite_title_id", "title_dimension", "title_id"
    ),
)

_PLAYER_FACTS = ("session_facts", "transaction_facts", "score_facts")

_FACT_CHECKS = (
    *_primary_key_checks("session_facts", "session_id"),
    *_primary_key_checks("transaction_facts", "transaction_id"),
    *_primary_key_checks("score_facts", "score_id"),
    *_primary_key_checks("release_facts", "release_id"),
    *not_null(
        "session_facts", "player_id", "title_id", "platform_id", "session_start_at"
    ),
    *not_null(
        "transaction_facts", "player_id", "title_id", "platform_id", "transaction_at"
    ),
    *not_null("score_facts", "player_id", "title_id"),
    *not_null("release_facts", "title_id"),
    accepted_values("transaction_facts", "transaction_type", known.TRANSACTION_TYPES),
    accepted_values("transaction_facts", "revenue_stream_group", known.REVENUE_STREAMS),
    accepted_values("release_facts", "release_type", known.RELEASE_TYPES),
    *(relationship(table, "player_id", "player_dimension") for table in _PLAYER_FACTS),
    *(
        relationship(table, "title_id", "title_dimension")
        for table in (*_PLAYER_FACTS, "release_facts")
    ),
    relationship(
        "session_facts", "release_id_in_effect", "release_facts", "release_id"
    ),
    relationship("transaction_facts", "sku_id", "sku_dimension"),
)

_TITLE_REPORTS = (
    "title_performance",
    "monetization",
    "release_health",
    "leaderboard_standings",
)

_REPORT_CHECKS = (
    grain("title_performance", "title_id", "activity_month"),
    grain("studio_kpis", "activity_month"),
    grain("monetization", "title_id", "purchase_category", "activity_month"),
    grain("release_health", "release_id"),
    grain(
        "cohort_retention",
        "registration_cohort_month",
        "acquisition_channel",
        "week_offset",
    ),
    grain("leaderboard_standings", "player_id", "leaderboard_id"),
    *_primary_key_checks("studio_kpis", "activity_month"),
    *_primary_key_checks("release_health", "release_id"),
    *not_null("title_performance", "title_id", "activity_month"),
    *not_null("monetization", "title_id", "activity_month"),
    *not_null("cohort_retention", "registration_cohort_month", "week_offset"),
    *not_null("leaderboard_standings", "player_id", "leaderboard_id"),
    accepted_values("monetization", "purchase_category", known.PURCHASE_CATEGORIES),
    accepted_values("cohort_retention", "acquisition_channel", known.CHANNELS),
    *(relationship(table, "title_id", "title_dimension") for table in _TITLE_REPORTS),
    relationship("release_health", "release_id", "release_facts"),
    relationship("leaderboard_standings", "player_id", "player_dimension"),
)

TABLE_CHECKS = (*_DIMENSION_CHECKS, *_FACT_CHECKS, *_REPORT_CHECKS)
