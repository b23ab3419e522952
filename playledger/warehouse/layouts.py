"""Schemas, keys, partitioning and display order of the warehouse tables."""

from playledger.sources.tables import Contract

CALENDAR_DIMENSION = Contract(
    """date_day date, year_number bigint, quarter_number bigint, month_number bigint, month_name string,
    day_of_month bigint, day_of_week_iso bigint, day_name string, is_weekend boolean, week_start_date date,
    month_start_date date, quarter_start_date date, is_within_history_window boolean""",
    key="date_day",
)

PLATFORM_DIMENSION = Contract(
    "platform_id string, platform_family string, storefront_fee_rate decimal(4,3), additional_fee decimal(9,0)",
    key="platform_id",
)

SKU_DIMENSION = Contract(
    """sku_id string, title_id string, title_name string, sku_name string, sku_category string,
    price_usd decimal(12,2), is_active boolean, first_available_date date, legacy_sku_id string""",
    key="sku_id",
)

TITLE_DIMENSION = Contract(
    """title_id string, title_name string, genre string, sub_genre string, monetization_model string,
    is_live_service boolean, launch_date date, list_price_usd decimal(12,2), internal_team string, engine string,
    esrb_rating string, sunset_date date, days_since_launch bigint, earliest_platform_launch_date date,
    first_session_at timestamp_ntz, last_session_at timestamp_ntz, days_since_last_session bigint,
    platform_count bigint, lifecycle_stage string, lifetime_sessions bigint, lifetime_players bigint,
    sessions_last_60d bigint, active_players_last_90d bigint, avg_review_rating decimal(4,2),
    review_count bigint, recommend_rate decimal(5,4)""",
    key="title_id",
)

PLAYER_DIMENSION = Contract(
    """player_id string, registered_at timestamp_ntz, country_code string, platform_registered_on_id string,
    acquisition_channel string, acquisition_campaign_id string, birth_year bigint, marketing_opt_in boolean,
    account_status string, last_login_at timestamp_ntz, first_session_at timestamp_ntz,
    last_session_at timestamp_ntz, days_since_last_session bigint, favorite_title_id string,
    favorite_title_name string, primary_platform_id string, first_purchase_at timestamp_ntz,
    registration_cohort_month date, age_years bigint, lifetime_sessions bigint, lifetime_valid_sessions bigint,
    lifetime_play_minutes decimal(22,2), distinct_titles_played bigint, live_service_net_usd decimal(22,2),
    lifetime_net_revenue_usd decimal(22,2), lifetime_studio_net_usd decimal(22,2), payer_segment string,
    is_payer boolean, is_churned boolean""",
    key="player_id",
)

SESSION_FACTS = Contract(
    """session_id string, player_id string, title_id string, platform_id string, release_id_in_effect string,
    session_start_at timestamp_ntz, session_end_at timestamp_ntz, session_date date, session_month date,
    session_week date, duration_seconds bigint, session_duration_minutes decimal(12,2), is_valid_session boolean,
    levels_completed bigint, crashed_flag boolean, network_type string, device_model string, app_version string,
    release_version_in_effect string, country_code string, registration_cohort_month date,
    week_offset_from_registration bigint, is_weekend_session boolean""",
    key="session_id",
    partition_by=("session_month",),
)

TRANSACTION_FACTS = Contract(
    """transaction_id string, player_id string, title_id string, platform_id string, sku_id string,
    transaction_at timestamp_ntz, transaction_at_local timestamp_ntz, transaction_date date,
    transaction_type string, revenue_stream_group string, is_live_service_revenue boolean,
    is_first_purchase boolean, currency_code string, payment_method string, gross_amount_usd decimal(12,2),
    platform_fee_usd decimal(12,2), net_amount_usd decimal(12,2), studio_net_revenue_usd decimal(12,2),
    transaction_month date""",
    key="transaction_id",
    partition_by=("transaction_month",),
)

SCORE_FACTS = Contract(
    """score_id string, player_id string, title_id string, leaderboard_id string, score_value decimal(38,0),
    submitted_at timestamp_ntz, submitted_date date, is_verified boolean, flagged_for_cheating boolean,
    leaderboard_rank bigint, score_percentile decimal(6,4)""",
    key="score_id",
)

# Columns shared by RELEASE_FACTS and RELEASE_HEALTH, following each table's identifying columns.
_RELEASE_MEASURES = """
    released_date date, release_type string, is_rollback boolean, dev_days_estimated bigint,
    dev_days_actual bigint, qa_bug_count bigint, sessions_10d_before bigint, sessions_10d_after bigint,
    active_players_10d_before bigint, active_players_10d_after bigint, dev_days_variance bigint,
    dev_days_variance_pct decimal(9,4), is_over_budget boolean, session_count_delta bigint,
    crash_rate_10d_before decimal(6,4), crash_rate_10d_after decimal(6,4), avg_minutes_10d_before decimal(12,2),
    avg_minutes_10d_after decimal(12,2), made_engagement_worse boolean"""

RELEASE_FACTS = Contract(
    f"release_id string, title_id string, app_version string, released_at timestamp_ntz, {_RELEASE_MEASURES}",
    key="release_id",
)

RELEASE_HEALTH = Contract(
    f"""release_id string, title_id string, title_name string, lifecycle_stage string, app_version string,
    {_RELEASE_MEASURES}, active_players_delta bigint, avg_minutes_delta decimal(12,2),
    crash_rate_delta decimal(6,4), net_revenue_10d_before decimal(22,2), net_revenue_10d_after decimal(22,2),
    net_rev_per_active_before decimal(22,2), net_rev_per_active_after decimal(22,2), regressed_release boolean""",
    present_by=("released_date", "release_id"),
    grain=("release_id",),
)

TITLE_PERFORMANCE = Contract(
    """title_id string, title_name string, monetization_model string, lifecycle_stage string, activity_month date,
    monthly_active_players bigint, sessions bigint, valid_sessions bigint, paying_players bigint,
    review_count bigint, sessions_per_active_player decimal(22,2), avg_session_minutes decimal(22,2),
    net_revenue_usd decimal(22,2), studio_net_revenue_usd decimal(22,2), arpu_usd decimal(22,2),
    arppu_usd decimal(22,2), payer_conversion_rate decimal(22,4), avg_review_rating decimal(22,2),
    map_mom_delta bigint, net_revenue_mom_delta decimal(22,2), has_sufficient_volume boolean""",
    grain=("title_id", "activity_month"),
)

STUDIO_KPIS = Contract(
    """activity_month date, titles_total bigint, titles_in_launch bigint, titles_declining bigint,
    titles_sunset_candidate bigint, monthly_active_players bigint, sessions bigint, new_registrations bigint,
    net_revenue_usd decimal(22,2), studio_net_revenue_usd decimal(22,2), net_revenue_premium_usd decimal(22,2),
    net_revenue_iap_usd decimal(22,2), net_revenue_season_pass_usd decimal(22,2),
    net_revenue_dlc_usd decimal(22,2), refunds_chargebacks_usd decimal(22,2), paying_players bigint,
    payer_conversion_rate decimal(22,4), arpu_usd decimal(22,2), top_title_revenue_share decimal(22,4),
    top_player_revenue_share decimal(22,4), marketing_spend_usd decimal(22,2), marketing_installs bigint,
    blended_cac_usd decimal(22,2)""",
    present_by=("activity_month",),
    grain=("activity_month",),
)

MONETIZATION = Contract(
    """title_id string, title_name string, purchase_category string, activity_month date, purchase_count bigint,
    refund_count bigint, paying_players bigint, first_purchases bigint, gross_revenue_usd decimal(22,2),
    net_revenue_usd decimal(22,2), studio_net_revenue_usd decimal(22,2), refund_gross_usd decimal(22,2),
    monthly_active_players bigint, attach_rate decimal(22,4), first_purchase_conversion_rate decimal(22,4),
    refund_rate decimal(22,4)""",
    present_by=("title_id", "activity_month", "purchase_category"),
    grain=("title_id", "purchase_category", "activity_month"),
)

COHORT_RETENTION = Contract(
    """registration_cohort_month date, acquisition_channel string, week_offset bigint, cohort_size bigint,
    retained_players bigint, is_observable boolean, retention_rate decimal(5,4)""",
    present_by=("registration_cohort_month", "acquisition_channel", "week_offset"),
    grain=("registration_cohort_month", "acquisition_channel", "week_offset"),
)

LEADERBOARD_STANDINGS = Contract(
    """player_id string, title_id string, leaderboard_id string, best_score decimal(38,0), legit_submissions bigint,
    rank_in_leaderboard bigint, leaderboard_player_count bigint, flagged_submissions bigint,
    percentile_in_leaderboard decimal(6,4), percentile_global decimal(6,4)""",
    present_by=("leaderboard_id", "rank_in_leaderboard", "player_id"),
    grain=("player_id", "title_id", "leaderboard_id"),
)

TITLE_HISTORY = Contract(
    """title_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, title_name string,
    monetization_model string, list_price_usd decimal(10,2), sunset_date date, version_id string"""
)

ACCOUNT_STATUS_HISTORY = Contract(
    """player_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, account_status string,
    last_login_at timestamp_ntz, version_id string"""
)

QUALITY_RESULTS = Contract(
    "kind string, subject string, column_name string, failures bigint, passed boolean",
    present_by=("passed", "subject", "kind", "column_name"),
)

BUILD_DIFFERENCES = Contract(
    "table_name string, row_key string, difference string, changed_columns array<string>"
)

PLAYER_SKETCHES = Contract(
    "title_id string, session_date date, sessions bigint, players binary"
)

TABLES = {
    "calendar_dimension": CALENDAR_DIMENSION,
    "platform_dimension": PLATFORM_DIMENSION,
    "sku_dimension": SKU_DIMENSION,
    "title_dimension": TITLE_DIMENSION,
    "player_dimension": PLAYER_DIMENSION,
    "session_facts": SESSION_FACTS,
    "transaction_facts": TRANSACTION_FACTS,
    "score_facts": SCORE_FACTS,
    "release_facts": RELEASE_FACTS,
    "title_performance": TITLE_PERFORMANCE,
    "studio_kpis": STUDIO_KPIS,
    "monetization": MONETIZATION,
    "release_health": RELEASE_HEALTH,
    "cohort_retention": COHORT_RETENTION,
    "leaderboard_standings": LEADERBOARD_STANDINGS,
    "title_history": TITLE_HISTORY,
    "account_status_history": ACCOUNT_STATUS_HISTORY,
    "quality_results": QUALITY_RESULTS,
    "player_sketches": PLAYER_SKETCHES,
    "stg_platforms": PLATFORM_DIMENSION,
}
