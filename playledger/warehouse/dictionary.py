"""Data dictionary: the table and column descriptions published to the catalog."""

TABLE_DESCRIPTIONS = {
    "calendar_dimension": "One row per day, with its week, month and quarter",
    "platform_dimension": "One row per storefront, with its list fee",
    "sku_dimension": "One row per item on sale, with its title and pre-migration id",
    "title_dimension": "One row per title, with reach, recent play, reviews and lifecycle stage",
    "player_dimension": "One row per account, with acquisition, lifetime play and value, tier and churn",
    "session_facts": "One row per session of a known player, with validity, cohort and release in effect",
    "transaction_facts": "One row per sale or reversal, with signed revenue before and after fees",
    "score_facts": "One row per leaderboard submission, ranked if it is clean",
    "release_facts": "One row per release, with the play and crashes of the ten days around it",
    "title_performance": "Engagement, revenue and reviews by title and month",
    "studio_kpis": "Actives, revenue by stream, concentration and acquisition cost by month",
    "monetization": "Sales, refunds and conversion by title, purchase category and month",
    "release_health": "The effect of each release on engagement, crashes and revenue",
    "cohort_retention": "Retention by registration month, channel and week",
    "leaderboard_standings": "The best clean score and rank of each player on each board",
    "title_history": "Versions of the list price and sunset date of each title",
    "account_status_history": "Versions of the status of each account",
    "stg_platforms": "The cleaned storefront feed, with the revision of the run that stored it",
}

_CALENDAR_COLUMN_DOCS = {
    "date_day": "The calendar day, in UTC",
    "year_number": "Calendar year of the day",
    "quarter_number": "Calendar quarter, from 1 to 4",
    "month_number": "Calendar month, from 1 to 12",
    "month_name": "English name of the month in three letters",
    "day_of_month": "Day within its month, from 1",
    "day_of_week_iso": "Weekday, from 1 on Monday to 7 on Sunday",
    "day_name": "English name of the weekday in three letters",
    "is_weekend": "Whether the day is a Saturday or Sunday",
    "week_start_date": "The Monday on or before the day",
    "month_start_date": "First day of the month",
    "quarter_start_date": "First day of the calendar quarter",
    "is_within_history_window": "Whether the day lies in the reporting window",
}

_CATALOG_COLUMN_DOCS = {
    "platform_id": "The storefront; see platform_dimension",
    "platform_family": "Kind of device that the storefront serves: pc, console or mobile",
    "storefront_fee_rate": "Share of gross that the storefront keeps by its list terms; billed fees may differ",
    "additional_fee": "Revision marker of the build that stored the row; despite its name, not money",
    "sku_id": "The item on sale; see sku_dimension",
    "sku_name": "Name under which the item is sold",
    "sku_category": "Kind of item, such as cosmetic, currency_pack, expansion or battle_pass",
    "price_usd": "List price of the item in US dollars",
    "is_active": "Whether the item is still on sale",
    "first_available_date": "First day on which the item could be bought",
    "legacy_sku_id": "Id of the item before the migration, which old transactions may still carry",
    "title_id": "The game; see title_dimension",
    "title_name": "Name of the game; null if the title feed does not know it",
    "genre": "Main genre of the game",
    "sub_genre": "Narrower genre within the main one",
    "monetization_model": "How the game earns: premium, f2p or premium_plus_dlc",
    "is_live_service": "Whether the game is run as a continuing service",
    "launch_date": "Day on which the game came out, or will",
    "list_price_usd": "Price of the base game in US dollars",
    "internal_team": "Team of the studio that owns the game",
    "engine": "Game engine that the title is built on",
    "esrb_rating": "Age rating of the game",
    "sunset_date": "Day on which the game was retired; null while it runs",
    "days_since_launch": "Days from launch to the analysis date; negative before launch",
    "earliest_platform_launch_date": "First launch of the game on any storefront",
    "platform_count": "Storefronts that list the game",
    "lifecycle_stage": "Stage by age and recent play: launch_window, growth, mature, declining or sunset_candidate",
    "lifetime_players": "Distinct players who ever had a session",
    "sessions_last_60d": "Sessions from 60 days before the analysis date onwards",
    "active_players_last_90d": "Distinct players from 90 days before the analysis date onwards",
    "avg_review_rating": "Mean rating of the store reviews, those outside 1 to 5 included",
    "review_count": "Number of store reviews",
    "recommend_rate": "Share of the reviews that recommend the game",
}

_PLAYER_COLUMN_DOCS = {
    "player_id": "The account; see player_dimension",
    "registered_at": "When the account was created, in UTC",
    "country_code": "Country as reported, in upper case; null if blank",
    "platform_registered_on_id": "Storefront on which the account was created",
    "acquisition_channel": "How the account was won, such as organic or paid_social",
    "acquisition_campaign_id": "Marketing campaign credited with the account, if any",
    "birth_year": "Year of birth as the player stated it",
    "marketing_opt_in": "Whether the player agreed to receive marketing",
    "account_status": "Status in the account system: active, dormant, churned or banned",
    "last_login_at": "Latest login by the account system, which need not be a session",
    "first_session_at": "Start of the earliest session; null without any",
    "last_session_at": "Start of the latest session; null without any",
    "days_since_last_session": "Calendar days from the latest session to the analysis date; negative if it is later",
    "favorite_title_id": "Game with the most sessions of the player; the smallest id wins a tie",
    "favorite_title_name": "Name of the favourite game",
    "primary_platform_id": "Storefront with the most sessions of the player; the smallest id wins a tie",
    "first_purchase_at": "Earliest transaction that a storefront marked as a first purchase",
    "registration_cohort_month": "First day of the month in which the account was created",
    "age_years": "Year of the analysis date minus the year of birth, unchecked",
    "lifetime_sessions": "All sessions ever, valid or not",
    "lifetime_valid_sessions": "Sessions ever that had a plausible length",
    "lifetime_play_minutes": "Minutes of all valid sessions",
    "distinct_titles_played": "Games in which the player has a session",
    "live_service_net_usd": "In-app and season pass spend, less all refunds and chargebacks, in US dollars",
    "lifetime_net_revenue_usd": "All sales less reversals, before storefront fees, in US dollars",
    "lifetime_studio_net_usd": "All sales less reversals, after storefront fees, in US dollars",
    "payer_segment": "Tier by live-service spend: whale, dolphin, minnow or non_payer",
    "is_payer": "Whether live-service spend reaches the lowest payer tier",
    "is_churned": "Whether the player has been idle beyond the churn limit, or never played",
}

_SESSION_COLUMN_DOCS = {
    "session_id": "The play session; of several deliveries, the first stands",
    "release_id_in_effect": "Latest release of the game when the session began; null before the first",
    "session_start_at": "When the session began, in UTC",
    "session_end_at": "When the session ended, in UTC; may be null after a crash",
    "session_date": "Day on which the session began",
    "session_month": "First day of the month in which the session began",
    "session_week": "Monday of the week in which the session began",
    "duration_seconds": "Length of the session as the client reported it",
    "session_duration_minutes": "Length in minutes, rounded to two decimals",
    "is_valid_session": "Whether the length is plausible, by default from one second to six hours",
    "levels_completed": "Levels finished during the session",
    "crashed_flag": "Whether the session ended in a crash",
    "network_type": "Connection used: wifi, cellular or ethernet",
    "device_model": "Device as the client reported it",
    "release_version_in_effect": "Version of the release in effect",
    "week_offset_from_registration": "Whole weeks of calendar days since registration; negative before it",
    "is_weekend_session": "Whether the session began on a Saturday or Sunday in UTC",
}

_TRANSACTION_COLUMN_DOCS = {
    "transaction_id": "The sale, refund or chargeback",
    "transaction_at": "When the transaction took place, in UTC",
    "transaction_at_local": "Wall-clock time as the storefront reported it",
    "transaction_date": "Day of the transaction in UTC",
    "transaction_month": "First day of the month of the transaction in UTC",
    "transaction_type": "premium_purchase, iap, season_pass, dlc, refund or chargeback",
    "revenue_stream_group": "live_service, catalog or reversal; null for an unknown type",
    "is_live_service_revenue": "Whether the row counts towards payer tiers, as every reversal does",
    "is_first_purchase": "The claim of the storefront that this is a first purchase",
    "currency_code": "Currency in which the player paid",
    "payment_method": "How the player paid, such as card or platform_wallet",
    "gross_amount_usd": "Amount in US dollars, positive for reversals too",
    "platform_fee_usd": "Fee that the storefront billed in US dollars, positive for reversals too",
    "net_amount_usd": "Gross amount, negated for a reversal, before fees",
    "studio_net_revenue_usd": "Sales less reversals, after storefront fees, in US dollars",
}

_SCORE_COLUMN_DOCS = {
    "score_id": "The leaderboard submission",
    "leaderboard_id": "The leaderboard, which may span games",
    "score_value": "Submitted score; higher is better, and each board has its own range",
    "submitted_at": "When the score was submitted, in UTC",
    "submitted_date": "Day on which the score was submitted",
    "is_verified": "Whether the server confirmed the score; this does not affect ranks",
    "flagged_for_cheating": "Whether anti-cheat flagged the submission",
    "leaderboard_rank": "Place among the clean submissions of the board, shared by ties; null unless clean",
    "score_percentile": "Share of the other clean submissions of the board that are lower; null unless clean",
    "best_score": "Highest clean score of the player on the board",
    "legit_submissions": "Clean submissions of the player on the board",
    "rank_in_leaderboard": "Place of the best score on the board, shared by ties",
    "leaderboard_player_count": "Number of standings on the board",
    "flagged_submissions": "Submissions of the player on the board that anti-cheat flagged",
    "percentile_in_leaderboard": "Share of the other standings of the board that are lower",
    "percentile_global": "Share of the other standings of all boards that are lower, by raw score",
}

_RELEASE_WINDOW_METRIC_DOCS = {
    "sessions_10d": "Sessions of the game",
    "active_players_10d": "Distinct players of the game",
    "crash_rate_10d": "Share of sessions that crashed",
    "avg_minutes_10d": "Mean minutes of a valid session",
    "net_revenue_10d": "Sales less reversals of the game, in US dollars,",
    "net_rev_per_active": "Net revenue per active player",
}

_RELEASE_COLUMN_DOCS = {
    "release_id": "The patch or content drop",
    "app_version": "Version that the release brought",
    "released_at": "When the release went out, in UTC",
    "released_date": "Day on which the release went out",
    "release_type": "major, minor, hotfix, content_drop or event",
    "is_rollback": "Whether the release undoes the one before it",
    "dev_days_estimated": "Days of development that were planned",
    "dev_days_actual": "Days of development that it took",
    "qa_bug_count": "Bugs found in testing",
    "dev_days_variance": "Actual minus planned days of development",
    "dev_days_variance_pct": "Overrun as a share of the planned days, so that 0.25 is 25%",
    "is_over_budget": "Whether development took longer than planned",
    "session_count_delta": "Sessions after the release minus those before",
    "active_players_delta": "Active players after the release minus those before",
    "avg_minutes_delta": "Mean session minutes after the release minus those before",
    "crash_rate_delta": "Crash rate after the release minus that before",
    "made_engagement_worse": "Whether sessions fell or the crash rate jumped",
    "regressed_release": "Whether engagement suffered, crashes passed their ceiling or the schedule overran badly",
    **{
        f"{prefix}_{period}": f"{description} in the ten days {period} the release"
        for prefix, description in _RELEASE_WINDOW_METRIC_DOCS.items()
        for period in ("before", "after")
    },
}

_SALE_TYPE_LABELS = {
    "premium": "base games",
    "iap": "in-app items",
    "season_pass": "season passes",
    "dlc": "downloadable content",
}

_REPORT_COLUMN_DOCS = {
    "activity_month": "First day of the reported month, in UTC",
    "monthly_active_players": "Distinct players of the game in the month",
    "sessions": "Sessions that began in the month, valid or not",
    "valid_sessions": "Sessions of the month that had a plausible length",
    "paying_players": "Distinct players with a positive transaction, whether or not they played",
    "sessions_per_active_player": "Valid sessions per active player",
    "avg_session_minutes": "Mean minutes of a valid session",
    "net_revenue_usd": "Sales less reversals, before storefront fees, in US dollars",
    "arpu_usd": "Net revenue per active player",
    "arppu_usd": "Net revenue per paying player",
    "payer_conversion_rate": "Paying players over active players; may exceed 1",
    "map_mom_delta": "Active players minus those of the month before",
    "net_revenue_mom_delta": "Net revenue minus that of the month before",
    "has_sufficient_volume": "Whether there are enough active players to trust the ratios",
    "titles_total": "Games in the portfolio on the analysis date",
    "titles_in_launch": "Games in their launch window on the analysis date",
    "titles_declining": "Games in decline on the analysis date",
    "titles_sunset_candidate": "Games that are candidates for a sunset on the analysis date",
    "new_registrations": "Accounts created in the month",
    **{
        f"net_revenue_{sale_type}_usd": f"Sales of {label} in US dollars"
        for sale_type, label in _SALE_TYPE_LABELS.items()
    },
    "refunds_chargebacks_usd": "Refunds and chargebacks in US dollars, as a negative amount",
    "top_title_revenue_share": "Share of net revenue that the biggest game brought",
    "top_player_revenue_share": "Share of net revenue that the biggest spender brought",
    "marketing_spend_usd": "Spend of the campaign weeks that start in the month",
    "marketing_installs": "Installs of the campaign weeks that start in the month",
    "blended_cac_usd": "Marketing spend per new account, of any channel",
    "purchase_category": "premium_base for a base game, else the category of the item, else other",
    "purchase_count": "Number of sales, without reversals",
    "refund_count": "Number of refunds and chargebacks",
    "first_purchases": "Transactions that a storefront marked as a first purchase",
    "gross_revenue_usd": "Sales in US dollars, before reversals and fees",
    "refund_gross_usd": "Refunds and chargebacks in US dollars, as a positive amount",
    "attach_rate": "Paying players of the category over active players of the game",
    "first_purchase_conversion_rate": "First purchases over active players of the game",
    "refund_rate": "Amount reversed in the month over the amount sold in it",
    "week_offset": "Whole weeks since registration, from 0",
    "cohort_size": "Accounts that registered in the month through the channel",
    "retained_players": "Accounts of the cohort with a session in exactly that week",
    "is_observable": "Whether the week, counted from the first of the month, had begun by the analysis date",
    "retention_rate": "Retained players over cohort size; null while not observable",
}

# Column descriptions are shared across tables unless overridden in _COLUMN_DOC_OVERRIDES.
_COLUMN_DOCS = (
    _CALENDAR_COLUMN_DOCS
    | _CATALOG_COLUMN_DOCS
    | _PLAYER_COLUMN_DOCS
    | _SESSION_COLUMN_DOCS
    | _TRANSACTION_COLUMN_DOCS
    | _SCORE_COLUMN_DOCS
    | _RELEASE_COLUMN_DOCS
    | _REPORT_COLUMN_DOCS
)
_COLUMN_DOCS |= {
    "valid_from": "Time of the run that first saw this state",
    "valid_to": "Time of the run that saw the next state; null while this one is current",
    "version_id": "Identifies the version, and stays the same across merges",
}
_COLUMN_DOC_OVERRIDES = {
    (
        "session_facts",
        "app_version",
    ): "Version that the client ran, which may lag behind the release in effect",
    (
        "studio_kpis",
        "monthly_active_players",
    ): "Distinct players of any game in the month",
    ("transaction_facts", "sku_id"): "The item sold; null for a base game",
}


def describe_column(table: str, column: str) -> str:
    return _COLUMN_DOC_OVERRIDES.get((table, column)) or _COLUMN_DOCS[column]
