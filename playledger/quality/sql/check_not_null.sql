-- uses: clean_sessions
WITH counts AS (
    SELECT 'raw_platforms' AS feed, count(*) AS rows_checked, count(COLUMNS(*)) FROM raw_platforms
    UNION ALL BY NAME SELECT 'raw_titles' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['title_id', 'title_name', 'launch_date', 'is_live_service'])) FROM raw_titles
    UNION ALL BY NAME SELECT 'raw_title_platforms' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['title_id', 'platform', 'platform_launch_date'])) FROM raw_title_platforms
    UNION ALL BY NAME SELECT 'raw_skus' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['sku_id', 'title_id', 'price_usd'])) FROM raw_skus
    UNION ALL BY NAME SELECT 'raw_players' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['player_id', 'registered_at'])) FROM raw_players
    UNION ALL BY NAME SELECT 'raw_releases' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['release_id', 'title_id', 'released_at'])) FROM raw_releases
    UNION ALL BY NAME SELECT 'raw_play_sessions' AS feed, count(*) AS rows_checked, count(platform_id) AS platform,
        count(COLUMNS(['session_id', 'player_id', 'title_id', 'session_start_at'])) FROM clean_sessions
    UNION ALL BY NAME SELECT 'raw_transactions' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['transaction_id', 'player_id', 'title_id', 'transaction_type', 'gross_amount_usd']))
        FROM raw_transactions
    UNION ALL BY NAME SELECT 'raw_high_scores' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['score_id', 'player_id', 'title_id'])) FROM raw_high_scores
    UNION ALL BY NAME SELECT 'raw_reviews' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['review_id', 'player_id', 'title_id', 'rating'])) FROM raw_reviews
    UNION ALL BY NAME SELECT 'raw_marketing_spend' AS feed, count(*) AS rows_checked,
        count(COLUMNS(['campaign_id', 'title_id', 'week_start_date'])) FROM raw_marketing_spend
)
SELECT feed, column_name, rows_checked, rows_checked - filled AS null_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed, rows_checked)) INTO NAME column_name VALUE filled)
