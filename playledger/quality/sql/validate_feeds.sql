WITH records(feed, record_id, player_id, title_id) AS (
    SELECT 'raw_play_sessions', session_id, player_id, title_id FROM raw_play_sessions
    UNION ALL SELECT 'raw_transactions', transaction_id, player_id, title_id FROM raw_transactions
    UNION ALL SELECT 'raw_high_scores', score_id, player_id, title_id FROM raw_high_scores
    UNION ALL SELECT 'raw_reviews', review_id, player_id, title_id FROM raw_reviews
)
SELECT feed, record_id, 'orphan_player' AS problem FROM records ANTI JOIN raw_players USING (player_id)
UNION SELECT feed, record_id, 'orphan_title' FROM records ANTI JOIN raw_titles USING (title_id)
UNION SELECT 'raw_skus', sku_id, 'orphan_title' FROM raw_skus ANTI JOIN raw_titles USING (title_id)
UNION SELECT 'raw_transactions', transaction_id, 'orphan_sku'
    FROM raw_transactions ANTI JOIN raw_skus USING (sku_id) WHERE sku_id IS NOT NULL
UNION SELECT 'raw_play_sessions', session_id, 'not_released'
    FROM raw_play_sessions ANTI JOIN raw_title_platforms USING (title_id, platform)
UNION SELECT 'raw_play_sessions', session_id, 'before_registration'
    FROM raw_play_sessions JOIN raw_players USING (player_id) WHERE session_start_at < registered_at
UNION SELECT 'raw_play_sessions', session_id, 'before_platform_launch'
    FROM raw_play_sessions JOIN raw_title_platforms USING (title_id, platform)
    WHERE session_start_at < platform_launch_date
