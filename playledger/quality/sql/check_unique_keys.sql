SELECT feed, key_1, key_2, count(*) AS n_records
FROM (
    SELECT 'raw_title_platforms', title_id, platform FROM raw_title_platforms
    UNION ALL SELECT 'raw_marketing_spend', campaign_id, week_start_date::TEXT FROM raw_marketing_spend
    UNION ALL SELECT 'raw_platforms', platform, NULL FROM raw_platforms
    UNION ALL SELECT 'raw_titles', title_id, NULL FROM raw_titles
    UNION ALL SELECT 'raw_skus', sku_id, NULL FROM raw_skus
    UNION ALL SELECT 'raw_players', player_id, NULL FROM raw_players
    UNION ALL SELECT 'raw_releases', release_id, NULL FROM raw_releases
    UNION ALL SELECT 'raw_play_sessions', session_id, NULL FROM raw_play_sessions
    UNION ALL SELECT 'raw_transactions', transaction_id, NULL FROM raw_transactions
    UNION ALL SELECT 'raw_high_scores', score_id, NULL FROM raw_high_scores
    UNION ALL SELECT 'raw_reviews', review_id, NULL FROM raw_reviews
) keys(feed, key_1, key_2)
GROUP BY ALL
HAVING n_records > 1
