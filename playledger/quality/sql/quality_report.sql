-- uses: check_not_null, check_unique_keys, category_values, foreign_key_values, check_utc_conversion
-- uses: check_session_after_registration, check_session_after_launch
-- uses: check_refunds_within_sales, check_monthly_net_nonnegative
SELECT kind, subject, column_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM (
    SELECT 'not_null', feed, column_name, null_rows FROM check_not_null
    UNION ALL
    SELECT 'accepted_values', feed, column_name, count(DISTINCT value) FILTER (is_bad) FROM category_values GROUP BY ALL
    UNION ALL SELECT 'relationship', feed, column_name, count(*) FILTER (is_orphan) FROM foreign_key_values GROUP BY ALL
    UNION ALL
    SELECT 'unique', feed, column_name, count(n_records) FILTER (feed <> 'raw_play_sessions')
    FROM (
        VALUES ('raw_platforms', 'platform'), ('raw_titles', 'title_id'), ('raw_title_platforms', 'title_id'),
               ('raw_skus', 'sku_id'), ('raw_players', 'player_id'), ('raw_releases', 'release_id'),
               ('raw_play_sessions', 'session_id'), ('raw_transactions', 'transaction_id'),
               ('raw_high_scores', 'score_id'), ('raw_reviews', 'review_id'), ('raw_marketing_spend', 'campaign_id')
    ) keys(feed, column_name)
    LEFT JOIN check_unique_keys USING (feed)
    GROUP BY ALL
    UNION ALL SELECT 'rule', 'check_session_after_registration', NULL, count(*) FROM check_session_after_registration
    UNION ALL SELECT 'rule', 'check_session_after_launch', NULL, count(*) FROM check_session_after_launch
    UNION ALL SELECT 'rule', 'check_refunds_within_sales', NULL, count(*) FROM check_refunds_within_sales
    UNION ALL SELECT 'rule', 'check_monthly_net_nonnegative', NULL, count(*) FROM check_monthly_net_nonnegative
    UNION ALL SELECT 'rule', 'check_utc_conversion', NULL, coalesce(sum(violations), 0) FROM check_utc_conversion
) results(kind, subject, column_name, failures)
