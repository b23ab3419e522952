-- Every value of a foreign key, and whether its parent is missing.
-- uses: clean_players, clean_sessions, clean_transactions
WITH children(feed, column_name, value) AS (
    SELECT 'raw_title_platforms', unnest(['title_id', 'platform']), unnest([title_id, platform])
        FROM raw_title_platforms
    UNION ALL SELECT 'raw_skus', 'title_id', title_id FROM raw_skus
    UNION ALL SELECT 'raw_releases', 'title_id', title_id FROM raw_releases
    UNION ALL SELECT 'raw_marketing_spend', 'title_id', title_id FROM raw_marketing_spend
    UNION ALL SELECT 'raw_players', 'acquisition_campaign_id', acquisition_campaign_id FROM clean_players
    UNION ALL SELECT 'raw_play_sessions', unnest(['title_id', 'player_id', 'platform']),
        unnest([title_id, player_id, platform_id]) FROM clean_sessions
    UNION ALL SELECT 'raw_transactions', unnest(['title_id', 'player_id', 'sku_id']),
        unnest([title_id, player_id, sku_id]) FROM clean_transactions
    UNION ALL SELECT 'raw_high_scores', unnest(['title_id', 'player_id']), unnest([title_id, player_id])
        FROM raw_high_scores
    UNION ALL SELECT 'raw_reviews', unnest(['title_id', 'player_id']), unnest([title_id, player_id]) FROM raw_reviews
), parents(column_name, value) AS (
    SELECT 'title_id', title_id FROM raw_titles
    UNION SELECT 'player_id', player_id FROM raw_players
    UNION SELECT 'platform', platform FROM raw_platforms
    UNION SELECT 'sku_id', sku_id FROM raw_skus
    UNION SELECT 'acquisition_campaign_id', campaign_id FROM raw_marketing_spend
)
SELECT c.*, c.value IS NOT NULL AND p.value IS NULL AS is_orphan
FROM children c LEFT JOIN parents p ON p.column_name = c.column_name AND p.value = c.value
