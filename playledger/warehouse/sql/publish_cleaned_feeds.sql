-- uses: platform_dimension, clean_titles, clean_title_platforms, clean_skus, clean_players, clean_releases
-- uses: clean_sessions, clean_transactions, clean_scores, clean_reviews, clean_marketing
WITH views AS (
    SELECT 'stg_platforms' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM platform_dimension
    UNION ALL BY NAME SELECT 'stg_titles' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_titles
    UNION ALL BY NAME
    SELECT 'stg_title_platforms' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_title_platforms
    UNION ALL BY NAME SELECT 'stg_skus' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_skus
    UNION ALL BY NAME SELECT 'stg_players' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_players
    UNION ALL BY NAME SELECT 'stg_releases' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_releases
    UNION ALL BY NAME
    SELECT 'stg_play_sessions' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_sessions
    UNION ALL BY NAME
    SELECT 'stg_transactions' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_transactions
    UNION ALL BY NAME SELECT 'stg_high_scores' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_scores
    UNION ALL BY NAME SELECT 'stg_reviews' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_reviews
    UNION ALL BY NAME
    SELECT 'stg_marketing_spend' AS view_name, [typeof(COLUMNS(*)), COLUMNS(*)::TEXT] FROM clean_marketing
)
SELECT view_name, column_name, count(*) AS row_count, count(*) - count(cell[2]) AS null_count,
       count(DISTINCT cell[2]) AS distinct_count,
       (sum(coalesce(length(cell[2]), 0)) FILTER (cell[1] = 'VARCHAR'))::BIGINT AS text_length
FROM (UNPIVOT views ON COLUMNS(* EXCLUDE view_name) INTO NAME column_name VALUE cell)
GROUP BY ALL
