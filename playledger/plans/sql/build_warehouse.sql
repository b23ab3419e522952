-- uses: calendar_dimension, platform_dimension, sku_dimension, title_dimension, player_dimension
-- uses: session_facts, transaction_facts, score_facts, release_facts
-- uses: title_performance, studio_kpis, monetization, release_health, cohort_retention, leaderboard_standings
SELECT table_name, row_count, if(table_name LIKE '%history', NULL, coalesce(total, 0))::DECIMAL(38, 3) AS control_total
FROM (
    SELECT 'calendar_dimension', count(*), sum(day_of_month)::DECIMAL(38, 3) FROM calendar_dimension
    UNION ALL SELECT 'platform_dimension', count(*), sum(storefront_fee_rate) FROM platform_dimension
    UNION ALL SELECT 'sku_dimension', count(*), sum(price_usd)::DECIMAL(38, 3) FROM sku_dimension
    UNION ALL SELECT 'title_dimension', count(*), sum(lifetime_players)::DECIMAL(38, 3) FROM title_dimension
    UNION ALL SELECT 'player_dimension', count(*), sum(lifetime_net_revenue_usd)::DECIMAL(38, 3) FROM player_dimension
    UNION ALL SELECT 'session_facts', count(*), sum(session_duration_minutes)::DECIMAL(38, 3) FROM session_facts
    UNION ALL SELECT 'transaction_facts', count(*), sum(net_amount_usd)::DECIMAL(38, 3) FROM transaction_facts
    UNION ALL SELECT 'score_facts', count(*), sum(leaderboard_rank)::DECIMAL(38, 3) FROM score_facts
    UNION ALL SELECT 'release_facts', count(*), sum(sessions_10d_after)::DECIMAL(38, 3) FROM release_facts
    UNION ALL SELECT 'title_performance', count(*), sum(monthly_active_players)::DECIMAL(38, 3) FROM title_performance
    UNION ALL SELECT 'studio_kpis', count(*), sum(net_revenue_usd)::DECIMAL(38, 3) FROM studio_kpis
    UNION ALL SELECT 'monetization', count(*), sum(net_revenue_usd)::DECIMAL(38, 3) FROM monetization
    UNION ALL SELECT 'release_health', count(*), sum(net_revenue_10d_after)::DECIMAL(38, 3) FROM release_health
    UNION ALL SELECT 'cohort_retention', count(*), sum(retained_players)::DECIMAL(38, 3) FROM cohort_retention
    UNION ALL
    SELECT 'leaderboard_standings', count(*), sum(rank_in_leaderboard)::DECIMAL(38, 3) FROM leaderboard_standings
    UNION ALL SELECT 'title_history', count(*), NULL FROM raw_titles
    UNION ALL SELECT 'account_status_history', count(*), NULL FROM raw_players
) tables(table_name, row_count, total)
