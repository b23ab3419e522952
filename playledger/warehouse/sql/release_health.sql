-- uses: release_facts, title_dimension, transaction_facts
SELECT r.release_id, r.title_id, title_name, lifecycle_stage, r.* EXCLUDE (release_id, title_id, released_at),
       active_players_10d_after - active_players_10d_before AS active_players_delta,
       (avg_minutes_10d_after - avg_minutes_10d_before)::DECIMAL(12, 2) AS avg_minutes_delta,
       (crash_rate_10d_after - crash_rate_10d_before)::DECIMAL(6, 4) AS crash_rate_delta,
       earlier::DECIMAL(22, 2) AS net_revenue_10d_before, later::DECIMAL(22, 2) AS net_revenue_10d_after,
       (round(earlier * 100 / nullif(active_players_10d_before, 0)) / 100)::DECIMAL(22, 2) AS net_rev_per_active_before,
       (round(later * 100 / nullif(active_players_10d_after, 0)) / 100)::DECIMAL(22, 2) AS net_rev_per_active_after,
       made_engagement_worse OR crash_rate_10d_after > 0.15 OR (is_over_budget AND dev_days_variance_pct > 0.30)
           AS regressed_release
FROM release_facts r LEFT JOIN title_dimension d ON d.title_id = r.title_id,
LATERAL (
    SELECT coalesce(sum(net_amount_usd) FILTER (hours < 0), 0) AS earlier,
           coalesce(sum(net_amount_usd) FILTER (hours >= 0), 0) AS later
    FROM (
        SELECT net_amount_usd, epoch(transaction_at - r.released_at) / 3600 AS hours
        FROM transaction_facts t WHERE t.title_id = r.title_id
    )
    WHERE hours >= -240 AND hours < 240
)
