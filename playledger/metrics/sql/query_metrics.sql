-- uses: session_facts, transaction_facts
SELECT 'network' AS request, session_week AS period_start, network_type AS group_value,
       unnest(['session_count', 'play_minutes']) AS metric,
       unnest([count(*), sum(session_duration_minutes)])::DOUBLE AS metric_value
FROM session_facts WHERE is_valid_session GROUP BY 2, 3
UNION ALL
SELECT 'stream', date_trunc('quarter', transaction_date)::DATE, revenue_stream_group,
       unnest(['net_revenue', 'gross_revenue']), unnest([sum(net_amount_usd), sum(gross_amount_usd)])::DOUBLE
FROM transaction_facts GROUP BY 2, 3
UNION ALL
SELECT 'storefront', month, platform_id, 'payer_conversion_rate', payers / actives
FROM (SELECT session_month AS month, platform_id, count(DISTINCT player_id) AS actives FROM session_facts GROUP BY ALL)
FULL JOIN (
    SELECT transaction_month AS month, platform_id, count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS payers
    FROM transaction_facts GROUP BY ALL
) USING (month, platform_id)
