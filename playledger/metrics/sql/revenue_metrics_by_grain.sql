-- uses: transaction_facts
SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start, title_id,
       sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue,
       sum(studio_net_revenue_usd)::DECIMAL(22, 2) AS studio_net_revenue,
       sum(gross_amount_usd)::DECIMAL(22, 2) AS gross_revenue,
       count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS paying_players,
       net_revenue::DOUBLE / nullif(paying_players, 0) AS arppu
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM transaction_facts)
GROUP BY grain, period_start, ROLLUP (title_id)
