-- uses: session_facts, transaction_facts
SELECT activity_month, net_revenue, actives AS monthly_active_players, payers / actives AS payer_conversion_rate
FROM (SELECT session_month AS activity_month, count(DISTINCT player_id) AS actives FROM session_facts GROUP BY ALL)
FULL JOIN (
    SELECT transaction_month AS activity_month, sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue,
           count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS payers
    FROM transaction_facts GROUP BY ALL
) USING (activity_month)
