-- uses: transaction_facts
SELECT title_id, transaction_month AS activity_month, sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue,
       net_revenue::DOUBLE / nullif(count(DISTINCT player_id) FILTER (net_amount_usd > 0), 0) AS arppu
FROM transaction_facts
GROUP BY title_id, transaction_month
