-- uses: transaction_facts
SELECT transaction_month, e.player_id IS NOT NULL AS has_history, account_status, count(*) AS transactions,
       count(DISTINCT t.player_id) AS players, count(*) FILTER (transaction_type = 'chargeback') AS chargebacks,
       sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue_usd
FROM transaction_facts t
ASOF LEFT JOIN raw_player_extracts e ON t.player_id = e.player_id AND t.transaction_at >= e._loaded_at
GROUP BY ALL
