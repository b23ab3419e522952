-- uses: transaction_facts
SELECT transaction_month, sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue_usd
FROM transaction_facts GROUP BY ALL HAVING net_revenue_usd < 0
