-- uses: transaction_facts
SELECT (4 - bit_count(grouping(transaction_month, title_id, platform_id, revenue_stream_group)))::BIGINT AS depth,
       transaction_month, title_id, platform_id, revenue_stream_group,
       coalesce(sum(gross_amount_usd) FILTER (transaction_type NOT IN ('refund', 'chargeback')), 0)::DECIMAL(22, 2)
           AS gross_sales_usd,
       coalesce(sum(gross_amount_usd) FILTER (transaction_type = 'refund'), 0)::DECIMAL(22, 2) AS refund_usd,
       coalesce(sum(gross_amount_usd) FILTER (transaction_type = 'chargeback'), 0)::DECIMAL(22, 2) AS chargeback_usd,
       (gross_sales_usd - refund_usd - chargeback_usd)::DECIMAL(22, 2) AS net_revenue_usd,
       coalesce(sum(studio_net_revenue_usd), 0)::DECIMAL(22, 2) AS studio_net_revenue_usd,
       count(*) FILTER (platform_fee_usd IS NULL) AS rows_without_fee,
       count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS paying_players
FROM transaction_facts
GROUP BY ROLLUP (transaction_month, title_id, platform_id, revenue_stream_group)
