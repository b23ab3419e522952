-- uses: clean_titles, session_facts, transaction_facts
WITH cells AS (
    SELECT t.title_id, transaction_month AS activity_month,
           if(transaction_type = 'premium_purchase', 'premium_base', coalesce(sku_category, 'other')) AS category,
           count(*) AS all_rows, count(*) FILTER (revenue_stream_group = 'reversal') AS refunds,
           count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS payers,
           count(*) FILTER (is_first_purchase) AS firsts,
           sum(net_amount_usd) AS net, sum(studio_net_revenue_usd) AS studio_net,
           coalesce(sum(gross_amount_usd) FILTER (revenue_stream_group = 'reversal'), 0) AS refunded
    FROM transaction_facts t LEFT JOIN raw_skus USING (sku_id)
    GROUP BY ALL
)
SELECT c.title_id, title_name, category AS purchase_category, activity_month, all_rows - refunds AS purchase_count,
       refunds AS refund_count, payers AS paying_players, firsts AS first_purchases,
       (net + refunded)::DECIMAL(22, 2) AS gross_revenue_usd, net::DECIMAL(22, 2) AS net_revenue_usd,
       studio_net::DECIMAL(22, 2) AS studio_net_revenue_usd, refunded::DECIMAL(22, 2) AS refund_gross_usd,
       actives AS monthly_active_players,
       (round(payers * 10000 / nullif(actives, 0)) / 10000)::DECIMAL(22, 4) AS attach_rate,
       (round(firsts * 10000 / nullif(actives, 0)) / 10000)::DECIMAL(22, 4) AS first_purchase_conversion_rate,
       (round(refunded * 1000000 / nullif((net + refunded) * 100, 0)) / 10000)::DECIMAL(22, 4) AS refund_rate
FROM cells c LEFT JOIN clean_titles USING (title_id),
LATERAL (
    SELECT count(DISTINCT player_id) AS actives
    FROM session_facts s WHERE s.title_id = c.title_id AND session_month = activity_month
)
