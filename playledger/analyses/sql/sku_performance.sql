-- uses: clean_skus, transaction_facts
SELECT sku_id, s.title_id, sku_name, sku_category, count(*) FILTER (is_sale) AS units_sold,
       count(DISTINCT player_id) FILTER (is_sale) AS buyers,
       count(DISTINCT player_id) FILTER (own_units > 1) AS repeat_buyers,
       count(*) FILTER (NOT is_sale) AS reversals, coalesce(sum(net_amount_usd), 0)::DECIMAL(22, 2) AS net_revenue_usd,
       reversals / nullif(units_sold, 0) AS reversal_rate,
       rank() OVER (PARTITION BY s.title_id ORDER BY net_revenue_usd DESC) AS rank_in_title
FROM clean_skus s
LEFT JOIN (
    SELECT *, transaction_type NOT IN ('refund', 'chargeback') AS is_sale,
           count(*) FILTER (is_sale) OVER (PARTITION BY sku_id, player_id) AS own_units
    FROM transaction_facts
) USING (sku_id)
GROUP BY 1, 2, 3, 4
